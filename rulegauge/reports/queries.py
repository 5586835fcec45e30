"""Entry points that run each report over the full history in a log folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rulegauge.functions.days import DateRange
from rulegauge.operators.attribution import reviews
from rulegauge.operators.hits import filter_hits
from rulegauge.operators.redundancy import filter_redundancy
from rulegauge.operators.waits import build_queue_events
from rulegauge.options import DEFAULT_RUN_DATE
from rulegauge.plans.backfill import backfill_hits, backfill_redundancy
from rulegauge.reports import (
    activity,
    detectors,
    journeys,
    outcomes,
    overlap,
    routing,
    sketches,
    stored,
    tuning,
    waiting,
)
from rulegauge.sources.logs import Logs
from rulegauge.sources.warehouse import Warehouse

SIX_DAYS = DateRange(DEFAULT_RUN_DATE - timedelta(3), DEFAULT_RUN_DATE + timedelta(2))


def _build_hits(logs: Logs) -> DataFrame:
    return filter_hits(logs.decisions, logs.actions, logs.zones)


def _build_reviews(logs: Logs) -> DataFrame:
    return reviews(logs.decisions, logs.actions)


def _build_queue_events(logs: Logs) -> DataFrame:
    return build_queue_events(logs.decisions, logs.actions)


def _build_ad_baskets(logs: Logs) -> DataFrame:
    return overlap.build_ad_baskets(logs.decisions)


def warehouse_filter_report(
    spark: SparkSession, folder: str, date_range: DateRange = SIX_DAYS
) -> DataFrame:
    """Backfill a new warehouse and query it for each filter version's outcomes and redundancy."""
    logs = Logs.in_folder(spark, folder)
    warehouse = Warehouse.fresh(spark)
    backfill_hits(logs, warehouse)
    backfill_redundancy(logs, warehouse)
    return stored.filter_report(Warehouse(spark, warehouse.location), date_range)


def filter_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accept, edit and reject ratios and mean review latency per filter version."""
    return outcomes.filter_outcome_rates(_build_hits(Logs.in_folder(spark, folder)))


def decision_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hits and distinct ads by site, filter and version, per day and overall."""
    return outcomes.decision_rollup(_build_hits(Logs.in_folder(spark, folder)))


def hourly_outcome_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a zero-filled hourly series of hits by outcome, in each site's local time."""
    logs = Logs.in_folder(spark, folder)
    return outcomes.hourly_outcome_series(_build_hits(logs), logs.zones)


def rolling_filter_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven-day precision and coverage per filter to show decay hidden by daily noise."""
    logs = Logs.in_folder(spark, folder)
    return outcomes.rolling_filter_precision(
        filter_redundancy(logs.verdicts, logs.decisions)
    )


def trigger_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each queued trigger as reviewed, superseded or unanswered."""
    return waiting.trigger_fates(_build_queue_events(Logs.in_folder(spark, folder)))


def review_backlog(
    spark: SparkSession,
    folder: str,
    first_hour: datetime = datetime(2024, 3, 25),
    last_hour: datetime = datetime(2024, 4, 8),
) -> DataFrame:
    """Count ads awaiting review on each site at each UTC hour."""
    return waiting.review_backlog(
        _build_queue_events(Logs.in_folder(spark, folder)), first_hour, last_hour
    )


def review_wait_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve of review wait times, including ads that were never reviewed."""
    return waiting.review_wait_survival(
        _build_queue_events(Logs.in_folder(spark, folder))
    )


def decision_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily review latency percentiles per site and queue."""
    logs = Logs.in_folder(spark, folder)
    return waiting.decision_latency_percentiles(_build_reviews(logs), logs.zones)


def noisiest_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten filters per site that send the most false positives to review."""
    return tuning.noisiest_filters(_build_reviews(Logs.in_folder(spark, folder)))


def filter_tuning_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Identify filters precise enough to reject automatically, and those with very low precision."""
    return tuning.filter_tuning_advice(_build_reviews(Logs.in_folder(spark, folder)))


def filter_queue_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long acceptable ads were delayed and violating ads stayed online, per filter."""
    return tuning.filter_queue_costs(_build_reviews(Logs.in_folder(spark, folder)))


def filter_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each filter version's precision differs from the previous version's."""
    return tuning.filter_version_comparison(
        _build_reviews(Logs.in_folder(spark, folder))
    )


def repeat_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the review workload from ads requeued by filters a moderator had just cleared."""
    return tuning.repeat_reviews(_build_reviews(Logs.in_folder(spark, folder)))


def autoreject_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic, unbiased sample of each filter's automatically rejected ads."""
    return tuning.autoreject_audit_sample(Logs.in_folder(spark, folder).decisions)


def filter_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a filter's firing count is an outlier relative to the preceding week."""
    return activity.filter_volume_spikes(Logs.in_folder(spark, folder).decisions)


def filter_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure day-over-day drift in each site's distribution of filter firings."""
    return activity.filter_mix_drift(Logs.in_folder(spark, folder).decisions)


def filter_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each filter's activity streaks and gaps to identify dormant filters."""
    return activity.filter_activity_streaks(Logs.in_folder(spark, folder).decisions)


def filter_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validity periods of each filter version, including rollbacks."""
    return activity.filter_version_history(Logs.in_folder(spark, folder).decisions)


def filter_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared ads for each site's overlapping filter pairs."""
    return overlap.filter_overlap_pairs(
        _build_ad_baskets(Logs.in_folder(spark, folder))
    )


def subsumed_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Find filters made redundant by a single other filter."""
    return overlap.subsumed_filters(_build_ad_baskets(Logs.in_folder(spark, folder)))


def redundant_filter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group filters that match largely the same ads, as candidates for merging."""
    return overlap.redundant_filter_groups(
        _build_ad_baskets(Logs.in_folder(spark, folder))
    )


def frequent_filter_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of filters that match the same ads."""
    return overlap.frequent_filter_sets(
        _build_ad_baskets(Logs.in_folder(spark, folder))
    )


def minimal_filter_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Select a small set of filters covering 95% of each site's matched rejected ads."""
    return overlap.minimal_filter_cover(
        _build_ad_baskets(Logs.in_folder(spark, folder))
    )


def filter_unique_catches(spark: SparkSession, folder: str) -> DataFrame:
    """Count each filter's rejected ads that no other filter or scorer detected."""
    logs = Logs.in_folder(spark, folder)
    return overlap.filter_unique_catches(_build_ad_baskets(logs), logs.verdicts)


def duplicate_filter_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Find rule bodies duplicated across filter ids."""
    return overlap.duplicate_filter_bodies(Logs.in_folder(spark, folder).decisions)


def filter_retirement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate how past triggers would have been routed without each filter."""
    return routing.filter_retirement_impact(Logs.in_folder(spark, folder).decisions)


def combined_decision_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check recorded trigger decisions against their filters' strictest standalone decision."""
    return routing.combined_decision_consistency(
        Logs.in_folder(spark, folder).decisions
    )


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the filters and the scorer per site and day."""
    return detectors.scorer_agreement(Logs.in_folder(spark, folder).verdicts)


def detector_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ad counts and reject rates by the exact set of detectors that flagged each ad."""
    logs = Logs.in_folder(spark, folder)
    return detectors.detector_combinations(logs.verdicts, logs.decisions)


def filter_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected ads that no filter matched, by rejection source."""
    return detectors.filter_blind_spots(Logs.in_folder(spark, folder).decisions)


def ad_decision_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ad transitions between filter decisions and moderator actions."""
    logs = Logs.in_folder(spark, folder)
    return journeys.ad_decision_transitions(logs.decisions, logs.actions)


def overturned_autorejects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each filter's automatic rejections are appealed and overturned."""
    return journeys.overturned_autorejects(Logs.in_folder(spark, folder).decisions)


def filter_evasion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often sellers evade each filter by editing a rejected ad."""
    return journeys.filter_evasion(Logs.in_folder(spark, folder).decisions)


def ad_campaign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely spam campaigns: ads that trigger the same filters at nearly the same time."""
    return journeys.ad_campaign_groups(Logs.in_folder(spark, folder).decisions)


def approx_filter_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each filter's distinct ads per day and week from stored daily sketches."""
    decisions = Logs.in_folder(spark, folder).decisions
    sketch_table = sketches.write_reach_sketches(decisions, Warehouse.fresh(spark))
    return sketches.estimate_filter_reach(sketch_table.read())


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate review latency percentiles per filter."""
    return sketches.estimate_latency_quantiles(
        _build_reviews(Logs.in_folder(spark, folder))
    )


def approx_heavy_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter ads in the verdict log."""
    return sketches.find_heavy_hitter_ads(Logs.in_folder(spark, folder).verdicts)


def approx_similar_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Find filter pairs with nearly identical ad sets, using MinHash to select candidates."""
    return sketches.find_similar_filters(
        _build_ad_baskets(Logs.in_folder(spark, folder))
    )
