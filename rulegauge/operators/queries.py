"""Predefined queries that run each step of the daily loads against a folder of logs.

They expose intermediate results over the full history, so that a dashboard metric can be traced
back to its source events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegauge.functions.days import DateRange
from rulegauge.operators import (
    attribution,
    calendar,
    dashboard,
    events,
    hits,
    matches,
    redundancy,
)
from rulegauge.options import DEFAULT_RUN_DATE, DEFAULT_OPTIONS, LoadOptions
from rulegauge.sources.logs import Logs
from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS, MATCH_FIELDS

_SCORE_KEY = ["site_code", *MATCH_FIELDS, *DAY_PARTITION_COLUMNS]
_VERDICT_HIT_COLUMNS = [
    "partition_day",
    *AD_KEY,
    "origin",
    *MATCH_FIELDS,
    "co_detected",
]


def _get_triggers(logs: Logs) -> DataFrame:
    return events.select_filter_triggers(logs.decisions)


def _get_final_actions(logs: Logs) -> DataFrame:
    return events.select_final_actions(logs.actions)


def _get_local_triggers(logs: Logs) -> DataFrame:
    return calendar.add_site_local_time(
        _get_triggers(logs), logs.zones, trigger_local="trigger_at"
    )


def _build_hits(logs: Logs) -> DataFrame:
    return hits.filter_hits(logs.decisions, logs.actions, logs.zones)


def on_partition_day(
    spark: SparkSession, folder: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the verdicts in the partition for `day`."""
    return calendar.filter_by_partition_day(Logs.in_folder(spark, folder).verdicts, day)


def in_trailing_days(
    spark: SparkSession, folder: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the decisions read by the hits load for `day`, including its lookback window."""
    decisions = Logs.in_folder(spark, folder).decisions
    return calendar.filter_by_trailing_days(
        decisions, DateRange.of(day), DEFAULT_OPTIONS.lookback_days
    )


def filter_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every filter decision with its timestamp and decoded match list."""
    return matches.decode_matches(_get_triggers(Logs.in_folder(spark, folder)))


def final_moderator_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every accept, edit and reject action with UTC and site-local timestamps."""
    logs = Logs.in_folder(spark, folder)
    return calendar.add_site_local_time(
        _get_final_actions(logs), logs.zones, action_local="action_at"
    )


def site_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC and site-local timestamps of every trigger."""
    return _get_local_triggers(Logs.in_folder(spark, folder)).select(
        *AD_KEY, "trigger_at", "trigger_local"
    )


def on_local_day(
    spark: SparkSession, folder: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the final actions whose local date is `day`, regardless of arrival partition."""
    actions = final_moderator_actions(spark, folder)
    return calendar.filter_by_local_day(actions, "action_local", day)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hour and partition columns derived from each trigger's local timestamp."""
    return calendar.add_calendar_columns(
        site_local_time(spark, folder), "trigger_local"
    )


def decode_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every decision with its decoded match list."""
    return matches.decode_matches(Logs.in_folder(spark, folder).decisions)


def embedded_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filter match list embedded in each verdict, if any."""
    decoded_df = matches.extract_embedded_matches(
        Logs.in_folder(spark, folder).verdicts
    )
    return decoded_df.select(*AD_KEY, "source", "match_list")


def explode_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per trigger match, with its index and text."""
    exploded_df = matches.explode_matches(filter_triggers(spark, folder))
    return exploded_df.select(*AD_KEY, "match_index", "match_text")


def match_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trigger match, parsed into its four fields."""
    return matches.parse_match_fields(explode_matches(spark, folder))


def trigger_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match with UTC and site-local timestamps, whether reviewed or not."""
    triggers = matches.decode_matches(
        _get_local_triggers(Logs.in_folder(spark, folder))
    )
    return matches.parse_match_fields(matches.explode_matches(triggers)).select(
        *AD_KEY,
        "filter_decision",
        "match_index",
        *MATCH_FIELDS,
        "trigger_at",
        "trigger_local",
        F.hour("trigger_local").alias("local_hour"),
    )


def trigger_action_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct trigger with any later actions for which it is a candidate."""
    logs = Logs.in_folder(spark, folder)
    return attribution.trigger_action_pairs(
        _get_triggers(logs), _get_final_actions(logs)
    )


def nearest_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest candidate trigger for each action."""
    return attribution.select_nearest_trigger(trigger_action_pairs(spark, folder))


def attribute_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return final actions joined to the triggers that queued their ads, with no lookback limit."""
    logs = Logs.in_folder(spark, folder)
    return attribution.reviews(logs.decisions, logs.actions)


def decision_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latency of each review in whole minutes."""
    return attribute_actions(spark, folder).select(
        *AD_KEY, "trigger_at", "action_at", "latency_min"
    )


def auto_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trigger that rejected its ad without moderator review."""
    return hits.auto_rejects(filter_triggers(spark, folder))


def all_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews and auto-rejects of all daily runs, before they are exploded into hits."""
    logs = Logs.in_folder(spark, folder)
    return matches.decode_matches(
        hits.build_daily_outcomes(logs.decisions, logs.actions, logs.zones)
    )


def other_rule_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each verdict references a detector other than the filters."""
    flagged_df = redundancy.add_other_rule_flag(Logs.in_folder(spark, folder).verdicts)
    return flagged_df.select(*AD_KEY, "source", "rules_json", "other_rule")


def split_verdict_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each verdict's origin (direct or embedded) and co-detection flag."""
    labelled_df = redundancy.add_verdict_origin(Logs.in_folder(spark, folder).verdicts)
    return labelled_df.select(
        *AD_KEY, "partition_day", "source", "origin", "co_detected"
    )


def own_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return direct filter verdicts, deduplicated by ad, day and match list."""
    return redundancy.get_direct_verdicts(Logs.in_folder(spark, folder).verdicts)


def embedded_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return other detectors' verdicts, deduplicated by ad, day and embedded match list."""
    return redundancy.get_embedded_verdicts(Logs.in_folder(spark, folder).verdicts)


def all_verdict_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match in the deduplicated direct and embedded verdicts."""
    deduplicated_df = redundancy.get_filter_verdicts(
        Logs.in_folder(spark, folder).verdicts
    )
    return redundancy.explode_verdict_hits(deduplicated_df).select(_VERDICT_HIT_COLUMNS)


def rejected_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ads rejected on each day."""
    return redundancy.rejected_ads(Logs.in_folder(spark, folder).decisions)


def scorer_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ads flagged by the scorer on each day."""
    return redundancy.get_scorer_flagged_ads(Logs.in_folder(spark, folder).verdicts)


def mark_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return every verdict hit and whether its ad was rejected that day."""
    verdict_hits = all_verdict_hits(spark, folder)
    return redundancy.add_ad_membership_flags(
        verdict_hits, rejected=rejected_ads(spark, folder)
    )


def mark_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Return every verdict hit and whether the scorer flagged its ad that day.

    The uncorrected scores use that flag only for rejected ads, as shown by `scored_rejection`.
    """
    flagged_df = redundancy.add_ad_membership_flags(
        all_verdict_hits(spark, folder),
        rejected=rejected_ads(spark, folder),
        scored=scorer_ads(spark, folder),
    )
    return flagged_df.withColumn(
        "scored_rejection", F.col("rejected") & F.col("scored")
    )


def classify_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return every verdict hit with the flags that are summed into the redundancy scores."""
    logs = Logs.in_folder(spark, folder)
    classified_df = redundancy.classify_verdicts(logs.verdicts, logs.decisions)
    return redundancy.explode_verdict_hits(classified_df).select(
        *_VERDICT_HIT_COLUMNS,
        "scored",
        "filter_detection",
        "filter_detection_only",
        "filter_fp",
    )


def filter_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily redundancy scores with their hit counts."""
    logs = Logs.in_folder(spark, folder)
    classified_df = redundancy.classify_verdicts(logs.verdicts, logs.decisions)
    return redundancy.filter_scorecard(classified_df)


def filter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of true positives shared with another detector, per filter and day."""
    return redundancy.add_filter_coverage(
        redundancy.to_redundancy_schema(filter_scorecard(spark, folder))
    ).select(*_SCORE_KEY, "filter_detection", "filter_detection_only", "coverage")


def filter_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of hits that were not false positives, per filter and day."""
    scores = redundancy.add_filter_precision(filter_scorecard(spark, folder))
    return scores.select(*_SCORE_KEY, "hit_count", "precision_pct")


def filter_redundancy_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily redundancy scores with the first-slot and shared false positive fixes."""
    logs = Logs.in_folder(spark, folder)
    corrected_options = LoadOptions(
        mend_first_slot=True, mend_shared_false_positives=True
    )
    return redundancy.filter_redundancy(
        logs.verdicts, logs.decisions, options=corrected_options
    )


def count_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decision counts for all days."""
    return dashboard.count_decisions(_build_hits(Logs.in_folder(spark, folder)))


def accepted_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return every hit whose ad was then accepted by a moderator."""
    return dashboard.select_accepted_hits(_build_hits(Logs.in_folder(spark, folder)))


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank accepted hits within each filter version, latest first."""
    return dashboard.recency_rank(accepted_hits(spark, folder))


def latest_per_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest accepted hits per filter version over the full history."""
    return dashboard.get_latest_hits_per_filter(accepted_hits(spark, folder))


def order_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest accepted hits, sorted lexicographically by site, filter id and version."""
    return dashboard.order_samples(latest_per_filter(spark, folder))
