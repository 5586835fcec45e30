"""Measure data loss in the daily loads from late events, unmatched actions and known bugs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.days import ALL_DAYS, partition_day
from rulegauge.functions.matches import filter_id
from rulegauge.functions.payloads import (
    CORRECTED_SLOTS,
    SLOTS,
    decode_list,
    embedded_list,
)
from rulegauge.functions.times import local_time, parse_time
from rulegauge.operators import events, redundancy
from rulegauge.operators.attribution import join_preceding_triggers
from rulegauge.operators.hits import run_dates_for_partition
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.vocabulary import AD_KEY, FILTER_KEY


def profile_late_arrivals(
    decisions: DataFrame,
    actions: DataFrame,
    zones: Mapping[str, str],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the distribution of days from local event date to arrival, per log and site.

    `in_window` indicates whether the run for that local date reads the row's partition.
    """

    def compute_lags(log_df: DataFrame, name: str, event_time: Column) -> DataFrame:
        lag = F.datediff(partition_day(), local_time(event_time, zones).cast("date"))
        return log_df.select(
            F.lit(name).alias("table_name"), "site_code", lag.alias("lag_days")
        )

    lag_counts = (
        compute_lags(decisions, "decision_events", parse_time(F.col("received")))
        .unionByName(compute_lags(actions, "moderator_actions", F.col("received_at")))
        .groupBy("table_name", "site_code", "lag_days")
        .agg(F.count("lag_days").alias("row_count"))
        .where(F.col("row_count") > 0)
    )
    site_window = Window.partitionBy("table_name", "site_code")
    total = F.sum("row_count").over(site_window)
    return lag_counts.withColumns(
        {
            "row_share": F.col("row_count") / total,
            "cumulative_share": F.sum("row_count").over(site_window.orderBy("lag_days"))
            / total,
            "in_window": F.col("lag_days").between(-options.lookback_days, 0),
        }
    )


def _count_attribution_outcomes(
    triggers: DataFrame, actions: DataFrame, lookback_days: int
) -> DataFrame:
    """Return partial counts of in-window actions by site and attribution outcome (`fate`)."""
    queued_triggers = triggers.where(events.is_queued() & events.has_ad())
    joined_actions = join_preceding_triggers(
        queued_triggers.withColumn(
            "run_date", run_dates_for_partition(ALL_DAYS, lookback_days)
        ),
        actions.withColumn("run_date", F.array("run_date")),
        within=["run_date"],
    )
    first_triggers = queued_triggers.groupBy(AD_KEY).agg(
        F.min("trigger_at").alias("first_trigger_at")
    )
    outcome = (
        F.when(F.array_size(decode_list(F.col("matches_json"))) > 0, "counted")
        .when(F.isnotnull("trigger_at"), "no_matches")
        .when(F.col("first_trigger_at") < F.col("action_at"), "trigger_outside_window")
        .otherwise("no_trigger")
    )
    one = F.lit(1).cast("long")
    outcome_counts = F.stack(
        F.lit(2), outcome, one, F.lit("same_instant"), F.col("copies") - one
    )
    return skew_safe_lookup(joined_actions, first_triggers, AD_KEY).select(
        "site_code", outcome_counts.alias("fate", "actions")
    )


def attribution_loss_funnel(
    decisions: DataFrame,
    actions: DataFrame,
    zones: Mapping[str, str],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count moderator actions per site that reach the hits table or are dropped at each stage."""
    in_window = F.datediff("run_date", "partition_day").between(
        0, options.lookback_days
    )
    exclusion_reason = (
        F.when(~F.coalesce(events.is_final(), F.lit(False)), "not_final")
        .when(~events.has_ad(), "no_ad")
        .when(F.isnull("run_date"), "no_local_time")
        .when(~in_window, "outside_window")
    )
    labeled_actions = (
        events.moderator_actions(actions)
        .withColumn("run_date", local_time(F.col("action_at"), zones).cast("date"))
        .withColumn("fate", exclusion_reason)
    )
    excluded_counts = labeled_actions.dropna(subset="fate").select(
        "site_code", "fate", F.lit(1).alias("actions")
    )
    eligible_counts = _count_attribution_outcomes(
        events.select_filter_triggers(decisions),
        labeled_actions.where(F.isnull("fate")),
        options.lookback_days,
    )
    combined = excluded_counts.unionByName(eligible_counts)
    outcome_counts = combined.groupBy("site_code", "fate").agg(
        F.sum("actions").alias("actions")
    )
    site_total = F.sum("actions").over(Window.partitionBy("site_code"))
    return outcome_counts.where(F.col("actions") > 0).withColumn(
        "site_share", F.col("actions") / site_total
    )


def redundancy_mend_impact(verdicts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compare each filter's redundancy totals with and without fixes for the two known bugs.

    Both variants come from one scan of the verdicts and share one join.
    """
    direct_lists = F.array_repeat(decode_list(F.col("matches_json")), 2)
    embedded_lists = (
        embedded_list(F.col("other_verdicts_json"), slots)
        for slots in (SLOTS, CORRECTED_SLOTS)
    )
    match_lists = F.when(events.is_from_filters(), direct_lists).otherwise(
        F.array(*embedded_lists)
    )
    variants = redundancy.add_verdict_origin(verdicts).select(
        *redundancy.AD_DAY_KEY,
        "origin",
        F.posexplode(match_lists).alias("mended", "match_list")
    )
    hits = redundancy.add_ad_membership_flags(
        variants.distinct(),
        rejected=events.rejections(decisions),
        scored=events.select_scorer_flags(verdicts),
    ).withColumn("filter_id", F.explode(F.transform("match_list", filter_id)))

    is_corrected = F.col("mended") == 1
    is_rejected = F.col("rejected")
    metric_conditions = {
        "hits": F.lit(True),
        "detections": is_rejected,
        "sole_false_positives": F.isnotnull("ad_id")
        & ~is_rejected
        & ~(is_corrected & F.col("scored")),
    }
    agg_exprs = (
        F.count_if(is_variant & condition).alias(prefix + name)
        for name, condition in metric_conditions.items()
        for prefix, is_variant in (("", ~is_corrected), ("mended_", is_corrected))
    )
    return hits.groupBy(FILTER_KEY).agg(*agg_exprs)
