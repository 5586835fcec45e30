"""Ad lifecycle reports: state transitions, appeals, evasion and campaigns."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.components import connected_components
from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.algorithms.timeline import (
    RunningAggregate,
    Timeline,
    aggregate_following,
)
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.functions.payloads import decode_list
from rulegauge.functions.times import SECOND, elapsed, parse_time, slot_index
from rulegauge.operators import events
from rulegauge.session import materialize
from rulegauge.vocabulary import AD_KEY, FILTER_KEY


def ad_decision_transitions(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the count, probability and mean duration of lifecycle step transitions per site.

    An ad's last step transitions to 'end'.
    """
    steps = events.build_lifecycle_steps(decisions, actions)
    transitions = Timeline(AD_KEY, ["at", "step"]).scan(
        steps, next=aggregate_following(F.min, F.struct("at", "step"))
    )
    transition_counts = transitions.groupBy(
        "site_code",
        F.col("step").alias("from_step"),
        F.coalesce("next.step", F.lit("end")).alias("to_step"),
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(elapsed(F.col("at"), F.col("next.at"), SECOND)).alias("mean_gap_seconds"),
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("site_code", "from_step")
    )
    return transition_counts.select(
        "site_code",
        "from_step",
        "to_step",
        "transitions",
        (F.col("transitions") / outgoing_total).alias("probability"),
        "mean_gap_seconds",
    )


def _scan_ad_timelines(
    decisions: DataFrame,
    fires: Column,
    flags: Mapping[str, Column],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over each ad's decisions that satisfy `fires` or any of `flags`.

    Decisions are grouped by timestamp `at`. `filters` is the union of the filter sets of those
    that satisfy `fires`.
    """
    relevant_decisions = decisions.where(
        events.has_ad() & F.greatest(fires, *flags.values())
    )
    with_flags = relevant_decisions.withColumns(
        {**flags, "at": parse_time(F.col("received"))}
    )
    filter_ids = distinct_filter_ids(decode_list(F.when(fires, F.col("matches_json"))))
    timestamp_aggs = [
        F.collect_set("filter_id").alias("filters"),
        *(F.max(name).alias(name) for name in flags),
    ]
    firings = with_flags.withColumn("filter_id", F.explode_outer(filter_ids))
    return Timeline(AD_KEY, ["at"], timestamp_aggs).scan(firings, **aggregates)


def _next_flagged_time(flag: str) -> RunningAggregate:
    return aggregate_following(F.min, F.when(F.col(flag), F.col("at")))


def overturned_autorejects(
    decisions: DataFrame, appeal_window: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count each filter's automatic rejections appealed and overturned within `appeal_window`."""
    is_appeal = F.col("moderation_category") == "appeal"
    timelines = _scan_ad_timelines(
        decisions,
        fires=events.is_from_filters() & (F.col("decision") == "reject"),
        flags={
            "appeal": is_appeal,
            "granted": is_appeal & (F.col("decision") == "accept"),
        },
        appealed_at=_next_flagged_time("appeal"),
        granted_at=_next_flagged_time("granted"),
    )
    deadline = F.col("at") + F.lit(appeal_window)
    return (
        timelines.withColumn("filter_id", F.explode("filters"))
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("autorejects"),
            F.count_if(F.col("appealed_at") <= deadline).alias("appealed"),
            F.count_if(F.col("granted_at") <= deadline).alias("overturned"),
        )
        .withColumn("overturn_rate", F.col("overturned") / F.col("autorejects"))
    )


def filter_evasion(decisions: DataFrame) -> DataFrame:
    """Compute how often a rejected ad no longer triggered each filter when resubmitted."""
    timelines = _scan_ad_timelines(
        decisions,
        fires=events.is_from_filters(),
        flags={
            "submitted": events.is_from_filters(),
            "rejected": events.is_rejection(),
        },
        next=aggregate_following(
            F.min, F.when(F.col("submitted"), F.struct("at", "filters"))
        ),
        rejected_at=_next_flagged_time("rejected"),
    )
    rejected_at = F.when(F.col("rejected"), F.col("at")).otherwise(F.col("rejected_at"))
    return (
        timelines.where(rejected_at < F.col("next.at"))
        .withColumn("filter_id", F.explode("filters"))
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("retries"),
            F.count_if(~F.array_contains("next.filters", F.col("filter_id"))).alias(
                "evaded"
            ),
            F.count_if(F.array_size("next.filters") == 0).alias("passed_clean"),
        )
        .withColumn("evasion_rate", F.col("evaded") / F.col("retries"))
    )


def _build_campaign_edges(
    decisions: DataFrame, min_filters: int, max_gap: timedelta
) -> DataFrame:
    """Build edges connecting ads that trigger the same filter set within `max_gap`.

    One edge per ad and time bucket gives the same connected components as linking all such pairs.
    Buckets are `max_gap` wide, so every ad in a bucket can be linked to its minimum ad id. Two
    buckets are linked if their nearest triggers are within `max_gap`.
    """
    triggers = events.drop_null_ad_or_time(
        events.select_filter_triggers(decisions), "trigger_at"
    )
    # Exploding an array of at most one set drops the small sets without decoding the JSON twice.
    wrapped_filter_set = F.array(
        distinct_filter_ids(decode_list(F.col("matches_json")))
    )
    eligible_filter_set = F.explode(
        F.filter(wrapped_filter_set, lambda ids: F.size(ids) >= min_filters)
    )
    bucket_key = ["site_code", "filters", "slot"]
    bucketed_ads = materialize(
        triggers.withColumn("slot", slot_index(F.col("trigger_at"), max_gap))
        .withColumn("filters", eligible_filter_set)
        .groupBy(*bucket_key, "ad_id")
        .agg(F.min("trigger_at").alias("first"), F.max("trigger_at").alias("last"))
    )
    buckets = bucketed_ads.groupBy(bucket_key).agg(
        F.min("ad_id").alias("a"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    bucket_window = Window.partitionBy("site_code", "filters").orderBy("slot")
    is_within_gap = F.col("first") <= F.lag("last").over(bucket_window) + F.lit(max_gap)
    inter_bucket_edges = buckets.select(
        "site_code",
        "a",
        F.when(is_within_gap, F.lag("a").over(bucket_window)).alias("b"),
    )
    intra_bucket_edges = skew_safe_lookup(
        bucketed_ads, buckets.select(*bucket_key, "a"), bucket_key
    )
    return inter_bucket_edges.unionByName(
        intra_bucket_edges.select("site_code", "a", F.col("ad_id").alias("b"))
    )


def ad_campaign_groups(
    decisions: DataFrame,
    min_filters: int = 3,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find connected components of ads that trigger the same filter set within `max_gap`."""
    components = connected_components(
        _build_campaign_edges(decisions, min_filters, max_gap)
    )
    ads = components.select(
        F.col("node").alias("ad_id"), "site_code", F.col("root").alias("campaign_id")
    )
    campaign_key = ["site_code", "campaign_id"]
    campaign_sizes = (
        events.mark_ever_rejected(ads, decisions)
        .groupBy(campaign_key)
        .agg(
            F.count("*").alias("campaign_ads"),
            F.count_if("rejected").alias("rejected_ads"),
        )
    )
    return skew_safe_lookup(ads, campaign_sizes, campaign_key)
