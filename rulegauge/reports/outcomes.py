"""Dashboard metrics aggregated from the hits and redundancy tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.functions.days import partition_day
from rulegauge.operators.events import has_ad
from rulegauge.operators.redundancy import coverage_percent
from rulegauge.session import materialize
from rulegauge.vocabulary import FILTER_KEY, VERSION_KEY

# Maps each count column to the `moderator_decision` value it counts.
OUTCOMES = {
    "accepted": "accept",
    "edited": "edit",
    "rejected": "reject",
    "autorejected": "autoreject",
}


def _outcome_counts() -> list[Column]:
    decision = F.col("moderator_decision")
    return [
        F.count_if(decision == label).alias(name) for name, label in OUTCOMES.items()
    ]


def filter_report(hits: DataFrame, scores: DataFrame) -> DataFrame:
    """Combine hit outcomes and redundancy scores for each filter version in either table."""
    score_aliases = {
        "filter_detection": "detections",
        "filter_detection_only": "sole_detections",
        "filter_false_positive_only": "false_positives",
    }
    per_ad = hits.groupBy(*VERSION_KEY, "ad_id").agg(*_outcome_counts())
    combined = per_ad.withColumn("ads", has_ad().cast("long")).unionByName(
        scores.withColumnsRenamed(score_aliases), allowMissingColumns=True
    )
    count_columns = [*OUTCOMES, "ads", *score_aliases.values()]
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    detections, sole_detections, false_positives = map(F.col, score_aliases.values())
    return (
        combined.groupBy(VERSION_KEY)
        .agg(*totals)
        .withColumn(
            "precision_pct",
            F.try_divide(100.0 * detections, detections + false_positives),
        )
        .withColumn("coverage_pct", coverage_percent(detections, sole_detections))
    )


def filter_outcome_rates(hits: DataFrame) -> DataFrame:
    """Compute moderation outcome ratios and mean review latency per filter version."""
    mean_latency = F.avg(F.col("date_diff_min").cast("long")).alias("mean_latency_min")
    counts = hits.groupBy(VERSION_KEY).agg(*_outcome_counts(), mean_latency)
    moderated_count = F.col("accepted") + F.col("edited") + F.col("rejected")
    return counts.select(
        *VERSION_KEY,
        *OUTCOMES,
        F.try_divide("accepted", moderated_count).alias("accept_ratio"),
        F.try_divide("edited", moderated_count).alias("edit_ratio"),
        F.try_divide("rejected", moderated_count).alias("reject_ratio"),
        "mean_latency_min",
    )


def decision_rollup(hits: DataFrame) -> DataFrame:
    """Roll up hits and distinct ads by version, filter, site and overall, daily and for all days.

    The first aggregation includes the ad id in every grouping set, which distributes large
    subtotals across all tasks and turns distinct counts into plain counts. Each ad belongs to one
    site, so the overall rows are sums of the site rows.
    """
    grouping_sets = [
        [*VERSION_KEY[:depth], *date_key, "ad_id"]
        for depth in (1, 2, 3)
        for date_key in (["hit_date"], [])
    ]
    grains = (
        F.when(F.grouping("filter_id") == 1, F.lit(["site", "all"]))
        .when(F.grouping("filter_version") == 1, F.lit(["filter"]))
        .otherwise(F.lit(["version"]))
    )
    per_ad = (
        hits.withColumn("hit_date", partition_day())
        .groupingSets(grouping_sets, *VERSION_KEY, "hit_date", "ad_id")
        .agg(
            grains.alias("grains"),
            F.count("*").alias("hits"),
            F.max(F.col("moderator_decision") == "accept").alias("accepted"),
        )
        .withColumn("grain", F.explode("grains"))
        .withColumn("site_code", F.when(F.col("grain") != "all", F.col("site_code")))
    )
    has_ad_id = F.isnotnull("ad_id")
    return per_ad.groupBy("grain", *VERSION_KEY, "hit_date").agg(
        F.sum(F.when(has_ad_id, F.col("hits")).otherwise(0)).alias("total_decisions"),
        F.count_if(has_ad_id).alias("ads"),
        F.count_if(has_ad_id & F.col("accepted")).alias("accepted_ads"),
    )


def hourly_outcome_series(hits: DataFrame, sites: Collection[str]) -> DataFrame:
    """Count hits by outcome per site and local hour, zero-filled over the hits' date range."""
    hour_key = ["site_code", "local_date", "local_hour"]
    with_local_time = hits.dropna(subset="ad_id").withColumns(
        {"local_date": partition_day(), "local_hour": F.col("hours").cast("int")}
    )
    counts = materialize(with_local_time.groupBy(hour_key).agg(*_outcome_counts()))
    time_spine = (
        counts.agg(F.sequence(F.min("local_date"), F.max("local_date")).alias("dates"))
        .select(F.explode("dates").alias("local_date"))
        .withColumn("site_code", F.explode(F.lit(list(sites)).cast("array<string>")))
        .withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    running_window = Window.partitionBy("site_code", "local_date").orderBy("local_hour")
    series = time_spine.join(counts, hour_key, "left").fillna(0, subset=list(OUTCOMES))
    return series.withColumn(
        "day_running_total", F.sum(sum(map(F.col, OUTCOMES))).over(running_window)
    )


def rolling_filter_precision(scores: DataFrame, days: int = 7) -> DataFrame:
    """Compute precision and coverage per filter over trailing calendar `days`, across versions."""
    source_columns = {
        "detections": "filter_detection",
        "sole_detections": "filter_detection_only",
        "false_positives": "filter_false_positive_only",
    }
    daily_totals = (
        scores.dropna(subset=FILTER_KEY)
        .groupBy(*FILTER_KEY, partition_day().alias("partition_day"))
        .agg(*(F.sum(source).alias(name) for name, source in source_columns.items()))
    )
    day_window = Window.partitionBy(FILTER_KEY).orderBy(F.unix_date("partition_day"))
    rolling_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(day_window.rangeBetween(1 - days, 0))
            for name in source_columns
        }
    )
    detections = F.col("detections")
    predicted_positives = detections + F.col("false_positives")
    return rolling_totals.withColumns(
        {
            "precision_pct": F.try_divide(100.0 * detections, predicted_positives),
            "coverage_pct": coverage_percent(detections, F.col("sole_detections")),
        }
    )
