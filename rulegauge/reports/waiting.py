"""Review queue reports: wait times and backlog size."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    has_zone,
    timestamp_ntz_literal,
    local_time,
)
from rulegauge.operators.waits import waits
from rulegauge.vocabulary import AD_KEY, QUEUES

_QUEUE_KEY = ["site_code", "filter_decision"]


def trigger_fates(events: DataFrame) -> DataFrame:
    """Classify each queued trigger as reviewed, superseded by a newer trigger, or unanswered."""
    status = (
        F.when(F.col("ended_at") == F.col("first_action_at"), "reviewed")
        .when(F.isnotnull("ended_at"), "superseded")
        .otherwise("unanswered")
    )
    return waits(events).select(
        *AD_KEY,
        "trigger_at",
        "later_actions",
        "first_action_at",
        "next_trigger_at",
        status.alias("fate"),
    )


def review_backlog(
    events: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Count the ads awaiting review per site at each full hour in the inclusive range.

    The backlog is a running sum of deltas: +1 at the first hour a wait covers and -1 at the first
    it no longer covers, so a long wait costs no more to process than a short one.
    """
    num_hours = (last_hour - first_hour) // HOUR + 1
    start_time = timestamp_ntz_literal(first_hour)
    deltas = F.stack(
        F.lit(3), start_time, F.lit(0), "trigger_at", F.lit(1), "ended_at", F.lit(-1)
    )
    next_full_hour = elapsed(
        timestamp_ntz_literal(first_hour - HOUR + datetime.resolution),
        F.col("at"),
        HOUR,
    )
    hourly_deltas = (
        waits(events)
        .select("site_code", "premoderate", deltas.alias("at", "change"))
        .withColumn(
            "hour", F.greatest(F.lit(0), F.least(next_full_hour, F.lit(num_hours)))
        )
        .groupBy("site_code", "hour")
        .agg(
            F.sum("change").alias("waiting_ads"),
            F.sum(F.col("change") * F.col("premoderate").cast("int")).alias(
                "waiting_premoderate"
            ),
        )
        .where(F.col("hour") < num_hours)
    )
    site_window = Window.partitionBy("site_code").orderBy("hour")
    backlog_cols = ["waiting_ads", "waiting_premoderate"]
    backlog_intervals = hourly_deltas.withColumns(
        {
            "until": F.lead("hour", default=num_hours).over(site_window) - 1,
            **{name: F.sum(name).over(site_window) for name in backlog_cols},
        }
    )
    hourly_backlog = backlog_intervals.withColumn(
        "hour", F.explode(F.sequence("hour", "until"))
    )
    hour_at = start_time + F.lit(HOUR) * F.col("hour")
    return hourly_backlog.select("site_code", hour_at.alias("hour_at"), *backlog_cols)


def review_wait_survival(
    events: DataFrame, horizons: Sequence[int] = (5, 15, 60, 240, 1440)
) -> DataFrame:
    """Compute the Kaplan-Meier share of each queue still waiting after each horizon, in minutes.

    Waits cut short by a newer trigger or by the end of the logs are right-censored.
    """
    end_of_logs = events.agg(F.max("at")).scalar()
    queues = F.array_compact(
        F.array(*(F.when(F.col(queue), queue) for queue in QUEUES))
    )
    duration = elapsed(F.col("trigger_at"), F.coalesce("ended_at", end_of_logs), MINUTE)
    duration_counts = (
        waits(events)
        .withColumn("minutes", duration)
        .withColumn("filter_decision", F.explode(queues))
        .groupBy(*_QUEUE_KEY, "minutes")
        .agg(
            F.count("*").alias("waits"),
            F.count_if(F.col("ended_at") == F.col("first_action_at")).alias("answered"),
        )
    )
    at_risk = F.sum("waits").over(
        Window.partitionBy(_QUEUE_KEY).orderBy(F.desc("minutes"))
    )
    answered = F.when(
        F.col("minutes") <= F.col("horizon_min"), F.col("answered")
    ).otherwise(0)
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .withColumn("horizon_min", F.explode(F.lit(list(horizons))))
        .groupBy(*_QUEUE_KEY, "horizon_min")
        .agg(
            F.sum("waits").alias("waits"),
            F.sum(answered).alias("answered"),
            F.product(1 - answered / F.col("at_risk")).alias("still_waiting"),
        )
    )


def decision_latency_percentiles(
    reviews: DataFrame,
    zones: Mapping[str, str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per site, queue and local action date.

    Uses a histogram of whole minutes, so no task has to sort a full day of reviews.
    """
    group_key = [*_QUEUE_KEY, "local_date"]
    histogram = (
        reviews.where(has_zone(zones))
        .withColumn("local_date", local_time(F.col("action_at"), zones).cast("date"))
        .groupBy(*group_key, "latency_min")
        .agg(F.count("*").alias("reviews"))
    )
    group_window = Window.partitionBy(group_key)
    ranked_df = histogram.withColumns(
        {
            "rank": F.sum("reviews").over(group_window.orderBy("latency_min")),
            "total": F.sum("reviews").over(group_window),
        }
    )
    latency = F.col("latency_min")
    return ranked_df.groupBy(group_key).agg(
        F.sum("reviews").alias("reviews"),
        (F.sum(latency * F.col("reviews")) / F.sum("reviews")).alias("mean_min"),
        *(
            F.min(F.when(100 * F.col("rank") >= p * F.col("total"), latency)).alias(
                f"p{p}_min"
            )
            for p in percentiles
        ),
        F.max(latency).alias("max_min"),
    )
