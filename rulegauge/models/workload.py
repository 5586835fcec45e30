"""Models for shift planning: review latency prediction and queue volume forecasting."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small, skew_safe_lookup
from rulegauge.functions.times import (
    HOUR,
    timestamp_ntz_literal,
    local_time,
    slot_index,
    slot_start,
)
from rulegauge.operators.events import select_filter_triggers, is_queued
from rulegauge.session import materialize


def _latency_factors(zones: Mapping[str, str]) -> dict[str, Column]:
    local_hour = F.hour(local_time(F.col("trigger_at"), zones)).cast("string")
    return {
        "queue": F.col("filter_decision"),
        "site": F.col("site_code"),
        "hour": local_hour,
    }


def _add_effect(df: DataFrame, level: Column, effects: DataFrame) -> DataFrame:
    """Add the effect of each row's factor level to `estimate`. Unseen levels contribute zero."""
    lookup = broadcast_if_small(effects.select("level", "effect"), effects.count())
    joined = skew_safe_lookup(df.withColumn("level", level), lookup, ["level"])
    updated = joined.withColumn("estimate", F.col("estimate") + F.zeroifnull("effect"))
    return updated.drop("level", "effect")


def train_latency_model(
    reviews: DataFrame, zones: Mapping[str, str], prior_reviews: int = 20
) -> DataFrame:
    """Fit additive effects of queue, site and local hour to log latency.

    Factors are fitted in sequence to the median residual, since the median minimises absolute
    error. Each effect is shrunk toward zero with a pseudocount of `prior_reviews`. Returns the
    model as a small table of `factor`, `level` and `effect`.
    """
    examples = reviews.withColumn("estimate", F.lit(0.0))
    shrinkage = F.count("*") / (F.count("*") + prior_reviews)
    # The median keeps a count per distinct value, so rounding bounds its memory usage.
    effect = (
        F.median(F.rint(1000 * (F.log1p("latency_min") - F.col("estimate"))))
        / 1000
        * shrinkage
    )
    factor_effects = []
    for factor, level in _latency_factors(zones).items():
        by_level = examples.groupBy(F.lit(factor).alias("factor"), level.alias("level"))
        factor_effects.append(materialize(by_level.agg(effect.alias("effect"))))
        examples = _add_effect(examples, level, factor_effects[-1])
    return reduce(DataFrame.unionByName, factor_effects)


def predict_latency(
    triggers: DataFrame, zones: Mapping[str, str], model: DataFrame
) -> DataFrame:
    """Add `predicted_min` to rows with `site_code`, `filter_decision` and `trigger_at`."""
    estimated = triggers.withColumn("estimate", F.lit(0.0))
    for factor, level in _latency_factors(zones).items():
        estimated = _add_effect(
            estimated, level, model.where(F.col("factor") == factor)
        )
    minutes = F.expm1(F.greatest("estimate", F.lit(0.0)))
    return estimated.select(*triggers.columns, minutes.alias("predicted_min"))


def _count_hourly_queued_triggers(
    decisions: DataFrame,
    zones: Mapping[str, str],
    start: date,
    history_days: int,
    horizon_days: int,
) -> DataFrame:
    """Count queued triggers per site and hour: the `actual` total and those `known` by `start`."""
    first_hour = slot_index(
        timestamp_ntz_literal(
            datetime.combine(start - timedelta(history_days), time())
        ),
        HOUR,
    )
    grid = (
        decisions.sparkSession.range(
            24 * (history_days + horizon_days), numPartitions=1
        )
        .select((first_hour + F.col("id")).alias("hour"))
        .withColumn("site_code", F.explode(F.lit(list(zones)).cast("array<string>")))
    )
    counts = (
        select_filter_triggers(decisions)
        .where(is_queued())
        .groupBy("site_code", slot_index(F.col("trigger_at"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("actual"),
            F.count_if(F.col("partition_day") < start).alias("known"),
        )
    )
    hour_start = slot_start(F.col("hour"), HOUR)
    return grid.join(counts, ["site_code", "hour"], "left").select(
        "site_code",
        hour_start.alias("hour_start"),
        local_time(hour_start, zones).alias("local"),
        F.zeroifnull("actual").alias("actual"),
        F.when(hour_start.cast("date") < start, F.zeroifnull("known")).alias("known"),
    )


def queue_volume_forecast(
    decisions: DataFrame,
    zones: Mapping[str, str],
    start: date,
    horizon_days: int = 3,
    history_days: int = 11,
    prior_triggers: int = 100,
) -> DataFrame:
    """Forecast the queued triggers per site and UTC hour for `horizon_days` from `start`.

    Each site's mean is scaled by a global hour-of-day seasonal factor, then by a site-specific
    one. Both use local time so that daylight saving changes do not distort them. The site factor
    is shrunk toward 1 with a pseudocount of `prior_triggers`. All known triggers have full weight.
    """
    hourly = _count_hourly_queued_triggers(
        decisions, zones, start, history_days, horizon_days
    )
    hourly = hourly.withColumn(
        "forecast", F.avg("known").over(Window.partitionBy("site_code"))
    )
    fitted = F.when(F.isnotnull("known"), F.col("forecast"))
    for group_cols, prior in (([], 1), (["site_code"], prior_triggers)):
        hour_window = Window.partitionBy(*group_cols, F.hour("local"))
        scale = (F.sum("known").over(hour_window) + prior) / (
            F.sum(fitted).over(hour_window) + prior
        )
        hourly = hourly.withColumn(
            "forecast", F.col("forecast") * F.coalesce(scale, F.lit(1.0))
        )
    return hourly.where(F.isnull("known")).select(
        "site_code", "hour_start", "actual", "forecast"
    )
