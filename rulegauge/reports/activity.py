"""Filter activity over time: volume spikes, drift, streaks and version history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.algorithms.timeline import (
    AggregateFunction,
    Timeline,
    aggregate_preceding,
    aggregate_following,
)
from rulegauge.functions.days import partition_day
from rulegauge.functions.matches import distinct_filter_versions
from rulegauge.functions.statistics import to_wide_decimal
from rulegauge.operators.events import select_filter_triggers, firings
from rulegauge.operators.matches import decode_matches
from rulegauge.session import materialize
from rulegauge.vocabulary import FILTER_KEY, VERSION_KEY

_FILTER_DAY_KEY = [*FILTER_KEY, "partition_day"]


def count_daily_firings(decisions: DataFrame) -> DataFrame:
    """Count `firings` per filter and partition day, omitting days with no firings."""
    return (
        firings(decisions).groupBy(_FILTER_DAY_KEY).agg(F.count("*").alias("firings"))
    )


def _with_trailing_stats(daily_counts: DataFrame, days: int) -> DataFrame:
    """Return daily `firings` per filter with the sum and sum of squares of the preceding `days`.

    Each count is exploded to every day whose trailing window includes it. This also produces rows
    for days on which a filter stopped firing, without cross joining filters with a calendar.
    """
    exploded = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    current_count = F.when(F.col("age") == 0, F.col("firings")).otherwise(0)
    past_count = F.col("firings") - current_count
    return exploded.groupBy(
        *FILTER_KEY, F.date_add("partition_day", "age").alias("partition_day")
    ).agg(
        F.sum(current_count).alias("firings"),
        F.sum(past_count).alias("past_sum"),
        F.sum(to_wide_decimal(past_count) * to_wide_decimal(past_count)).alias(
            "past_squares"
        ),
    )


def _log_boundary_day(decisions: DataFrame, agg_func: AggregateFunction) -> Column:
    return decisions.agg(agg_func(partition_day())).scalar()


def filter_volume_spikes(
    decisions: DataFrame, days: int = 7, min_change: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find days on which a filter's firing count is an outlier relative to the preceding `days`.

    Both threshold checks are scaled by `days` to integers, so rounding cannot affect borderline
    cases.
    """
    scaled_deviation = to_wide_decimal(F.col("firings") * days - F.col("past_sum"))
    scaled_variance = F.col("past_squares") * days - to_wide_decimal(
        "past_sum"
    ) * to_wide_decimal("past_sum")
    has_history = F.col("partition_day").between(
        F.date_add(_log_boundary_day(decisions, F.min), days),
        _log_boundary_day(decisions, F.max),
    )
    is_outlier = (F.abs(scaled_deviation) >= min_change * days) & (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    spikes = _with_trailing_stats(count_daily_firings(decisions), days).where(
        has_history & is_outlier
    )
    return spikes.select(
        *_FILTER_DAY_KEY,
        "firings",
        (F.col("past_sum") / days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / days).alias("baseline_sd"),
        F.when(scaled_deviation > 0, "up").otherwise("down").alias("direction"),
    )


def filter_mix_drift(decisions: DataFrame) -> DataFrame:
    """Compute the day-over-day total variation distance of each site's filter distribution."""
    site_day_key = ["site_code", "partition_day"]
    site_day_window = Window.partitionBy(site_day_key)
    with_totals = _with_trailing_stats(count_daily_firings(decisions), 1).withColumns(
        {
            "total": F.sum("firings").over(site_day_window),
            "past_total": F.sum("past_sum").over(site_day_window),
        }
    )
    abs_diff_sum = F.sum(
        F.abs(
            to_wide_decimal("firings") * to_wide_decimal("past_total")
            - to_wide_decimal("past_sum") * to_wide_decimal("total")
        )
    )
    normalizer = F.max(to_wide_decimal("total") * to_wide_decimal("past_total")) * 2
    return (
        with_totals.where((F.col("total") > 0) & (F.col("past_total") > 0))
        .groupBy(site_day_key)
        .agg(
            F.sum("firings").alias("firings"),
            (abs_diff_sum.cast("double") / normalizer.cast("double")).alias("drift"),
            F.count_if(F.col("past_sum") == 0).alias("started_filters"),
            F.count_if(F.col("firings") == 0).alias("stopped_filters"),
        )
    )


def filter_activity_streaks(decisions: DataFrame) -> DataFrame:
    """Find each filter's streaks of consecutive active days and the gap after each streak."""
    day_window = Window.partitionBy(FILTER_KEY).orderBy("partition_day")
    streak_window = Window.partitionBy(FILTER_KEY).orderBy("streak")
    streaks = (
        count_daily_firings(decisions)
        .withColumn(
            "streak", F.unix_date("partition_day") - F.row_number().over(day_window)
        )
        .groupBy(*FILTER_KEY, "streak")
        .agg(
            F.min("partition_day").alias("first_day"),
            F.max("partition_day").alias("last_day"),
            F.sum("firings").alias("firings"),
        )
        .withColumn("resumed", F.lead("first_day").over(streak_window))
    )
    last_inactive_day = F.coalesce(
        F.date_sub("resumed", 1), _log_boundary_day(decisions, F.max)
    )
    return streaks.select(
        *FILTER_KEY,
        "first_day",
        "last_day",
        "firings",
        F.datediff(last_inactive_day, "last_day").alias("silent_days"),
        F.isnull("resumed").alias("is_last"),
    )


def _find_version_changes(decisions: DataFrame) -> DataFrame:
    """Find the timestamps at which each filter's version changed.

    `instants_left` counts the filter's distinct firing timestamps at or after the change.
    """
    triggers = decode_matches(
        select_filter_triggers(decisions.dropna(subset="site_code"))
    )
    observed_versions = triggers.withColumnRenamed("trigger_at", "valid_from").select(
        "site_code",
        "valid_from",
        F.inline(distinct_filter_versions(F.col("match_list"))),
    )
    max_version = F.max("filter_version").alias("filter_version")
    # Firings are always skewed toward a few filters, so hot key detection is unnecessary.
    version_timeline = Timeline(
        FILTER_KEY, ["valid_from"], [max_version]
    ).scan_in_slices(
        observed_versions,
        previous=aggregate_preceding(F.max, F.struct("valid_from", "filter_version")),
        following=aggregate_following(F.sum, F.lit(1)),
    )
    is_version_change = ~F.col("filter_version").eqNullSafe(
        F.col("previous.filter_version")
    )
    return version_timeline.where(is_version_change).select(
        *VERSION_KEY,
        "valid_from",
        (F.zeroifnull("following") + 1).alias("instants_left"),
    )


def filter_version_history(decisions: DataFrame) -> DataFrame:
    """Build the validity periods of each filter version, including rollbacks.

    Two concurrent versions alternate at nearly every timestamp, so a high-volume filter is assumed
    to have as many periods as firings.
    """
    changes = materialize(_find_version_changes(decisions))
    periods = Timeline(
        FILTER_KEY, ["valid_from", "filter_version", "instants_left"]
    ).scan(
        changes,
        periods_before=aggregate_preceding(F.sum, F.lit(1)),
        next=aggregate_following(F.min, F.struct("valid_from", "instants_left")),
    )
    first_seen = changes.groupBy(VERSION_KEY).agg(F.min("valid_from").alias("debut"))
    return skew_safe_lookup(periods, first_seen, VERSION_KEY).select(
        *FILTER_KEY,
        (F.zeroifnull("periods_before") + 1).cast("int").alias("period"),
        "filter_version",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        (F.col("instants_left") - F.zeroifnull("next.instants_left")).alias("instants"),
        (F.col("debut") < F.col("valid_from")).alias("seen_before"),
    )
