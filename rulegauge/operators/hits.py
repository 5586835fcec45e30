"""Build the hits table: each filter match on an ad, with its moderation outcome."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.functions.times import has_zone, local_time
from rulegauge.operators.attribution import attribute_actions, add_decision_latency
from rulegauge.operators.calendar import (
    add_calendar_columns,
    filter_by_trailing_days,
    add_site_local_time,
)
from rulegauge.operators.events import (
    select_filter_triggers,
    select_final_actions,
    is_auto_reject,
)
from rulegauge.operators.matches import (
    decode_matches,
    explode_matches,
    parse_match_fields,
)
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.sources.schemas import FILTER_HITS_SCHEMA
from rulegauge.vocabulary import AD_KEY

_OUTCOME_COLUMNS = [
    *AD_KEY,
    "moderator_decision",
    "filter_decision",
    "matches_json",
    "trigger_at",
    "action_at",
]


def run_dates_for_partition(days: DateRange, lookback_days: int) -> Column:
    """Return the run dates in `days` whose lookback window includes the row's partition."""
    run_dates = F.array(
        *(F.date_add("partition_day", n) for n in range(lookback_days + 1))
    )
    return F.filter(run_dates, lambda run_date: days.holds(run_date))


def auto_rejects(triggers: DataFrame) -> DataFrame:
    """Select auto-reject triggers and label them 'autoreject'. Duplicates are kept."""
    return triggers.where(is_auto_reject()).withColumn(
        "moderator_decision", F.lit("autoreject")
    )


def union_outcomes(attributed_df: DataFrame, auto_rejected_df: DataFrame) -> DataFrame:
    """Union attributed actions with auto-rejects, which have null action time and latency."""
    combined_df = attributed_df.unionByName(auto_rejected_df, allowMissingColumns=True)
    return add_decision_latency(combined_df.select(_OUTCOME_COLUMNS))


def build_daily_outcomes(
    decisions: DataFrame,
    actions: DataFrame,
    timezones: Mapping[str, str],
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the outcomes for each run date in `days`, limiting each run to its lookback window.

    An outcome's run date is its local date. The run date is part of the attribution key, so a
    single pass over a date range produces the same rows as separate daily runs.
    """
    lookback_days = options.lookback_days

    def filter_to_run_window(events: DataFrame, time_col: str) -> DataFrame:
        # The explode blocks predicate pushdown, which would reparse the timestamp per predicate.
        local_date = local_time(F.col(time_col), timezones).cast("date")
        dated_df = events.withColumn("run_date", F.explode(F.array(local_date)))
        in_lookback_window = F.datediff("run_date", "partition_day").between(
            0, lookback_days
        )
        return dated_df.where(in_lookback_window & days.holds(F.col("run_date")))

    triggers = select_filter_triggers(
        filter_by_trailing_days(decisions, days, lookback_days).where(
            has_zone(timezones)
        )
    )
    final_actions = select_final_actions(
        filter_by_trailing_days(actions, days, lookback_days)
    )
    attributed_df = attribute_actions(
        triggers.withColumn("run_date", run_dates_for_partition(days, lookback_days)),
        filter_to_run_window(final_actions, "action_at").withColumn(
            "run_date", F.array("run_date")
        ),
        within=["run_date"],
    )
    return union_outcomes(
        attributed_df, filter_to_run_window(auto_rejects(triggers), "trigger_at")
    )


def localize_outcomes(outcomes: DataFrame, timezones: Mapping[str, str]) -> DataFrame:
    """Add site-local timestamps and calendar columns.

    The calendar columns use the action time, falling back to the trigger time.
    """
    localized_df = add_site_local_time(
        outcomes,
        timezones,
        trigger_timestamp="trigger_at",
        moderator_decision_timestamp="action_at",
    )
    outcome_time = F.coalesce("moderator_decision_timestamp", "trigger_timestamp")
    return add_calendar_columns(
        localized_df.withColumn("settled_at", outcome_time), "settled_at"
    )


def to_hits(local_outcomes: DataFrame) -> DataFrame:
    """Explode outcomes to one row per match, in the hits table schema."""
    latency_df = local_outcomes.withColumn(
        "date_diff_min", F.col("latency_min").cast("string")
    )
    hits = parse_match_fields(explode_matches(decode_matches(latency_df)))
    return hits.withColumnRenamed("match_list", "filter_legacy").select(
        FILTER_HITS_SCHEMA.names
    )


def filter_hits(
    decisions: DataFrame,
    actions: DataFrame,
    timezones: Mapping[str, str],
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the hits table rows for `days`."""
    return to_hits(
        localize_outcomes(
            build_daily_outcomes(decisions, actions, timezones, days, options),
            timezones,
        )
    )
