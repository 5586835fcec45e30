"""Input validation that runs before a load writes to any table."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import DateRange, partition_day
from rulegauge.functions.payloads import is_bad_list
from rulegauge.functions.times import has_zone, parse_time
from rulegauge.operators.calendar import filter_by_trailing_days
from rulegauge.operators.events import is_from_filters
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.session import run_concurrently
from rulegauge.sources.logs import Logs

HITS = "filter_hits"
REDUNDANCY = "filter_redundancy"

_COUNT_COLUMNS = ["rows_checked", "bad_lists", "bad_times"]
_MAX_REPORTED_ERRORS = 10


class MalformedInputError(ValueError):
    """Raised when a strict load finds match lists or timestamps that cannot be parsed."""


def _count_validation_errors(
    log_df: DataFrame, load_name: str, window_days: int, zones: Mapping | None
) -> DataFrame:
    """Count errors per partition, emitting one row for each run date that reads the partition."""
    should_validate = is_from_filters()
    is_invalid_time = F.lit(False)
    if zones is not None:
        received = F.col("received")
        is_invalid_time = (
            has_zone(zones) & received.isNotNull() & parse_time(received).isNull()
        )
    daily_counts = log_df.groupBy(partition_day().alias("partition_day")).agg(
        F.count_if(should_validate).alias("rows_checked"),
        F.count_if(should_validate & is_bad_list(F.col("matches_json"))).alias(
            "bad_lists"
        ),
        F.count_if(should_validate & is_invalid_time).alias("bad_times"),
    )
    run_dates = F.sequence(
        "partition_day", F.date_add("partition_day", window_days - 1)
    )
    return daily_counts.withColumns(
        {"run_date": F.explode(run_dates), "load_name": F.lit(load_name)}
    )


def _summarize_validation_by_run(error_counts: DataFrame) -> DataFrame:
    totals = error_counts.groupBy("run_date", "load_name").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn("may_load", F.col("bad_lists") + F.col("bad_times") == 0)


def evaluate_strict_load_gate(
    logs: Logs, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Report whether each load passes strict validation, for every partition day in either log."""
    error_counts = _count_validation_errors(
        logs.decisions, HITS, options.lookback_days + 1, logs.zones
    ).unionByName(_count_validation_errors(logs.verdicts, REDUNDANCY, 1, None))
    run_dates = error_counts.select(F.col("partition_day").alias("run_date")).distinct()
    runs = run_dates.withColumn("load_name", F.explode(F.lit([HITS, REDUNDANCY])))
    return _summarize_validation_by_run(
        runs.join(error_counts, ["run_date", "load_name"], "left")
    )


def validate_load_inputs(
    logs: Logs,
    days: DateRange,
    options: LoadOptions,
    loads: Collection[str] = (HITS, REDUNDANCY),
) -> None:
    """Validate the input that `loads` read for `days`.

    Raises:
        SchemaMismatch: If a file in the input partitions is missing a column.
        MalformedInputError: In strict mode, if any load has malformed match lists or timestamps.
    """
    input_days = days.reaching_back(options.lookback_days if HITS in loads else 0)
    days_by_log = {"decision_events": input_days}
    if HITS in loads:
        days_by_log["moderator_actions"] = input_days
    if REDUNDANCY in loads:
        days_by_log["verdict_events"] = days
    run_concurrently(
        logs.spark,
        lambda name: logs.require_columns(name, days_by_log[name]),
        days_by_log,
    )
    if not options.strict:
        return
    error_counts = []
    if HITS in loads:
        decisions = filter_by_trailing_days(logs.decisions, days, options.lookback_days)
        error_counts.append(
            _count_validation_errors(
                decisions, HITS, options.lookback_days + 1, logs.zones
            )
        )
    if REDUNDANCY in loads:
        error_counts.append(
            _count_validation_errors(
                logs.verdicts.where(days.partitions()), REDUNDANCY, 1, None
            )
        )
    runs = _summarize_validation_by_run(reduce(DataFrame.unionByName, error_counts))
    failed_runs = runs.where(days.holds(F.col("run_date")) & ~F.col("may_load"))
    messages = [
        f"{run.load_name} for {run.run_date} reads {run.bad_lists} unreadable match lists"
        f" and {run.bad_times} unreadable times"
        for run in failed_runs.orderBy("run_date", "load_name").collect()
    ]
    if omitted_messages := messages[_MAX_REPORTED_ERRORS:]:
        messages[_MAX_REPORTED_ERRORS:] = [f"{len(omitted_messages)} more runs fail"]
    if messages:
        raise MalformedInputError("; ".join(messages))
