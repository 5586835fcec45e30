"""Daily job that loads the four dashboard tables for one date.

Each load overwrites the output of earlier attempts for that date. To recover from a failure or
pick up late-arriving events, rerun the job with the same arguments.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import ALL_DAYS, DateRange, partition_day
from rulegauge.operators.dashboard import count_decisions, review_samples, sample_order
from rulegauge.operators.hits import filter_hits
from rulegauge.operators.redundancy import filter_redundancy
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.quality import gate
from rulegauge.session import background, materialize
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import DayTable
from rulegauge.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class DailyLoadError(RuntimeError):
    """Raised when a daily run fails partway. `finished` lists the tables already loaded."""

    def __init__(self, run_date: date, table: str, finished: list[str]) -> None:
        super().__init__(
            f"The run for {run_date} stopped at {table}; finished: {finished}"
        )
        self.run_date = run_date
        self.table = table
        self.finished = finished


def _write_hits(
    logs: Logs, target: Warehouse, run_date: date, options: LoadOptions
) -> None:
    hits = filter_hits(
        logs.decisions, logs.actions, logs.zones, DateRange.of(run_date), options
    )
    target.hits.replace_day(hits, run_date)


def _compute_scores(logs: Logs, run_date: date, options: LoadOptions) -> DataFrame:
    return filter_redundancy(
        logs.verdicts, logs.decisions, DateRange.of(run_date), options
    )


def load_hits(
    logs: Logs,
    target: Warehouse,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Validate the input and write the hits resolved on `run_date` in site-local time."""
    gate.validate_load_inputs(logs, DateRange.of(run_date), options, [gate.HITS])
    _write_hits(logs, target, run_date, options)


def load_redundancy(
    logs: Logs,
    target: Warehouse,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Validate the input and write redundancy scores for verdicts that arrived on `run_date`."""
    gate.validate_load_inputs(logs, DateRange.of(run_date), options, [gate.REDUNDANCY])
    target.redundancy.replace_day(_compute_scores(logs, run_date, options), run_date)


def load_counts(target: Warehouse, run_date: date) -> None:
    """Aggregate the stored hits for `run_date` into the decision counts table."""
    target.counts.replace_day(
        count_decisions(target.hits.read(DateRange.of(run_date))), run_date
    )


def get_days_to_purge(
    stored_days: Iterable[date], run_date: date, options: LoadOptions
) -> list[date]:
    """Return the partition dates to purge before appending new samples."""
    if options.mend_sample_purge:
        return [day for day in stored_days if day <= run_date]
    return [
        day
        for day in stored_days
        if day.year <= run_date.year
        and day.month <= run_date.month
        and day.day <= run_date.day
    ]


def _build_samples(
    target: Warehouse, run_date: date, options: LoadOptions
) -> DataFrame:
    recent_hits = target.hits.read(
        DateRange.of(run_date).reaching_back(options.sample_days_back)
    )
    return review_samples(recent_hits, options.sample_size)


def _write_samples(
    samples: DataFrame, target: Warehouse, run_date: date, options: LoadOptions
) -> None:
    target.samples.clear_days(
        get_days_to_purge(target.samples.days(), run_date, options)
    )
    target.samples.append(samples, sample_order())


def load_samples(
    target: Warehouse, run_date: date, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Purge old samples, then append new ones from the stored hits in the lookback window.

    Without `mend_sample_purge`, the first runs of a month append to the previous month's last
    partitions instead of overwriting them, and each rerun appends again.
    """
    _write_samples(_build_samples(target, run_date, options), target, run_date, options)


def refresh_day(
    logs: Logs,
    target: Warehouse,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load hits, redundancy, counts and samples for `run_date`, in that order.

    Scores and samples are small, and are computed in the background while earlier tables load.

    Raises:
        SchemaMismatch: If a required input file is missing a column. Raised before any write.
        MalformedInputError: If strict mode finds malformed input. Raised before any write.
        DailyLoadError: If a load fails. Hits, scores and counts for other days are unaffected.
    """
    gate.validate_load_inputs(logs, DateRange.of(run_date), options)
    loaded_tables = []

    @contextmanager
    def track_load(table: str) -> Iterator[None]:
        try:
            yield
        except Exception as exc:
            raise DailyLoadError(run_date, table, loaded_tables) from exc
        loaded_tables.append(table)
        logger.info("Loaded %s for %s", table, run_date)

    with background(logs.spark) as submit:
        scores_future = submit(
            lambda: materialize(_compute_scores(logs, run_date, options))
        )
        with track_load("filter_hits"):
            _write_hits(logs, target, run_date, options)
        samples_future = submit(
            lambda: materialize(_build_samples(target, run_date, options))
        )
        with track_load("filter_redundancy"):
            target.redundancy.replace_day(scores_future.result(), run_date)
        with track_load("filter_decision_counts"):
            load_counts(target, run_date)
        with track_load("filter_review_samples"):
            _write_samples(samples_future.result(), target, run_date, options)


def _read_stored_totals(target: Warehouse, days: DateRange, suffix: str) -> DataFrame:
    """Return hit and decision totals per day and site, in columns ending with `suffix`."""
    keys = [partition_day().alias("run_date"), "site_code"]
    hits = target.hits.read(days).select(
        *keys, F.lit(1).alias("hits"), F.lit(0).alias("decisions")
    )
    counts = target.counts.read(days).select(*keys, F.lit(0), "total_decisions")
    agg_exprs = (
        F.sum(name).alias(f"{name}_{suffix}") for name in ("hits", "decisions")
    )
    return hits.union(counts).groupBy("run_date", "site_code").agg(*agg_exprs)


def rerun_day(
    logs: Logs,
    target: Warehouse,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
    report_days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Reload a day's hits and counts to pick up late events, and return before/after totals."""
    before = materialize(_read_stored_totals(target, report_days, "before"))
    load_hits(logs, target, run_date, options)
    load_counts(target, run_date)
    after = _read_stored_totals(target, report_days, "after")
    combined = before.unionByName(after, allowMissingColumns=True)
    metric_columns = [
        "hits_before",
        "hits_after",
        "decisions_before",
        "decisions_after",
    ]
    return combined.groupBy("run_date", "site_code").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )


def compute_control_totals(target: Warehouse, days: DateRange = ALL_DAYS) -> DataFrame:
    """Compute control totals per table, day and site for reconciling two warehouses or runs."""

    def compute_table_totals(table: DayTable, control_expr: Column) -> DataFrame:
        df = table.read(days).withColumn("table_name", F.lit(table.name))
        grouped = df.groupBy(
            "table_name", partition_day().alias("partition_day"), "site_code"
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("filter_id").alias("distinct_filters"),
            F.zeroifnull(control_expr).alias("control_total"),
        )

    table_totals = [
        compute_table_totals(target.hits, F.sum(F.col("date_diff_min").cast("long"))),
        compute_table_totals(target.redundancy, F.sum("filter_detection")),
        compute_table_totals(target.counts, F.sum("total_decisions")),
        compute_table_totals(target.samples, F.count_distinct("ad_id")),
    ]
    return reduce(DataFrame.unionByName, table_totals)
