"""Backfill a date range in bulk, producing the same rows as the equivalent daily runs."""

from datetime import date

from pyspark.sql import functions as F

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.operators.dashboard import count_decisions
from rulegauge.operators.hits import to_hits, build_daily_outcomes, localize_outcomes
from rulegauge.operators.redundancy import filter_redundancy
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.quality import gate
from rulegauge.sources import files
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import rebalance_by_day
from rulegauge.sources.warehouse import Warehouse


def _write_hits(
    logs: Logs, target: Warehouse, days: DateRange, options: LoadOptions
) -> None:
    outcomes = build_daily_outcomes(
        logs.decisions, logs.actions, logs.zones, days, options
    )
    # Rebalance before exploding: each hit includes its full match list and is costly to shuffle.
    hits = to_hits(rebalance_by_day(localize_outcomes(outcomes, logs.zones)))
    target.hits.replace_days(hits, days, rebalance=False)


def _write_redundancy(
    logs: Logs, target: Warehouse, days: DateRange, options: LoadOptions
) -> None:
    scores = filter_redundancy(logs.verdicts, logs.decisions, days, options)
    target.redundancy.replace_days(scores, days)


def backfill_hits(
    logs: Logs,
    target: Warehouse,
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Overwrite only the hits partitions in `days`, clearing any that have no hits."""
    gate.validate_load_inputs(logs, days, options, [gate.HITS])
    _write_hits(logs, target, days, options)


def backfill_redundancy(
    logs: Logs,
    target: Warehouse,
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Overwrite only the redundancy partitions in `days`, clearing any that have no scores."""
    gate.validate_load_inputs(logs, days, options, [gate.REDUNDANCY])
    _write_redundancy(logs, target, days, options)


class BackfillCheckpoint:
    """Checkpoint of the days a named backfill has completed, stored alongside the tables."""

    def __init__(self, target: Warehouse, job: str) -> None:
        self._spark = target.spark
        self._location = f"{target.location}/backfill_progress/{job}"

    def finished(self) -> set[date]:
        if not files.glob(self._spark, self._location, "*.parquet"):
            return set()
        checkpoint_df = self._spark.read.schema("day date").parquet(self._location)
        return {row.day for row in checkpoint_df.collect()}

    def record(self, days: list[date]) -> None:
        days_df = self._spark.range(1, numPartitions=1).select(
            F.explode(F.lit(days)).alias("day")
        )
        days_df.write.parquet(self._location, mode="append")


def backfill_counts(
    target: Warehouse, job: str, days: DateRange = ALL_DAYS, days_per_commit: int = 31
) -> list[date]:
    """Rebuild the counts from the stored hits and return the days loaded by this run.

    Rerunning with the same `job` name skips completed days. A day is checkpointed only after its
    write succeeds, so a partially written day is overwritten on retry.
    """
    checkpoint = BackfillCheckpoint(target, job)
    stored_days = {*target.hits.days(), *target.counts.days()}
    pending_days = sorted(
        day for day in stored_days - checkpoint.finished() if day in days
    )
    for offset in range(0, len(pending_days), days_per_commit):
        batch_days = pending_days[offset : offset + days_per_commit]
        target.counts.replace_days(
            count_decisions(target.hits.read(batch_days)), batch_days
        )
        checkpoint.record(batch_days)
    return pending_days


def backfill_tables(
    logs: Logs,
    target: Warehouse,
    days: DateRange = ALL_DAYS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Rebuild hits, redundancy scores and counts. The next daily run refreshes the samples."""
    gate.validate_load_inputs(logs, days, options)
    _write_hits(logs, target, days, options)
    _write_redundancy(logs, target, days, options)
    target.counts.replace_days(count_decisions(target.hits.read(days)), days)
