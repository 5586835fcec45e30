"""Query entry points that run the table-writing jobs on a folder of logs.

Each query writes to a new location in the cluster's shared folder and reads back the result.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.options import DEFAULT_RUN_DATE, DEFAULT_OPTIONS
from rulegauge.plans import daily, landing, upserts
from rulegauge.plans.backfill import (
    backfill_counts,
    backfill_hits,
    backfill_redundancy,
    backfill_tables,
)
from rulegauge.session import make_unique_location
from rulegauge.sources.logs import Logs
from rulegauge.sources.snapshots import SnapshotTable
from rulegauge.sources.tables import Database
from rulegauge.sources.warehouse import Warehouse

TWO_WEEKS = DateRange(DEFAULT_RUN_DATE - timedelta(7), DEFAULT_RUN_DATE + timedelta(6))


def filter_hits(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one day's filter hits with the ad, moderator decision and decision latency."""
    target = Warehouse.fresh(spark)
    daily.load_hits(Logs.in_folder(spark, folder), target, run_date)
    return target.hits.read(DateRange.of(run_date))


def filter_redundancy(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each filter's detections, sole detections and false positives for one day."""
    target = Warehouse.fresh(spark)
    daily.load_redundancy(Logs.in_folder(spark, folder), target, run_date)
    return target.redundancy.read(DateRange.of(run_date))


def filter_decision_counts(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load one day's hits and aggregate them into decision counts."""
    target = Warehouse.fresh(spark)
    daily.load_hits(Logs.in_folder(spark, folder), target, run_date)
    daily.load_counts(target, run_date)
    return target.counts.read(DateRange.of(run_date))


def filter_review_samples(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the five latest accepted hits per filter version from a three-day window."""
    target = Warehouse.fresh(spark)
    days = DateRange.of(run_date).reaching_back(DEFAULT_OPTIONS.sample_days_back)
    backfill_hits(Logs.in_folder(spark, folder), target, days)
    daily.load_samples(target, run_date)
    return target.samples.read()


def daily_refresh(
    spark: SparkSession,
    folder: str,
    run_date: date = DEFAULT_RUN_DATE,
    num_prior_runs: int = 2,
) -> DataFrame:
    """Run the daily loads through `run_date` and return control totals for all four tables."""
    logs = Logs.in_folder(spark, folder)
    target = Warehouse.fresh(spark)
    for day in DateRange.of(run_date).reaching_back(num_prior_runs).dates():
        daily.refresh_day(logs, target, day)
    return daily.compute_control_totals(target)


def refresh_rolling_sample(
    spark: SparkSession, folder: str, days: DateRange = TWO_WEEKS
) -> DataFrame:
    """Purge and append samples for each day in order, then return the samples table."""
    target = Warehouse.fresh(spark)
    sampled_days = days.reaching_back(DEFAULT_OPTIONS.sample_days_back)
    backfill_hits(Logs.in_folder(spark, folder), target, sampled_days)
    for day in days.dates():
        daily.load_samples(target, day)
    return target.samples.read()


def backfill(spark: SparkSession, folder: str, days: DateRange = ALL_DAYS) -> DataFrame:
    """Backfill the hits, redundancy and counts tables and return their control totals."""
    target = Warehouse.fresh(spark)
    backfill_tables(Logs.in_folder(spark, folder), target, days)
    return daily.compute_control_totals(target, days)


def backfill_filter_hits(
    spark: SparkSession, folder: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Backfill the hits table in one job and return it. Defaults to the full history."""
    target = Warehouse.fresh(spark)
    backfill_hits(Logs.in_folder(spark, folder), target, days)
    return target.hits.read(days)


def backfill_filter_redundancy(
    spark: SparkSession, folder: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Backfill the redundancy table in one job and return it. Defaults to the full history."""
    target = Warehouse.fresh(spark)
    backfill_redundancy(Logs.in_folder(spark, folder), target, days)
    return target.redundancy.read(days)


def backfill_decision_counts(
    spark: SparkSession, folder: str, pause_at: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the full counts table from a backfill that pauses and resumes from its checkpoint."""
    target = Warehouse.fresh(spark)
    backfill_hits(Logs.in_folder(spark, folder), target)
    backfill_counts(target, "history", DateRange(last=pause_at - timedelta(1)))
    backfill_counts(target, "history")
    return target.counts.read()


def land_source_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the three logs into partitioned tables and return daily row and ad counts."""
    target = Database(spark, make_unique_location(spark, "landing"))
    return landing.compute_ingested_control_totals(
        landing.ingest_logs(Logs.in_folder(spark, folder), target)
    )


def _build_delivery_batches(split_date: date) -> list[tuple[str, DateRange]]:
    """Split history into two batches at `split_date`, repeating the second to simulate a retry."""
    history_batch = ("history", DateRange(last=split_date - timedelta(1)))
    recent_batch = (f"from-{split_date}", DateRange(first=split_date))
    return [history_batch, recent_batch, recent_batch]


def filter_catalog_upsert(
    spark: SparkSession, folder: str, split_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert batches of triggers and return the catalog of all observed filter versions."""
    logs = Logs.in_folder(spark, folder)
    catalog = SnapshotTable(spark, make_unique_location(spark, "filter-catalog"))
    for batch_id, days in _build_delivery_batches(split_date):
        upserts.merge_filter_catalog(
            catalog, batch_id, logs.decisions.where(days.partitions())
        )
    return upserts.read_filter_catalog(catalog)


def ad_state_upsert(
    spark: SparkSession, folder: str, split_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert batches of events and return the current moderation state of each ad."""
    logs = Logs.in_folder(spark, folder)
    states = SnapshotTable(spark, make_unique_location(spark, "ad-states"))
    for batch_id, days in _build_delivery_batches(split_date):
        partition_filter = days.partitions()
        upserts.merge_ad_states(
            states,
            batch_id,
            logs.decisions.where(partition_filter),
            logs.actions.where(partition_filter),
        )
    return upserts.read_ad_states(states)
