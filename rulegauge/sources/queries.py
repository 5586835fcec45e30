"""Predefined queries that read a directory of logs and write warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.operators.hits import filter_hits
from rulegauge.operators.redundancy import classify_verdicts, filter_scorecard
from rulegauge.options import DEFAULT_RUN_DATE
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import rebalance_by_day
from rulegauge.sources.warehouse import Warehouse
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS


def _build_hits(logs: Logs, days: DateRange = ALL_DAYS) -> DataFrame:
    return filter_hits(logs.decisions, logs.actions, logs.zones, days)


def scan_decision_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the decision log with its declared schema."""
    return Logs.in_folder(spark, input_dir).decisions


def scan_moderator_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the moderator action log with its declared schema."""
    return Logs.in_folder(spark, input_dir).actions


def scan_verdict_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the verdict log with its declared schema."""
    return Logs.in_folder(spark, input_dir).verdicts


def scan_filter_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all hits and read them back using only the warehouse location, as a later run would."""
    target = Warehouse.fresh(spark)
    target.hits.replace_days(_build_hits(Logs.in_folder(spark, input_dir)))
    return Warehouse(spark, target.location).hits.read()


def ensure_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all hits from a table created over existing day partition directories."""
    target = Warehouse.fresh(spark)
    hits = rebalance_by_day(_build_hits(Logs.in_folder(spark, input_dir)))
    hits.write.parquet(
        f"{target.location}/filter_hits", partitionBy=DAY_PARTITION_COLUMNS
    )
    return target.hits.read()


def replace_day(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load all hits, overwrite the `run_date` partition and return the full table."""
    logs = Logs.in_folder(spark, input_dir)
    target = Warehouse.fresh(spark)
    target.hits.replace_days(_build_hits(logs))
    target.hits.replace_day(_build_hits(logs, DateRange.of(run_date)), run_date)
    return target.hits.read()


def append_conformed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the full scorecard to the redundancy table, conformed to its schema, and return it."""
    logs = Logs.in_folder(spark, input_dir)
    target = Warehouse.fresh(spark)
    target.redundancy.append(
        filter_scorecard(classify_verdicts(logs.verdicts, logs.decisions))
    )
    return target.redundancy.read()
