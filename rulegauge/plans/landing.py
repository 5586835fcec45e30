"""Ingest raw logs into day-partitioned tables so that loads can use partition pruning."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.operators.events import has_ad
from rulegauge.session import run_concurrently
from rulegauge.sources.logs import Logs
from rulegauge.sources.schemas import LOG_SCHEMAS
from rulegauge.sources.tables import Database, DayTable
from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS


def ingest_logs(
    logs: Logs, target: Database, names: Collection[str] = LOG_SCHEMAS
) -> list[DayTable]:
    """Write all rows unchanged, overwriting the day partitions present in the logs.

    Every file is validated against its log's declared columns before anything is written.
    """
    for name in names:
        logs.require_columns(name)

    def ingest_log(name: str) -> DayTable:
        table = DayTable(target, name, LOG_SCHEMAS[name]).ensure()
        table.replace_partitions(logs.log(name))
        return table

    return run_concurrently(logs.spark, ingest_log, names)


def compute_log_control_totals(log_df: DataFrame, table_name: str) -> DataFrame:
    """Compute per-partition control totals to detect lost rows, duplicates and type changes."""
    row_counts = log_df.groupBy(log_df.columns).agg(F.count("*").alias("copies"))
    ad_counts = row_counts.groupBy(*DAY_PARTITION_COLUMNS, *AD_KEY).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("kinds")
    )
    return ad_counts.groupBy(
        F.lit(table_name).alias("table_name"), *DAY_PARTITION_COLUMNS
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum("kinds").alias("distinct_rows"),
        F.sum(F.when(has_ad(), 0).otherwise(F.col("copies"))).alias("rows_without_ad"),
        F.count_if(has_ad()).alias("ads"),
    )


def compute_ingested_control_totals(tables: Iterable[DayTable]) -> DataFrame:
    """Run `compute_log_control_totals` on ingested tables for source-to-target reconciliation."""
    return reduce(
        DataFrame.unionByName,
        (compute_log_control_totals(table.read(), table.name) for table in tables),
    )
