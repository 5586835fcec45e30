"""Quarantine log rows that the loads cannot fully process."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulegauge.functions.days import ALL_DAYS, DateRange, partition_day
from rulegauge.functions.payloads import is_bad_list
from rulegauge.functions.times import has_zone, parse_time
from rulegauge.operators.events import has_ad
from rulegauge.session import run_concurrently
from rulegauge.sources import schemas
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import Database, PartitionedTable
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS


def add_quarantine_reasons(log_df: DataFrame, zones: Mapping[str, str]) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed validation rules (empty for valid rows).

    A rule is skipped if the log does not have the column it checks.
    """
    rules = [
        ("no_ad", "ad_id", ~has_ad()),
        ("unknown_site", "site_code", F.isnotnull("site_code") & ~has_zone(zones)),
        ("no_time", "received", parse_time(F.col("received")).isNull()),
        ("no_time", "received_at", F.isnull("received_at")),
        ("bad_list", "matches_json", is_bad_list(F.col("matches_json"))),
        (
            "bad_embedded",
            "other_verdicts_json",
            is_bad_list(F.col("other_verdicts_json")),
        ),
    ]
    violations = (
        F.when(condition, reason)
        for reason, column, condition in rules
        if column in log_df.columns
    )
    return log_df.withColumn("reasons", F.concat_ws(",", *violations))


def quarantine_logs(
    logs: Logs, target: Database, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Partition each log's rows for `days` by validation status and return the quarantined rows.

    A single write per log produces `status=clean` and `status=quarantined` directories, each
    partitioned by day. The clean directory can be used directly as input to the loads.
    """
    zones = logs.zones
    status = F.when(F.col("reasons") == "", "clean").otherwise("quarantined")

    def quarantine_log(name: str) -> DataFrame:
        data_fields = [
            field
            for field in schemas.LOG_SCHEMAS[name]
            if field.name not in DAY_PARTITION_COLUMNS
        ]
        schema = StructType(
            [
                *data_fields,
                *schemas.columns("reasons", "status", *DAY_PARTITION_COLUMNS),
            ]
        )
        table = PartitionedTable(
            target, name, schema, ["status", *DAY_PARTITION_COLUMNS]
        ).ensure()
        labeled_df = add_quarantine_reasons(
            logs.log(name).where(days.partitions()), zones
        )
        table.replace_where(labeled_df.withColumn("status", status), days.partitions())
        return table.read_where(
            days.partitions() & (F.col("status") == "quarantined")
        ).select(
            F.lit(name).alias("table_name"),
            F.col("ad_id").cast("string"),
            "site_code",
            partition_day().alias("partition_day"),
            "reasons",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(logs.spark, quarantine_log, schemas.LOG_SCHEMAS),
    )
