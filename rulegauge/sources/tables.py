"""Parquet tables with partition-level writes, typically partitioned by day."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulegauge.functions.days import (
    ALL_DAYS,
    DateRange,
    day_texts,
    is_in_days,
    partition_day,
)
from rulegauge.sources import files
from rulegauge.sources.schemas import require_columns
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS

Days = DateRange | Collection[date]


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_in_partition_days(days: Days) -> Column:
    """Return a predicate matching rows whose partition date is in `days`."""
    if isinstance(days, DateRange):
        return days.partitions()
    if not days:
        return F.lit(False)
    return DateRange(min(days), max(days)).partitions() & is_in_days(
        partition_day(), days
    )


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance before writing so large days are split across tasks and small days get one file."""
    return df.hint("rebalance", *DAY_PARTITION_COLUMNS)


@dataclass(frozen=True)
class Database:
    """A storage location for tables and the catalog database that exposes them to dashboards.

    The default name is derived from the location, so later runs resolve to the same database.
    """

    spark: SparkSession
    location: str
    name: str | None = None

    def __post_init__(self) -> None:
        # The catalog would resolve a relative location against its own warehouse directory.
        object.__setattr__(
            self, "location", files.qualify_path(self.spark, self.location)
        )

    @property
    def identifier(self) -> str:
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        return _quote_sql_identifier(self.name or f"rulegauge_{digest[:16]}")

    def ensure(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.identifier} LOCATION {_quote_sql_literal(self.location)}"
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table.

    `partition_columns` must come last in the schema and hold simple strings or numbers.
    """

    database: Database
    name: str
    schema: StructType
    partition_columns: Sequence[str]

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def identifier(self) -> str:
        return f"{self.database.identifier}.{_quote_sql_identifier(self.name)}"

    @property
    def location(self) -> str:
        return f"{self.database.location}/{self.name}"

    def ensure(self) -> Self:
        """Validate the existing table's schema, or create the table and recover its partitions."""
        if self.spark.catalog.tableExists(self.identifier):
            require_columns(
                self.spark.table(self.identifier).schema, self.schema, self.name
            )
            return self
        self.database.ensure()
        files.make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({self.schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(self.partition_columns)})"
            f" LOCATION {_quote_sql_literal(self.location)}"
        )
        if files.glob(self.spark, self.location, f"{self.partition_columns[0]}=*"):
            self.spark.catalog.recoverPartitions(self.identifier)
        return self

    def partitions(self) -> list[tuple[str, ...]]:
        """Return each partition's values as strings, using only catalog metadata."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return [
            tuple(part.partition("=")[2] for part in path.split("/"))
            for (path,) in paths
        ]

    def read_where(self, condition: Column) -> DataFrame:
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier).where(condition)

    def append(self, df: DataFrame, sort_columns: Sequence[Column] = ()) -> None:
        """Append rows to their partitions, sorted by `sort_columns` within each file."""
        balanced_df = self._conformed(df).hint("rebalance", *self.partition_columns)
        self._insert(
            "INTO",
            balanced_df.sortWithinPartitions(*self.partition_columns, *sort_columns),
        )

    def replace_partitions(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Dynamically overwrite the partitions present in `df`, once all new files are written.

        Set `rebalance=False` if `df` has already been repartitioned for writing.
        """
        conformed_df = self._conformed(df)
        balanced_df = (
            conformed_df.hint("rebalance", *self.partition_columns)
            if rebalance
            else conformed_df
        )
        self._insert("OVERWRITE", balanced_df)

    def replace_where(
        self, df: DataFrame, condition: Column, *, rebalance: bool = True
    ) -> None:
        """Overwrite all partitions matching `condition` with `df`, whose rows must also match it.

        One file name per partition is recorded as a sentinel. If that file still exists after the
        write, the partition received no new rows and is cleared.
        """
        file_name, sentinels = F.col("_metadata.file_name"), []
        if self.partitions():
            by_partition = self.read_where(condition).groupBy(*self.partition_columns)
            sentinels = by_partition.agg(F.min(file_name)).collect()
        self.replace_partitions(df, rebalance=rebalance)
        if sentinels:
            sentinel_df = self.read_where(
                condition & file_name.isin([row[-1] for row in sentinels])
            )
            remaining = (
                sentinel_df.groupBy(*self.partition_columns)
                .agg(F.min(file_name))
                .collect()
            )
            self.clear(row[:-1] for row in set(remaining) & set(sentinels))

    def clear(self, partitions: Iterable[Sequence]) -> None:
        """Truncate and drop partitions, each identified by its leading partition values.

        Dropping alone would leave the files in place, and they would reappear on the next append.
        """
        for values in partitions:
            static_columns = self.partition_columns[: len(values)]
            spec = self._spec(values)
            full_spec = ", ".join([spec, *self.partition_columns[len(values) :]])
            self._insert(
                "OVERWRITE",
                self.spark.range(0).to(self.schema).drop(*static_columns),
                full_spec,
            )
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS PARTITION ({spec})"
            )

    def _spec(self, values: Sequence) -> str:
        pairs = zip(self.partition_columns, values)
        return ", ".join(
            f"{name} = {_quote_sql_literal(str(value))}" for name, value in pairs
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _insert(self, mode: str, df: DataFrame, spec: str = "") -> None:
        """Insert `df`, limiting overwrites to the target partitions regardless of session config.

        Each write uses its own attempt ID. With the shared default, it would also commit files
        left by the completed tasks of a killed write, duplicating their rows.
        """
        attempt_id = secrets.randbelow(2**31)
        partition_clause = spec and f"PARTITION ({spec})"
        options = (
            f"'partitionOverwriteMode' = '{'static' if partition_clause else 'dynamic'}',"
            f" 'mapreduce.job.application.attempt.id' = '{attempt_id}'"
        )
        statement = f"INSERT {mode} {self.identifier} WITH ({options}) {partition_clause} TABLE {{rows}}"
        # A streaming micro-batch has its own SparkSession and can only be referenced from it.
        df.sparkSession.sql(statement, rows=df)


@dataclass(frozen=True)
class DayTable(PartitionedTable):
    """A table partitioned by `year`, `month`, `day` and optionally additional columns."""

    partition_columns: Sequence[str] = tuple(DAY_PARTITION_COLUMNS)

    def days(self) -> list[date]:
        """Return the partition dates in ascending order, using only catalog metadata."""
        return sorted({date(*map(int, values[:3])) for values in self.partitions()})

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return self.read_where(is_in_partition_days(days))

    def replace_day(self, df: DataFrame, day: date) -> None:
        """Overwrite all data for `day` with `df`. An empty DataFrame clears the day."""
        data_df = self._conformed(df).drop(*DAY_PARTITION_COLUMNS)
        self._insert("OVERWRITE", data_df, self._spec(day_texts(day)))

    def replace_days(
        self, df: DataFrame, days: Days = ALL_DAYS, *, rebalance: bool = True
    ) -> None:
        """Overwrite all data for `days` in one job. Every row of `df` must fall within `days`."""
        self.replace_where(df, is_in_partition_days(days), rebalance=rebalance)

    def clear_days(self, days: Iterable[date]) -> None:
        self.clear(map(day_texts, days))
