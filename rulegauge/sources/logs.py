"""Job inputs: decision events, moderator actions, verdict events and site time zones."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.functions.times import EPOCH, timestamp_ntz_literal
from rulegauge.sources import files, footers, schemas
from rulegauge.vocabulary import SITE_ZONES

# The time zone table is inlined as a literal in query plans, so its size is checked on read.
MAX_SITES = 10_000

Source = DataFrame | str


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema. Inference would turn partition value `01` into 1."""
    return spark.read.schema(schema).parquet(path)


def _resolve_source_column_names(
    log_name: str, schema: StructType, source_cols: Collection[str]
) -> dict[str, str]:
    """Map each column in `schema` to its name in a source that has the columns `source_cols`."""
    flattened_names = schemas.FLATTENED_NAMES.get(log_name, {})
    is_flattened = any(name in source_cols for name in flattened_names.values())
    return {
        name: (
            flattened_names.get(name, name)
            if is_flattened and name not in source_cols
            else name
        )
        for name in schema.names
    }


def _rename_schema_fields(
    schema: StructType, name_mapping: Mapping[str, str]
) -> StructType:
    return schemas.columns(
        *((name_mapping[column.name], column.dataType) for column in schema)
    )


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Conform `df` to a log's schema, or raise `SchemaMismatchError`.

    Renames flattened event columns and converts time-zone-aware timestamps to TIMESTAMP_NTZ in UTC.
    """
    name_mapping = _resolve_source_column_names(name, schema, df.columns)
    source_fields = {
        alias: df.schema[source_name]
        for alias, source_name in name_mapping.items()
        if source_name in df.columns
    }
    conformed_df = df.select(
        [
            _to_timestamp_ntz(column).alias(alias)
            for alias, column in source_fields.items()
        ]
    )
    schemas.require_columns(conformed_df.schema, schema, name)
    return conformed_df


def _to_timestamp_ntz(column: StructField) -> Column:
    if column.dataType == TimestampType():
        seconds = F.unix_micros(column.name).cast("decimal(18,0)") / 1_000_000
        return timestamp_ntz_literal(EPOCH) + F.make_dt_interval(secs=seconds)
    return F.col(column.name)


@dataclass(frozen=True)
class Logs:
    """Input sources for a run. Each is a Parquet path or a DataFrame, such as `spark.table(name)`.

    Sources are loaded lazily, so a job needs only the ones it reads. Columns may use either
    the canonical names or the flattened event names.
    """

    spark: SparkSession
    decision_events: Source | None = None
    moderator_actions: Source | None = None
    verdict_events: Source | None = None
    site_zones: Source | Mapping[str, str] = field(default_factory=SITE_ZONES.copy)
    timed_verdicts: Source | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> Logs:
        """Create `Logs` from the `<name>.parquet` files or directories in `input_dir`.

        Falls back to the built-in time zones if `site_zones` is absent.
        """
        names = [*schemas.LOG_SCHEMAS, "timed_verdicts"]
        if files.exists(spark, f"{input_dir}/site_zones.parquet"):
            names.append("site_zones")
        return cls(spark, **{name: f"{input_dir}/{name}.parquet" for name in names})

    def log(self, name: str) -> DataFrame:
        """Read one of the three logs with its declared schema."""
        return self._open(name, schemas.LOG_SCHEMAS[name])

    def stored_schema(self, name: str) -> StructType:
        """Return the declared schema of a path-based log, with the column names its files use."""
        return self._stored_schema(name, schemas.LOG_SCHEMAS[name])

    def require_columns(self, name: str, days: DateRange = ALL_DAYS) -> None:
        """Raise `SchemaMismatchError` if a log file for `days` has a missing or mistyped column.

        Spark would read the column as nulls, and a load would overwrite a full day with no rows.
        """
        source = self._source(name)
        schema = schemas.LOG_SCHEMAS[name]
        if isinstance(source, DataFrame):
            self.log(name)
            files_df, source_cols = footers.get_source_files_and_columns(source, days)
            source_schema = _rename_schema_fields(
                schema, _resolve_source_column_names(name, schema, source_cols)
            )
            if files_df is not None:
                expected_schema = StructType(
                    [column for column in source_schema if column.name in source_cols]
                )
                footers.require_columns_in_files(files_df, expected_schema, name)
        elif files.is_file(self.spark, source):
            source_schema, actual_types = self.stored_schema(name), self._sampled_types(
                source
            )
            schemas.require_types(actual_types, source_schema, f"{name}, file {source}")
        else:
            files_df = footers.list_partition_files(self.spark, source, days)
            footers.require_columns_in_files(files_df, self.stored_schema(name), name)

    @cached_property
    def decisions(self) -> DataFrame:
        return self.log("decision_events")

    @cached_property
    def actions(self) -> DataFrame:
        return self.log("moderator_actions")

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.log("verdict_events")

    @cached_property
    def timed(self) -> DataFrame:
        return self._open("timed_verdicts", schemas.TIMED_VERDICTS_SCHEMA)

    @cached_property
    def zones(self) -> dict[str, str]:
        """The IANA time zone of each site."""
        if isinstance(self.site_zones, Mapping):
            return dict(self.site_zones)
        sites = self._open("site_zones", schemas.SITE_ZONES_SCHEMA).take(MAX_SITES + 1)
        if len(sites) > MAX_SITES:
            raise ValueError(f"site_zones has more than {MAX_SITES} rows.")
        return dict(sorted(sites))

    @cached_property
    def _sampled_types(self) -> Callable[[str], dict[str, str]]:
        """A memoized function that infers column types from an arbitrary file at a path."""

        def infer_types(path: str) -> dict[str, str]:
            try:
                types = self.spark.read.parquet(path).dtypes
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                return {}
            return {
                name: "timestamp_ntz" if dtype == "timestamp" else dtype
                for name, dtype in types
            }

        return cache(infer_types)

    def _source(self, name: str) -> Source:
        if (source := getattr(self, name)) is None:
            raise ValueError(f"This job reads {name}, but no such source was given.")
        return source

    def _stored_schema(self, name: str, schema: StructType) -> StructType:
        source_cols = (
            self._sampled_types(self._source(name))
            if name in schemas.FLATTENED_NAMES
            else ()
        )
        return _rename_schema_fields(
            schema, _resolve_source_column_names(name, schema, source_cols)
        )

    def _open(self, name: str, schema: StructType) -> DataFrame:
        source = self._source(name)
        if isinstance(source, DataFrame):
            return conform_to_schema(source, schema, name)
        source_schema = self._stored_schema(name, schema)
        df = read_parquet(self.spark, source, source_schema)
        return df if source_schema == schema else df.toDF(*schema.names)
