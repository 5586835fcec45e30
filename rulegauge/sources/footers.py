"""Schema validation for every Parquet file in a source, run on the executors.

Spark reads a column missing from a file as nulls, and schema merging would not reveal it either,
so each file's footer is read. Only one example per distinct schema is collected to the driver.
"""

import json
import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from rulegauge.functions.days import DateRange, partition_day
from rulegauge.sources.schemas import require_types
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS


def list_partition_files(
    spark: SparkSession, base_dir: str, days: DateRange
) -> DataFrame:
    """List the files in the partitions for `days`, or all files if not partitioned by day."""
    files_df = spark.read.load(base_dir, format="binaryFile")
    is_day_partitioned = set(DAY_PARTITION_COLUMNS) <= set(files_df.columns)
    return (
        files_df.where(days.holds(partition_day())) if is_day_partitioned else files_df
    )


def get_source_files_and_columns(
    df: DataFrame, days: DateRange
) -> tuple[DataFrame | None, set[str]]:
    """Return the files for `days` and the column names of the Parquet table that `df` scans.

    Returns None and an empty set unless `df` reads from a single Parquet table.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if leaves.size() != 1 or not leaves.head().simpleString(0).endswith(" parquet"):
        return None, set()
    paths = df.where(days.partitions())._jdf.inputFiles()
    files_df = DataFrame(spark.read.format("binaryFile")._jreader.load(paths), spark)
    date_parts = (
        F.regexp_substr("path", F.lit(rf"(?<=/{part}=)\d+"))
        for part in DAY_PARTITION_COLUMNS
    )
    day = F.make_date(*date_parts)
    return files_df.where(day.isNull() | days.holds(day)), set(
        leaves.head().schema().fieldNames()
    )


def _read_distinct_schemas(
    files_df: DataFrame, column_names: list[str]
) -> dict[str | None, str]:
    """Map each distinct schema of `column_names`, serialized as JSON, to an example file path.

    Files are opened by path unless `content` is provided. The None key represents unreadable files.
    """

    def read_file_schema(path: str, content: bytes | None = None) -> str | None:
        try:
            location = unquote(re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", path)))
            arrow_schema = pq.read_schema(
                location if content is None else pa.BufferReader(content)
            )
        except (OSError, pa.ArrowException):
            if content is None:
                return None
            raise
        types = dict.fromkeys(re.findall(r"/(\w+)=", path), "string")
        for field in (field for field in arrow_schema if field.name in column_names):
            dtype = from_arrow_type(field.type).simpleString()
            types[field.name] = "timestamp_ntz" if dtype == "timestamp" else dtype
        return json.dumps(types, sort_keys=True)

    def read_batch_schemas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = pa.array(
                [read_file_schema(**file) for file in batch.to_pylist()], pa.string()
            )
            yield pa.record_batch({"types": types, "path": batch["path"]})

    schemas_df = files_df.mapInArrow(read_batch_schemas, "types string, path string")
    return dict(schemas_df.groupBy("types").agg(F.min("path")).collect())


def require_columns_in_files(
    files_df: DataFrame, expected_schema: StructType, log_name: str
) -> None:
    """Validate each file's data and partition columns against `expected_schema`.

    Raises `SchemaMismatchError` with the path of an offending file.
    """
    schemas = _read_distinct_schemas(files_df.select("path"), expected_schema.names)
    if None in schemas:
        # PyArrow cannot access this storage directly, so read the file contents through Spark.
        schemas = _read_distinct_schemas(
            files_df.select("path", "content"), expected_schema.names
        )
    for schema_json, path in sorted(schemas.items()):
        require_types(
            json.loads(schema_json), expected_schema, f"{log_name}, file {path}"
        )
