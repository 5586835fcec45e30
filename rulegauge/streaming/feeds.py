"""Streaming sources for the event logs."""

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulegauge.session import run_concurrently
from rulegauge.sources.files import count_files
from rulegauge.sources.logs import Logs, read_parquet
from rulegauge.sources.schemas import LOG_SCHEMAS


def read_log_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a log's folder."""
    reader = spark.readStream.schema(Logs(spark, **{name: folder}).stored_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_logs(
    logs: Logs, names: Sequence[str], num_batches: int, staging_folder: str
) -> Logs:
    """Replay the named logs as streams of approximately `num_batches` micro-batches.

    Folders with enough files are streamed in place. A micro-batch cannot read part of a file, so
    any other source is first rewritten to `staging_folder` as smaller files.
    """
    spark = logs.spark

    def create_stream(name: str) -> DataFrame:
        folder = getattr(logs, name)
        log_df = logs.log(name)
        if not isinstance(folder, str) or count_files(log_df) < num_batches:
            folder = f"{staging_folder}/{name}"
            num_splits = num_batches * spark.sparkContext.defaultParallelism
            log_df.write.option(
                "maxRecordsPerFile", math.ceil(log_df.count() / num_splits)
            ).parquet(folder)
        file_count = count_files(read_parquet(spark, folder, LOG_SCHEMAS[name]))
        return read_log_stream(spark, name, folder, math.ceil(file_count / num_batches))

    return dataclasses.replace(
        logs, **dict(zip(names, run_concurrently(spark, create_stream, names)))
    )
