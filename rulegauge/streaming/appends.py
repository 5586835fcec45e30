"""Append-only streaming jobs that use Spark's file sink for exactly-once writes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulegauge.operators.calendar import add_calendar_columns, add_site_local_time
from rulegauge.operators.events import select_filter_triggers
from rulegauge.operators.hits import auto_rejects
from rulegauge.operators.matches import (
    decode_matches,
    explode_matches,
    parse_match_fields,
)
from rulegauge.sources.logs import Logs, read_parquet
from rulegauge.sources.schemas import DECISION_EVENTS_SCHEMA, TIME, columns
from rulegauge.streaming.job import StreamJob
from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS, MATCH_FIELDS


class AutoRejects(StreamJob):
    """Appends one row per match for each automatic rejection, partitioned by site-local date."""

    name = "auto_rejects"
    schema = columns(
        *AD_KEY,
        *MATCH_FIELDS,
        ("trigger_timestamp", TIME),
        "hours",
        *DAY_PARTITION_COLUMNS,
    )

    def writer(self, streams: Logs) -> DataStreamWriter:
        rejected_df = auto_rejects(select_filter_triggers(streams.decisions))
        localized_df = add_site_local_time(
            rejected_df, streams.zones, trigger_timestamp="trigger_at"
        )
        dated_df = add_calendar_columns(
            localized_df.dropna(subset="trigger_timestamp"), "trigger_timestamp"
        )
        matches_df = parse_match_fields(
            explode_matches(decode_matches(dated_df))
        ).select(self.schema.names)
        writer = matches_df.writeStream.format("parquet").partitionBy(
            *DAY_PARTITION_COLUMNS
        )
        return writer.option("path", f"{self.target.location}/{self.name}")

    def read(self) -> DataFrame:
        return read_parquet(
            self.target.spark, f"{self.target.location}/{self.name}", self.schema
        )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side combine, so without this step every copy of a
    heavily duplicated event would be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class DistinctDecisions(StreamJob):
    """Appends deduplicated decision events, regardless of how late a duplicate arrives.

    The state holds a 32-byte digest per event instead of the full event. It never expires, so use
    the RocksDB state store for high-volume streams.
    """

    name = "distinct_decisions"
    schema = DECISION_EVENTS_SCHEMA[: -len(DAY_PARTITION_COLUMNS)]

    def writer(self, streams: Logs) -> DataStreamWriter:
        events_df = _deduplicate_arrow_batches(
            streams.decisions.select(self.schema.names)
        )
        digest = F.unhex(F.sha2(F.to_json(F.array(*self.schema.names)), 256))
        distinct_df = (
            events_df.withColumn("digest", digest)
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        writer = distinct_df.writeStream.format("parquet")
        return writer.option("path", f"{self.target.location}/{self.name}")

    def read(self) -> DataFrame:
        return read_parquet(
            self.target.spark, f"{self.target.location}/{self.name}", self.schema
        )
