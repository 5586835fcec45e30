"""Utilities for spans: (`doc_id`, `start`, `end`) rows identifying the words `[start, end)`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small
from rulegauge.llm.arrays import owners
from rulegauge.llm.words import Words
from rulegauge.session import materialize

SPANS = "array<struct<start: int, end: int>>"

_SPANS_PER_NARROW_ROW = 8


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start"))
    merged_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opens", new_start)
        .select("doc_id", merged_start.alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )


def collect_span_lists(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a sorted `spans` array.

    The array size is bounded by the document's length.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return spans.groupBy("doc_id").agg(sorted_spans.cast(SPANS).alias("spans"))


def words_covered(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def pack_spans(spans: DataFrame) -> DataFrame:
    """Materialize each document's spans as `start` and `end` arrays, broadcasting them if small."""
    packed = materialize(
        collect_span_lists(spans).select("doc_id", "spans.start", "spans.end")
    )
    (weighted_row_count,) = packed.agg(
        F.sum(1 + F.size("start") / _SPANS_PER_NARROW_ROW)
    ).first()
    return broadcast_if_small(packed, weighted_row_count or 0)


def with_spans(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """Inner join documents to the output of `pack_spans`, adding a `spans` array column."""
    spans = F.arrays_zip("start", "end").alias("spans")
    return docs.join(packed, "doc_id").select(*docs.columns, spans)


def locate_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end offsets into `words` for each span in a batch."""
    spans = batch["spans"].flatten()
    row = owners(batch["spans"].value_lengths().to_numpy())
    starts, ends = (
        words.bounds[row] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    return row, starts, ends
