"""Sum values from a large lookup table over each document's words or n-grams.

The table is sharded by key and joined to the keys of all documents. Two broadcast structures of
bounded size limit skew and shuffle volume. The most frequent keys, which would overload their
shards, are resolved map-side, and a Bloom filter drops most missing keys before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import map_texts, to_lists

# The maximum number of keys to broadcast, and the Bloom filter size bounds in 64-bit words.
HOT_KEYS = 1 << 18
_DEFAULT_FILTER_WORDS = 1 << 18
_MAX_FILTER_WORDS = 1 << 22

# A key's low bits select a filter word; the 6-bit fields at these offsets select four bits in it.
_FILTER_SHIFTS = (32, 38, 44, 50)

# Maps a chunk of documents to each key's row index, the keys, and extra per-row metrics.
KeyReader = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, Mapping[str, np.ndarray]]
]


def collect_hot_rows(table: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect at most `limit` of the most frequent rows as columns, using a histogram cutoff."""
    bucket = F.floor(16 * F.log2("frequency"))
    histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, "right"
    )
    hot_rows = table.where(
        bucket >= histogram[num_buckets - 1][0] if num_buckets else F.lit(False)
    ).toArrow()
    return {
        name: hot_rows[name].to_numpy()
        for name in hot_rows.column_names
        if name != "frequency"
    }


def build_bloom_filter(table: DataFrame, num_keys: int = 0) -> np.ndarray:
    """Build a Bloom filter of the table's keys. `num_keys` sizes it at up to 32 bits per key."""
    num_words = min(
        max(_DEFAULT_FILTER_WORDS, 1 << (num_keys // 4).bit_length()), _MAX_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _FILTER_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(num_words - 1).alias("word")
    nonzero_words = (
        table.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def may_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in _FILTER_SHIFTS)
    )
    return (bloom_filter[keys & (len(bloom_filter) - 1)] & masks) == masks


def sum_by_document(
    docs: DataFrame,
    read_keys: KeyReader,
    metric_columns: Sequence[str],
    table: DataFrame,
    max_hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Sum the table's values over the keys of each `doc_id`, and add the reader's `metric_columns`.

    The materialized `table` has a unique, uniformly distributed `key`, a positive `frequency` that
    estimates how often the key is looked up, and value columns. Missing keys contribute nothing.
    All results are doubles, and `max_hot_keys` does not affect them.
    """
    value_columns = [name for name in table.columns if name not in ("key", "frequency")]
    hot_columns = collect_hot_rows(table, max_hot_keys)
    sc = docs.sparkSession.sparkContext
    lookup_bc = sc.broadcast(
        (pd.Index(hot_columns.pop("key")), hot_columns, build_bloom_filter(table))
    )

    def resolve_hot_keys(chunk: pa.RecordBatch) -> dict:
        hot_index, hot_values, bloom_filter = lookup_bc.value
        rows, keys, doc_metrics = read_keys(chunk)
        is_candidate = may_contain(bloom_filter, keys)
        rows = rows[is_candidate]
        keys = keys[is_candidate]
        positions = hot_index.get_indexer(keys)
        is_hot = positions >= 0
        hot_rows, positions = rows[is_hot], positions[is_hot]
        sums = {
            name: np.bincount(hot_rows, hot_values[name][positions], len(chunk))
            for name in value_columns
        }
        cold_keys = to_lists(
            keys[~is_hot], np.bincount(rows[~is_hot], minlength=len(chunk))
        )
        return {"doc_id": chunk["doc_id"], "keys": cold_keys, **sums, **doc_metrics}

    output_columns = [*value_columns, *metric_columns]
    schema = ", ".join(
        [
            "doc_id long, keys array<long>",
            *(f"{name} double" for name in output_columns),
        ]
    )

    # Pass each document's map-side sums through the join on an extra row, so texts are read once.
    keys = F.posexplode(F.array_prepend("keys", F.xxhash64("doc_id"))).alias(
        "nth", "key"
    )
    lookups = (
        map_texts(docs, resolve_hot_keys, schema)
        .select("doc_id", *output_columns, keys)
        .select(
            "doc_id",
            "key",
            F.when(F.col("nth") == 0, F.struct(*output_columns)).alias("own"),
        )
    )
    return (
        lookups.join(table, "key", "left")
        .where(F.col("own").isNotNull() | F.col("frequency").isNotNull())
        .groupBy("doc_id")
        .agg(
            *(
                F.sum(F.coalesce(f"own.{name}", name)).alias(name)
                for name in value_columns
            ),
            *(F.sum(f"own.{name}").alias(name) for name in metric_columns),
        )
    )
