"""Sharding and per-task lookups for the language model's context weights and vocabulary."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rulegauge.llm.arrays import (
    sizes_to_offsets,
    from_binaries,
    argsort_and_count,
    map_batches,
    mix64,
    owners,
    concat_ranges,
    to_binaries,
    unmix64,
)
from rulegauge.llm.key_index import KeyIndex, ShardFilters
from rulegauge.llm.maxent import FACTORS, WIDTH, Feature, raw_row_keys
from rulegauge.session import materialize_and_release

# Number of context hash bits used for shard assignment.
PLACE_BITS = 28

CELL_DTYPE = np.dtype([("outcome", "u1"), ("weight", "f4")])

# A shard's weight rows and word counts are serialized into a single record, called a part.
_ROW_PART_DTYPES = {"keys": np.int64, "cells": CELL_DTYPE, "sizes": np.uint8}
_WORD_PART_DTYPES = {"words": np.int64, "counts": np.int64}


def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes.view(np.uint64)) >> 64 - PLACE_BITS).view(np.int64)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return hash_to_bucket(hashes) * num_shards >> PLACE_BITS


def cells_to_gains(cells: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Convert sparse weight rows to a dense gain matrix, prepending a neutral row of ones."""
    gains = np.ones((1 + len(sizes), WIDTH), np.float32)
    gains[1:].put(
        owners(sizes) * WIDTH + cells["outcome"], np.exp(cells["weight"].copy())
    )
    return gains


@dataclass(frozen=True)
class Rows:
    """A subset of the sparse weight rows. Raw keys map to 1-based indices, and row 0 is empty."""

    keys: KeyIndex
    cells: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "Rows":
        """Build from the `key` and `weights` columns of the context weight table."""
        return cls(
            KeyIndex(_to_raw_keys(keys)),
            *from_binaries(pa.array(weights, pa.binary()), CELL_DTYPE),
        )

    @classmethod
    def unpacked(cls, parts: pa.Table) -> "Rows":
        keys, cells, sizes = _unpack_parts(parts, _ROW_PART_DTYPES)
        return cls(KeyIndex(keys), cells, sizes)

    @cached_property
    def _all_gains(self) -> np.ndarray:
        return cells_to_gains(self.cells, self.sizes)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.append(0, sizes_to_offsets(self.sizes))

    def take(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells of the given rows and the cell count of each row."""
        starts = self._bounds.take(row_indices)
        sizes = self._bounds[1:].take(row_indices) - starts
        return self.cells.take(concat_ranges(starts, sizes)), sizes

    def numbers(self, codes: np.ndarray, context: np.ndarray) -> list[np.ndarray]:
        """Look up the row index for each token's context, returning one array per factor."""
        return [
            self.keys.find(raw_row_keys(factor, codes, context))
            for factor in range(FACTORS)
        ]

    def features(self, codes: np.ndarray, context: np.ndarray) -> list[Feature]:
        return [
            (self._all_gains, row_indices)
            for row_indices in self.numbers(codes, context)
        ]

    def few_features(self, codes: np.ndarray, context: np.ndarray) -> Iterator[Feature]:
        """Like `features`, but densify only the matched rows. Intended for small token batches."""
        for row_indices in self.numbers(codes, context):
            is_found = row_indices > 0
            yield cells_to_gains(
                *self.take(row_indices.compress(is_found))
            ), is_found.cumsum() * is_found


@dataclass(frozen=True)
class WordCounts:
    """A log-count lookup for a subset of the vocabulary."""

    keys: KeyIndex
    logs: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "WordCounts":
        return cls(KeyIndex(keys), np.log10(np.append(0, counts) + 1))

    @classmethod
    def unpacked(cls, parts: pa.Table) -> "WordCounts":
        return cls.of(*_unpack_parts(parts, _WORD_PART_DTYPES))

    def log_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return log10(count + 1) for each key, or zero if the key is not in this subset."""
        return self.logs.take(self.keys.find(keys))


def _to_raw_keys(hashed_keys: np.ndarray) -> np.ndarray:
    """Convert table keys back to `raw_row_keys`, so lookups need not hash each token's key."""
    return unmix64(hashed_keys.view(np.uint64)).view(np.int64)


def _unpack_parts(parts: pa.Table, dtypes: dict) -> list[np.ndarray]:
    return [from_binaries(parts[name], dtype)[0] for name, dtype in dtypes.items()]


def pack_shard_parts(
    context_weights: DataFrame, vocabulary: DataFrame, num_shards: int
) -> DataFrame:
    """Build one part per non-empty shard, packing weight rows and words before the shuffle."""

    def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, counts = argsort_and_count(
                batch["place"].to_numpy() * num_shards >> PLACE_BITS, num_shards
            )
            cells, sizes = from_binaries(batch["weights"].take(order), CELL_DTYPE)
            packed = {
                "shard": np.arange(num_shards),
                "keys": to_binaries(
                    _to_raw_keys(batch["key"].to_numpy()).take(order), counts
                ),
                "cells": to_binaries(
                    cells, np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(counts)])
                ),
                "sizes": to_binaries(sizes.astype(np.uint8), counts),
            }
            yield pa.record_batch(packed).filter(counts > 0)

    def pack_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, counts = argsort_and_count(
                hash_to_shard(batch["key"].to_numpy(), num_shards), num_shards
            )
            columns = (
                to_binaries(column.to_numpy()[order], counts)
                for column in batch.columns
            )
            packed = {
                "shard": np.arange(num_shards),
                **dict(zip(_WORD_PART_DTYPES, columns)),
            }
            yield pa.record_batch(packed).filter(counts > 0)

    def merge_shard(group_key: tuple, rows: pa.Table, words: pa.Table) -> pa.Table:
        arrays = _unpack_parts(rows, _ROW_PART_DTYPES) + _unpack_parts(
            words, _WORD_PART_DTYPES
        )
        columns = [[group_key[0].as_py()], *([array.tobytes()] for array in arrays)]
        return pa.table(columns, ["shard", *_ROW_PART_DTYPES, *_WORD_PART_DTYPES])

    def build_schema(dtypes: dict) -> str:
        return "shard long, " + ", ".join(f"{name} binary" for name in dtypes)

    packed_rows = map_batches(
        context_weights.select("key", "place", "weights"),
        pack_rows,
        build_schema(_ROW_PART_DTYPES),
    )
    packed_words = map_batches(
        vocabulary.select("key", "frequency"),
        pack_words,
        build_schema(_WORD_PART_DTYPES),
    )
    cogrouped = packed_rows.groupBy("shard").cogroup(packed_words.groupBy("shard"))
    return materialize_and_release(
        cogrouped.applyInArrow(
            merge_shard, build_schema(_ROW_PART_DTYPES | _WORD_PART_DTYPES)
        )
    )


def build_shard_filters(
    parts: DataFrame, num_keys: int, num_shards: int
) -> ShardFilters:
    """Build per-shard membership filters, sized for a total of `num_keys` row and word keys."""
    width = ShardFilters.width(num_keys, num_shards)

    def build_filter_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            row = ShardFilters.row(
                np.frombuffer(part["keys"] + part["words"], np.int64), width
            )
            yield pa.record_batch({"shard": [part["shard"]], "row": [row.tobytes()]})

    bitsets = np.zeros((num_shards, width), np.int64)
    filter_rows = map_batches(
        parts.select("shard", "keys", "words"),
        build_filter_rows,
        "shard long, row binary",
    )
    for shard, row in zip(*filter_rows.toArrow().columns):
        bitsets[shard.as_py()] = np.frombuffer(row.as_buffer(), np.int64)
    return ShardFilters(bitsets)
