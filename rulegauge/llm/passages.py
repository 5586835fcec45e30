"""Exact duplicate detection for passages that are not aligned with paragraph boundaries.

When a passage is copied into the middle of a paragraph, the two paragraphs are too dissimilar to
collide. Each sliding window of `min_words` words therefore gets its own MinHash value. Adjacent
windows usually share that value and are grouped into a *MinHash run*, so only about one row per
twenty words is shuffled. Identical windows always collide. If all runs in a bucket have the same
text, their windows need no further checks; otherwise the windows are compared individually, so
the result is exact. Duplicates within a document are detected while its text is scanned.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import map_texts, owners, concat_ranges, to_lists
from rulegauge.llm.spans import locate_spans, pack_spans, with_spans
from rulegauge.llm.tables import skew_safe_join
from rulegauge.llm.words import RunHasher, split_words
from rulegauge.session import materialize


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_intra_document_duplicates(
    row: np.ndarray, pos: np.ndarray, hashes: np.ndarray, min_words: int
) -> tuple:
    """Return the row, start and end of each run of windows duplicated within a document.

    A window is a duplicate only if it has an earlier, non-overlapping occurrence.
    """
    codes, _ = pd.factorize(hashes.view(np.int64) + row)
    first_seen = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    is_duplicate = pos >= pos[first_seen[codes]] + min_words
    row, pos = row[is_duplicate], pos[is_duplicate]
    run_offsets = np.flatnonzero(
        (np.diff(pos, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0)
    )
    return (
        row[run_offsets],
        pos[run_offsets],
        pos[run_offsets] + np.diff(run_offsets, append=len(pos)) + min_words - 1,
    )


def _compute_minhash_runs(
    docs: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word span and `digest` of each run of windows that share a MinHash `key`.

    The second DataFrame holds the intra-document duplicate spans found in the same pass.
    """
    shingle_words = max(min_words // 4, 1)

    def find_runs(batch: pa.RecordBatch) -> dict:
        words = split_words(pc.utf8_lower(batch["text"]))
        hasher = RunHasher(words.hashes)
        window_counts = np.maximum(words.sizes - min_words + 1, 0)
        row = owners(window_counts)
        pos = concat_ranges(words.bounds[:-1], window_counts)
        keys = _sliding_minimum(
            hasher.every(shingle_words), min_words - shingle_words + 1
        )[pos]
        run_offsets = np.flatnonzero(
            (keys != np.roll(keys, 1)) | (np.diff(row, prepend=-1) != 0)
        )
        starts = pos[run_offsets]
        ends = starts + np.diff(run_offsets, append=len(pos)) + min_words - 1
        doc_offsets = words.bounds[row[run_offsets]]
        run_counts = np.bincount(row[run_offsets], minlength=len(batch))
        dup_row, *dup_bounds = _find_intra_document_duplicates(
            row, pos, hasher.every(min_words)[pos], min_words
        )
        dup_starts, dup_ends = dup_bounds - words.bounds[dup_row]
        dup_counts = np.bincount(dup_row, minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "key": to_lists(keys[run_offsets].view(np.int64), run_counts),
            "digest": to_lists(
                hasher.between(starts, ends).astype(np.int32), run_counts
            ),
            "start": to_lists(starts - doc_offsets, run_counts),
            "end": to_lists(ends - doc_offsets, run_counts),
            "own_start": to_lists(dup_starts, dup_counts),
            "own_end": to_lists(dup_ends, dup_counts),
        }

    schema = "doc_id long, key array<long>, digest array<int>, start array<int>, end array<int>"
    schema += ", own_start array<int>, own_end array<int>"
    runs_by_doc = materialize(map_texts(docs, find_runs, schema))
    runs = runs_by_doc.select(
        "doc_id", F.inline(F.arrays_zip("key", "digest", "start", "end"))
    )
    intra_doc_dups = runs_by_doc.select(
        "doc_id", F.inline(F.arrays_zip("own_start", "own_end"))
    )
    return runs, intra_doc_dups.toDF("doc_id", "start", "end")


def _hash_windows(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Return the position and hash of every window in the given MinHash runs."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(pc.utf8_lower(batch["text"]))
        row, starts, ends = locate_spans(batch, words)
        window_counts = ends - starts - min_words + 1
        pos = concat_ranges(starts, window_counts)
        keys = RunHasher(words.hashes).between(pos, pos + min_words)
        return {
            "doc_id": batch["doc_id"].take(row),
            "first": starts - words.bounds[row],
            "keys": to_lists(keys.view(np.int64), window_counts),
        }

    schema = "doc_id long, first int, keys array<long>"
    hashes_by_run = materialize(
        map_texts(with_spans(docs, pack_spans(runs)), hash_batch, schema)
    )
    start = F.col("first") + F.col("step")
    return hashes_by_run.select(
        "doc_id", "first", F.posexplode("keys").alias("step", "key")
    ).select("doc_id", "key", start.alias("start"))


def find_duplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return word spans covering every window of `min_words` words that occurred earlier.

    The earlier occurrence must be in a document with a lower id, or in the same document without
    overlapping the window. `docs` must have a unique `doc_id` and a `text` column. Matching
    ignores case and whitespace differences.
    """
    doc_id_bounds = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias(
        "last_doc"
    )
    is_shared = F.col("first_doc") < F.col("last_doc")
    is_later = F.col("doc_id") > F.col("first_doc")

    runs, intra_doc_dups = _compute_minhash_runs(docs, min_words)
    digests_match = (F.min("digest") == F.max("digest")).alias("alike")
    buckets = runs.groupBy("key").agg(*doc_id_bounds, digests_match).where(is_shared)
    candidates = materialize(
        skew_safe_join(runs, buckets, "key")
        .where(is_later | ~F.col("alike"))
        .select("doc_id", "start", "end", "alike")
    )

    windows = _hash_windows(docs, candidates.where(~F.col("alike")), min_words)
    duplicates = skew_safe_join(
        windows, windows.groupBy("key").agg(*doc_id_bounds).where(is_shared), "key"
    )
    return (
        duplicates.where(is_later)
        .select("doc_id", "start", (F.col("start") + min_words).alias("end"))
        .unionByName(candidates.where("alike").drop("alike"))
        .unionByName(intra_doc_dups)
    )
