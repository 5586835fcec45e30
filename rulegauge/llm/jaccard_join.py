"""A Jaccard self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

Documents with identical shingle sets are deduplicated first. MinHash banding then generates
candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as its
posterior probability of meeting the threshold falls below a tolerance. Only the texts of the
remaining candidates are read again to compute their exact similarity.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm import tiles
from rulegauge.llm.arrays import from_lists, map_texts, to_lists
from rulegauge.llm.minhash import Banding, ShingleSets
from rulegauge.llm.tables import skew_safe_join, counted, deduplicate_by_key
from rulegauge.llm.words import split_words
from rulegauge.session import materialize


def posterior_tail_probability(threshold: float, matches: int, compared: int) -> float:
    """Return P(similarity >= threshold) given that `matches` of `compared` hashes are equal.

    With a uniform prior the posterior is a beta distribution, whose upper tail equals the binomial
    lower tail computed here.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def bayesian_pruner(
    threshold: float, tolerance: float, hashes: int, step: int = 32
) -> tiles.PairFilter:
    """Build a filter that compares `step` signature values at a time and prunes unlikely pairs."""
    stages = []
    for start in range(0, hashes, step):
        end = min(start + step, hashes)
        viable_counts = (
            m
            for m in range(end)
            if posterior_tail_probability(threshold, m, end) >= tolerance
        )
        stages.append((slice(start, end), next(viable_counts, end)))

    def prune(batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> tiles.Pairs:
        signatures = from_lists(batch["signature"])[0].reshape(-1, hashes)
        matches = np.zeros(len(a), np.int64)
        for columns, min_matches in stages:
            matches += np.count_nonzero(
                signatures[a, columns] == signatures[b, columns], axis=1
            )
            keep = matches >= min_matches
            a, b, matches = a[keep], b[keep], matches[keep]
        return a, b

    return prune


def _shingle_chunk(batch: pa.RecordBatch, width: int) -> tuple[pa.Array, ShingleSets]:
    """Return the ids and shingle sets of documents that contain at least one word."""
    words = split_words(pc.utf8_lower(batch["text"]))
    non_empty = np.flatnonzero(words.sizes)
    sets = ShingleSets.of(
        words, words.bounds[non_empty], words.bounds[non_empty + 1], width
    )
    return batch["doc_id"].take(non_empty), sets


def _compute_sketches(
    docs: DataFrame, width: int, hashes: int, banding: Banding
) -> DataFrame:
    """Compute a MinHash sketch for each non-blank document.

    Signature values are truncated to one byte. Collisions only make pruning less aggressive.
    """

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        ids, sets = _shingle_chunk(batch, width)
        signatures = sets.signatures(hashes)
        return {
            "doc_id": ids,
            "digest": sets.digests(),
            "size": sets.sizes,
            "bands": banding.keys(signatures),
            "signature": to_lists(
                signatures.astype(np.int8).ravel(), np.full(len(ids), hashes)
            ),
        }

    schema = (
        "doc_id long, digest long, size long, bands array<long>, signature array<byte>"
    )
    return map_texts(docs, sketch_batch, schema)


def _compute_shingles(docs: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        ids, sets = _shingle_chunk(batch, width)
        return {"id": ids, "shingles": sets.to_arrow()}

    return map_texts(docs, shingle_batch, "id long, shingles array<long>")


def _assign_duplicate_classes(
    docs: DataFrame, sketches: DataFrame, sets: DataFrame
) -> DataFrame:
    """Propagate each shingle set's `root` and `links` to all documents that share the set."""
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    classes = sets.select("digest", F.coalesce("root", "id").alias("class_id"), n_links)
    doc_classes = skew_safe_join(
        sketches.select("doc_id", "digest"), classes.where("n_links > 0"), "digest"
    )
    class_id = F.coalesce("class_id", "doc_id")
    return docs.join(doc_classes, "doc_id", "left").select(
        "doc_id",
        class_id.alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (class_id != F.col("doc_id")).alias("is_duplicate"),
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    hashes: int = 160,
    recall: float = 0.99999,
    tolerance: float = 1e-6,
    count_links: bool = True,
    block_shingles: int = tiles.BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose lowercased word shingles have Jaccard similarity >= `threshold`.

    Returns one row per document: `doc_id`; `class_id`, the minimum id in its connected component;
    `n_links`, the number of other documents linked to it, including exact duplicates; and
    `is_duplicate`, which is false for exactly one document per class.

    There are no false positives. A pair exactly at the threshold becomes a candidate with
    probability `recall`, which rises with similarity. A pair is pruned when its posterior
    probability falls below `tolerance`. `block_shingles` limits per-task memory and does not affect
    the result.

    Counting links requires comparing all pairs in a cluster of near-duplicates. Disabling
    `count_links` skips that work and omits `n_links`, but produces the same classes.

    A text with fewer than `shingle_words` words is a single shingle. Null or blank texts are never
    linked, and long texts are not truncated. Null and duplicate ids are handled by
    `deduplicate_by_key`, other columns are ignored, and empty input produces an empty result.
    """
    docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
    prune = bayesian_pruner(threshold, tolerance, hashes)
    banding = Banding.tuned(threshold, recall, hashes)

    sketches = materialize(_compute_sketches(docs, shingle_words, hashes, banding))
    sets = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("size", "bands", "signature")),
        )
    )
    members = materialize(
        tiles.build_neighbourhoods(sets).join(sets.drop("digest"), "id")
    )

    def find_links(tiled_members: DataFrame) -> DataFrame:
        candidates = materialize(tiles.prune_tiles(tiled_members, prune))
        candidate_docs = docs.join(
            counted(candidates.select("id").toDF("doc_id")), "doc_id", "semi"
        )
        shingled = candidates.join(
            _compute_shingles(candidate_docs, shingle_words), "id"
        )
        return tiles.verify_candidates(shingled, threshold, prune)

    if count_links:
        linked = materialize(
            find_links(tiles.partition_into_tiles(members, block_shingles))
        )
        degrees = linked.groupBy("id").agg(F.sum("links").alias("links"))
        roots = degrees.join(tiles.resolve_components(linked), "id")
    else:
        roots = tiles.cluster_members(members, find_links, block_shingles).withColumn(
            "links", F.lit(1)
        )
    classes = _assign_duplicate_classes(docs, sketches, sets.join(roots, "id", "left"))
    return classes if count_links else classes.drop("n_links")
