"""Near-duplicate paragraph detection using MinHash LSH banding.

A paragraph is one line of a document. Paragraphs with identical shingle sets share a digest, and
only one of them is compared. Candidates that collide in a band are verified by exact Jaccard
similarity, and the first paragraph in each connected component of matches is kept.

Lines that are too short to qualify individually are sketched as *runs* of consecutive lines. Runs
overlap, so transitive matching could pull in text that is not duplicated. A run is therefore
removed only if it directly matches a run or paragraph that ends before it starts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm import tiles
from rulegauge.llm.arrays import sizes_to_offsets, map_texts
from rulegauge.llm.minhash import Banding, ShingleSets
from rulegauge.llm.spans import locate_spans, pack_spans, with_spans
from rulegauge.llm.tables import skew_safe_join
from rulegauge.llm.words import split_words
from rulegauge.session import materialize

Linker = Callable[[DataFrame], DataFrame]


def _band_keys(shingle_sets: ShingleSets, banding: Banding) -> pa.ListArray:
    return banding.keys(shingle_sets.signatures(banding.bands * banding.rows))


def _runs(
    sizes: np.ndarray, rows: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranges of consecutive short lines that total at least `min_words` words.

    `sizes` and `rows` hold each line's word count and document row. The result contains the
    shortest such range starting at each line, plus every maximal range.
    """
    offsets = sizes_to_offsets(sizes)
    is_long = sizes >= min_words
    breaks = np.append(
        np.flatnonzero(is_long | (np.diff(rows, prepend=-1) != 0)), len(sizes)
    )
    start = np.flatnonzero((sizes > 0) & ~is_long)
    limit = breaks[np.searchsorted(breaks, start, "right")]
    end = np.searchsorted(offsets, offsets[start] + min_words)
    start, end, limit = (indices[end <= limit] for indices in (start, end, limit))
    needs_maximal = (np.diff(limit, prepend=-1) != 0) & (offsets[limit] > offsets[end])
    return np.append(start, start[needs_maximal]), np.append(end, limit[needs_maximal])


def _compute_sketches(
    docs: DataFrame, min_words: int, shingle_words: int, banding: Banding
) -> DataFrame:
    """Return the word span, digest and band keys of each long paragraph and run of short lines."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        lines = pc.split_pattern(pc.utf8_lower(batch["text"].fill_null("")), "\n")
        words = split_words(lines.flatten())
        line_rows = pc.list_parent_indices(lines).to_numpy()
        long_lines = np.flatnonzero(words.sizes >= min_words)
        start_line, end_line = np.hstack(
            [(long_lines, long_lines + 1), _runs(words.sizes, line_rows, min_words)]
        )
        row = line_rows[start_line]
        doc_offsets = words.bounds[lines.offsets.to_numpy()[row]]
        starts = words.bounds[start_line]
        ends = words.bounds[end_line]
        shingle_sets = ShingleSets.of(words, starts, ends, shingle_words)
        return {
            "doc_id": batch["doc_id"].take(row),
            "start": starts - doc_offsets,
            "end": ends - doc_offsets,
            "id": shingle_sets.digests(),
            "bands": _band_keys(shingle_sets, banding),
            "is_run": end_line - start_line > 1,
        }

    schema = (
        "doc_id long, start int, end int, id long, bands array<long>, is_run boolean"
    )
    return map_texts(docs, sketch_batch, schema)


def _compute_shingles(
    docs: DataFrame, spans: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Re-read the text at the given spans and return its digests, band keys and shingles."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(pc.utf8_lower(batch["text"]))
        _, starts, ends = locate_spans(batch, words)
        shingle_sets = ShingleSets.of(words, starts, ends, shingle_words)
        keys = _band_keys(shingle_sets, banding)
        return {
            "id": shingle_sets.digests(),
            "bands": keys,
            "shingles": shingle_sets.to_arrow(),
        }

    schema = "id long, bands array<long>, shingles array<long>"
    return map_texts(with_spans(docs, pack_spans(spans)), shingle_batch, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    first_span = F.min(F.struct("doc_id", "start", "end")).alias("first")
    return materialize(
        sketches.groupBy("id").agg(first_span, F.count("*").alias("copies"))
    )


def _neighbourhood_members(
    neighbourhoods: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Join shingle sets to their neighbourhoods.

    A neighbourhood whose members all overlap at one position has no duplicates and is dropped.
    """
    members = materialize(neighbourhoods.join(distinct_sets, "id"))
    is_candidate = (
        (F.min("first.doc_id") < F.max("first.doc_id"))
        | (F.min("first.end") <= F.max("first.start"))
        | ((F.max("copies") > 1) & (F.count("*") > 1))
    )
    leaders = (
        members.groupBy("leader")
        .agg(is_candidate.alias("apart"))
        .where("apart")
        .select("leader")
    )
    size = F.col("first.end") - F.col("first.start")
    return materialize(
        skew_safe_join(members, leaders, "leader").withColumn("size", size)
    )


def _find_clustered_duplicates(
    paragraphs: DataFrame,
    neighbourhoods: DataFrame,
    linker: Linker,
    block_shingles: int,
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each cluster."""
    distinct_sets = _deduplicate_sets(paragraphs)
    roots = tiles.cluster_members(
        _neighbourhood_members(neighbourhoods, distinct_sets), linker, block_shingles
    )
    clustered = distinct_sets.join(roots, "id", "left")
    duplicates = materialize(
        clustered.where(F.col("root").isNotNull() | (F.col("copies") > 1))
    )
    canonical = duplicates.groupBy(F.coalesce("root", "id")).agg(
        F.min("first").alias("first")
    )
    return (
        skew_safe_join(paragraphs, duplicates.select("id"), "id", "semi")
        .join(
            canonical.select("first.doc_id", "first.start"), ["doc_id", "start"], "anti"
        )
        .select("doc_id", "start", "end")
    )


def _find_direct_duplicates(
    sketches: DataFrame, neighbourhoods: DataFrame, linker: Linker, block_shingles: int
) -> DataFrame:
    """Return the spans that directly match an earlier, non-overlapping span.

    In large neighbourhoods, only sets with no such match in their own block are compared against
    all other members.
    """
    distinct_sets = _deduplicate_sets(sketches)
    members = _neighbourhood_members(neighbourhoods, distinct_sets)
    large_neighbourhoods = tiles.find_large_neighbourhoods(members, block_shingles)
    earliest = F.min(F.struct("doc_id", "end")).alias("earliest")
    has_earlier_match = F.col("earliest") <= F.struct(
        "doc_id", F.col("start").alias("end")
    )
    matches = materialize(
        linker(tiles.build_diagonal_tiles(members, large_neighbourhoods))
    )
    if large_neighbourhoods.count():
        flagged = materialize(
            skew_safe_join(members, large_neighbourhoods, "leader")
            .join(matches.groupBy("id").agg(earliest), "id", "left")
            .select("*", "first.*")
            .select(
                *members.columns, (~has_earlier_match.eqNullSafe(True)).alias("stray")
            )
        )
        matches = matches.union(
            linker(tiles.build_unmatched_tiles(flagged, block_shingles))
        )
    exact_matches = distinct_sets.where("copies > 1").select(
        "first.doc_id", "first.end", "id"
    )
    joined = skew_safe_join(
        sketches.drop("bands"),
        matches.union(exact_matches).groupBy("id").agg(earliest),
        "id",
    )
    return joined.where(has_earlier_match).select("doc_id", "start", "end")


def find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int,
    threshold: float,
    shingle_words: int,
    banding: Banding,
    block_shingles: int = tiles.BLOCK_SHINGLES,
) -> DataFrame:
    """Return the word spans of paragraphs and runs that are near-duplicates of earlier ones.

    Only those with at least `min_words` words are considered. `docs` must have a unique `doc_id`
    and a `text` column. Paragraphs are ordered by document id, then by position. The returned
    spans may overlap.
    """
    sketches = materialize(_compute_sketches(docs, min_words, shingle_words, banding))
    neighbourhoods = materialize(tiles.build_neighbourhoods(sketches))

    def with_shingles(tile_rows: DataFrame) -> DataFrame:
        tile_rows = materialize(tile_rows)
        return tile_rows.join(
            _compute_shingles(
                docs, tile_rows.select("first.*"), shingle_words, banding
            ),
            "id",
        )

    def link_similar(tile_rows: DataFrame) -> DataFrame:
        return tiles.verify_candidates(
            with_shingles(tile_rows).drop("first"), threshold
        )

    def link_to_earliest(tile_rows: DataFrame) -> DataFrame:
        candidates = with_shingles(tile_rows).select("*", "first.doc_id", "first.end")
        return tiles.find_earliest_matches(candidates.drop("first"), threshold)

    clustered = _find_clustered_duplicates(
        sketches.where("NOT is_run"), neighbourhoods, link_similar, block_shingles
    )
    run_members = neighbourhoods.join(
        sketches.where("is_run").select("id").distinct(), "id"
    )
    run_neighbourhoods = skew_safe_join(
        neighbourhoods, run_members.select("leader").distinct(), "leader"
    )
    return clustered.union(
        _find_direct_duplicates(
            sketches, run_neighbourhoods, link_to_earliest, block_shingles
        )
    )
