"""Verify MinHash LSH candidate pairs without materializing a row per pair.

The minimum id in an LSH bucket is its *leader*, and buckets with the same leader form a
*neighbourhood*. Similar sets share most of their buckets, so a set is in far fewer neighbourhoods
than buckets. Large neighbourhoods are split into blocks, and each pair of blocks forms a *tile*
that can be processed independently. A candidate pair is assigned to the leader of the first band
in which it collides, so it is compared exactly once. Each tile outputs only link counts and a
spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.components import connected_components, union_components
from rulegauge.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    owners,
    split_by_budget,
    concat_ranges,
)
from rulegauge.llm.minhash import BAND_MASK
from rulegauge.llm.tables import skew_safe_join
from rulegauge.session import materialize

# Target shingles per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_SHINGLES = 1 << 20
_SET_OVERHEAD = 1 << 11

_PAIRS_PER_BATCH = 1 << 14
_WORDS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]
PairFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]


def build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Group colliding sets into neighbourhoods, given their `id` and `bands`.

    Returns a row per `leader` and `id`. `led` is a bitmask of the bands with that leader.
    """
    band_keys = sets.select("id", F.explode("bands").alias("key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = buckets.where(F.col("leader") != F.col("last")).select(
        "key", "leader"
    )
    leader_bands = F.bit_or(F.expr(f"shiftleft(1L, int(key & {BAND_MASK}))"))
    return (
        skew_safe_join(band_keys, shared_buckets, "key")
        .groupBy("leader", "id")
        .agg(leader_bands.alias("led"))
    )


def _blocks_needed(
    members: DataFrame, block_shingles: int, **predicates: Column
) -> DataFrame:
    """Count the blocks needed per leader for the members that match each named predicate."""

    def block_count(predicate: Column) -> Column:
        shingles = F.sum(F.when(predicate, F.col("size") + _SET_OVERHEAD))
        return F.least(F.ceil(shingles / block_shingles), F.count_if(predicate))

    return members.groupBy("leader").agg(
        *(block_count(p).alias(name) for name, p in predicates.items())
    )


def _replicate_to_tiles(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its `block` with blocks 0 to `partner_blocks - 1`.

    `side` is 0 in a diagonal tile, and otherwise -1 or 1 to distinguish the two blocks.
    """
    other_block = F.col("other")
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), partner_blocks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "leader", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn("side", F.signum(block - other_block).cast("int"))
        .drop("leader", "other")
    )


def partition_into_tiles(
    members: DataFrame, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Build tiles that cover every pair within each neighbourhood. Requires a `size` column."""
    large_neighbourhoods = _blocks_needed(
        members, block_shingles, blocks=F.lit(True)
    ).where("blocks > 1")
    num_blocks = F.coalesce("blocks", F.lit(1))
    with_block_counts = skew_safe_join(members, large_neighbourhoods, "leader", "left")
    return _replicate_to_tiles(
        with_block_counts, F.pmod(F.xxhash64("id"), num_blocks), num_blocks
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            pending and pending[0]["tile"][0].as_py() != tile_ids[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def _map_tiles(
    tiles: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    sorted_tiles = tiles.repartitionByRange("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(
        lambda batches: map(transform, _rebatch_by_tile(batches)), schema
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, pair_filter: PairFilter | None
) -> Iterator[Pairs]:
    """Yield the candidate pairs assigned to the batch's tiles, as chunks of row indices."""
    tile_ids, side, leader_bands = (
        batch[name].to_numpy() for name in ("tile", "side", "led")
    )
    bands = from_lists(batch["bands"])[0].reshape(len(batch), -1)
    rows = np.arange(len(batch))
    start = np.searchsorted(tile_ids, tile_ids)
    end = np.searchsorted(tile_ids, tile_ids, "right")
    left_offsets = sizes_to_offsets(side < 0)
    right_start = start + left_offsets[end] - left_offsets[start]
    first_partner = np.select([side < 0, side == 0], [right_start, rows + 1], end)
    pair_counts = end - first_partner
    for low, high in split_by_budget(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(rows[low:high], pair_counts[low:high])
        b = concat_ranges(first_partner[low:high], pair_counts[low:high])
        collides = (leader_bands[a] & leader_bands[b]) != 0
        a, b = a[collides], b[collides]
        first_band = (bands[a] == bands[b]).argmax(axis=1)
        is_assigned = ((leader_bands[a] >> first_band) & 1) == 1
        yield (
            pair_filter(batch, a[is_assigned], b[is_assigned])
            if pair_filter
            else (a[is_assigned], b[is_assigned])
        )


def prune_tiles(tiles: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Keep the rows of `tiles` that are in at least one candidate pair passing `pair_filter`."""

    def keep_paired(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_paired = np.zeros(len(batch), bool)
        for a, b in _iter_candidate_pairs(batch, pair_filter):
            is_paired[a] = is_paired[b] = True
        return batch.filter(is_paired)

    return _map_tiles(tiles, keep_paired, tiles.schema)


def _build_bitsets(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitset per set, with one bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, set_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    bit_offsets = sizes_to_offsets(set_counts > 1)
    is_shared = set_counts[shingle_ids] > 1
    words_per_set = bit_offsets[-1] // 64 + 1
    bit_indices = bit_offsets[shingle_ids[is_shared]]
    bitsets = np.zeros(len(sizes) * words_per_set, np.uint64)
    word_indices = owners(sizes)[is_shared] * words_per_set + (bit_indices >> 6)
    np.add.at(bitsets, word_indices, 1 << (bit_indices & 63).view(np.uint64))
    return bitsets.reshape(-1, words_per_set)


def _links(
    batch: pa.RecordBatch, threshold: float, pair_filter: PairFilter | None
) -> Iterator[Pairs]:
    """Yield the candidate pairs whose exact Jaccard similarity is at least `threshold`."""
    tile_ids = batch["tile"].to_numpy()
    values, sizes = from_lists(batch["shingles"])
    offsets = sizes_to_offsets(sizes)

    @lru_cache(1)
    def get_tile_bitsets(tile_id: int) -> tuple[int, np.ndarray]:
        start = np.searchsorted(tile_ids, tile_id)
        end = np.searchsorted(tile_ids, tile_id, "right")
        return start, _build_bitsets(
            values[offsets[start] : offsets[end]], sizes[start:end]
        )

    for a, b in _iter_candidate_pairs(batch, pair_filter):
        overlap = np.zeros(len(a), np.int64)
        for low, high in pairwise(
            [*np.unique(tile_ids[a], return_index=True)[1], len(a)]
        ):
            start, bitsets = get_tile_bitsets(tile_ids[a[low]])
            chunk_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
            for chunk_start in range(low, high, chunk_size):
                chunk = slice(chunk_start, min(chunk_start + chunk_size, high))
                intersection = bitsets[a[chunk] - start] & bitsets[b[chunk] - start]
                overlap[chunk] = np.bitwise_count(intersection).sum(axis=1)
        is_similar = overlap / (sizes[a] - overlap + sizes[b]) >= threshold
        yield a[is_similar], b[is_similar]


def verify_candidates(
    tiles: DataFrame, threshold: float, pair_filter: PairFilter | None = None
) -> DataFrame:
    """Link the candidate pairs that meet `threshold`. `tiles` also needs `shingles` and `copies`.

    Returns a row per tile and linked set: its `id`, its component `root` within the tile, and its
    number of `links` there, weighted by each matching set's `copies`.
    """

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for a, b in _links(batch, threshold, pair_filter):
            roots = union_components(roots, nodes[a], nodes[b])
            np.add.at(link_counts, nodes[a], copies[b])
            np.add.at(link_counts, nodes[b], copies[a])
        return pa.record_batch(
            {"id": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return _map_tiles(tiles, verify_batch, "id long, root long, links long")


def resolve_components(linked: DataFrame) -> DataFrame:
    """Map each `id` from `verify_candidates` to `root`, the minimum id in its component."""
    edges = linked.select(F.col("id").alias("a"), F.col("root").alias("b"))
    return connected_components(edges, scope=()).withColumnRenamed("node", "id")


def find_earliest_matches(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the minimum (`doc_id`, `end`) among the matches of each linked `id`, per tile."""

    def find_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        order = np.lexsort([batch[name].to_numpy() for name in ("end", "doc_id")])
        rank = np.argsort(order)
        min_rank = np.full(len(batch), len(batch))
        for a, b in _links(batch, threshold, None):
            np.minimum.at(min_rank, a, rank[b])
            np.minimum.at(min_rank, b, rank[a])
        matched_rows = np.flatnonzero(min_rank < len(batch))
        matches = batch.select(["doc_id", "end"]).take(order[min_rank[matched_rows]])
        return matches.append_column("id", batch["id"].take(matched_rows))

    return _map_tiles(tiles, find_in_batch, "doc_id long, end int, id long")


def find_large_neighbourhoods(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return `leader` and `blocks` for the neighbourhoods that need more than one block."""
    block_counts = _blocks_needed(members, block_shingles, blocks=F.lit(True))
    return materialize(block_counts.where("blocks > 1"))


def build_diagonal_tiles(
    members: DataFrame, large_neighbourhoods: DataFrame
) -> DataFrame:
    """Build one tile per block, containing only the block's members and their leader."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("id") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    )
    block_ids = block_ids.otherwise(F.array(F.pmod(F.xxhash64("id"), num_blocks)))
    return (
        members.join(large_neighbourhoods, "leader", "left")
        .withColumn("block", F.explode(block_ids))
        .select(*members.columns, F.xxhash64("leader", "block").alias("tile"))
        .withColumn("side", F.lit(0))
    )


def build_unmatched_tiles(flagged_members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each unmatched (`stray`) member with the rest of its neighbourhood."""
    is_unmatched = F.col("stray")
    block_counts = _blocks_needed(
        flagged_members, block_shingles, strays=is_unmatched, connected=~is_unmatched
    )
    block = F.when(is_unmatched, F.pmod(F.xxhash64("id"), "strays"))
    block = block.otherwise(F.col("strays") + F.pmod(F.xxhash64("id"), "connected"))
    partner_blocks = F.col("strays") + F.when(
        is_unmatched, F.col("connected")
    ).otherwise(0)
    return _replicate_to_tiles(
        skew_safe_join(flagged_members, block_counts.where("strays > 0"), "leader"),
        block,
        partner_blocks,
    )


def cluster_members(
    members: DataFrame,
    verify_tiles: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Find connected components of similar sets, skipping comparisons that cannot change them.

    The first pass compares each block only with itself and its leader. Members connected to their
    leader need no further comparison with each other, so the second pass compares only unmatched
    members with the whole neighbourhood. The cost for a group of near-duplicates is thus linear in
    its size.
    """
    large_neighbourhoods = find_large_neighbourhoods(members, block_shingles)
    roots = resolve_components(
        verify_tiles(build_diagonal_tiles(members, large_neighbourhoods))
    )
    if large_neighbourhoods.count() == 0:
        return roots

    leader_roots = large_neighbourhoods.join(
        roots.toDF("leader", "leaders_root"), "leader", "left"
    )
    flagged_members = materialize(
        skew_safe_join(members, leader_roots, "leader")
        .join(roots, "id", "left")
        .select(
            *members.columns, F.expr("(root = leaders_root) IS NOT TRUE").alias("stray")
        )
    )
    return resolve_components(
        roots.union(
            verify_tiles(build_unmatched_tiles(flagged_members, block_shingles)).drop(
                "links"
            )
        )
    )
