"""Approximate nearest neighbours by inner product, over a distributed kd-tree of projections.

The top of the tree is fitted on a sample and partitions the projected space into cells. Each vector
is assigned to a cell, where a task builds the rest of the tree. A query first searches its home
cell, then only the cells that the chi-square test cannot prune given those results. To handle skew,
large cells are split into shards and their queries into blocks, which bounds each task's input.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rulegauge.llm.arrays import from_lists, owners, concat_ranges
from rulegauge.llm.kd_tree import KdTree
from rulegauge.llm.projected_search import Projection, ShardIndex
from rulegauge.llm.tables import deduplicate_by_key
from rulegauge.session import materialize

_QUERIES_PER_BATCH = 2048
_PROBES_PER_BATCH = 1 << 16
_SAMPLED_PER_CELL = 8


def _norm(vector_col: str) -> Column:
    return F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x * x))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = deduplicate_by_key(
        df.select(F.col("vec_id").cast("long").alias("id"), vector), "id", "vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return df.where(is_finite & F.exists("vector", lambda x: x != 0))


def _to_matrix(vectors: pa.ListArray, projection: Projection) -> np.ndarray:
    values, sizes = from_lists(vectors)
    matrix = np.zeros((len(sizes), len(projection.matrix) - 1))
    matrix[owners(sizes), concat_ranges(0, sizes)] = values
    return matrix


def _parts_per_cell(df: DataFrame, num_cells: int, rows_per_part: int) -> Column:
    """Return the number of parts needed for each row's `cell`, targeting `rows_per_part` in each."""
    part_counts = [0] * num_cells
    for cell, count in df.groupBy("cell").count().collect():
        part_counts[cell] = -(-count // rows_per_part)
    return F.expr(f"array({', '.join(map(str, part_counts))})[cell]")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _assign_cells(
    points: DataFrame, projection: Projection, cell_tree: KdTree
) -> DataFrame:
    def add_cell(batch: pa.RecordBatch) -> pa.RecordBatch:
        projected = projection.of_points(_to_matrix(batch["vector"], projection))
        return batch.append_column(
            "cell", pa.array(cell_tree.leaf_of(projected), pa.int32())
        )

    schema = "id long, vector array<double>, cell int"
    return materialize(
        points.mapInArrow(lambda batches: map(add_cell, batches), schema)
    )


def _route_queries(
    queries: DataFrame, projection: Projection, cell_tree: KdTree, home: bool
) -> DataFrame:
    """Route each query to its home cell if `home`, else to the other cells not pruned by its `floor`."""

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _PROBES_PER_BATCH // cell_tree.leaves + 1
        for chunk in (
            b.slice(offset, chunk_size)
            for b in batches
            for offset in range(0, len(b), chunk_size)
        ):
            vectors = _to_matrix(chunk["vector"], projection)
            projected = projection.of_queries(vectors)
            is_home = cell_tree.leaf_of(projected)[:, None] == np.arange(
                cell_tree.leaves
            )
            squared_radii = projection.horizons(vectors, chunk["floor"].to_numpy())
            within_radius = (
                cell_tree.squared_distances(projected) <= squared_radii[:, None]
            )
            query_idx, cell_ids = np.nonzero(
                is_home if home else within_radius & ~is_home
            )
            yield chunk.take(query_idx).append_column(
                "cell", pa.array(cell_ids, pa.int32())
            )

    schema = "id long, vector array<double>, floor double, cell int"
    return materialize(
        queries.select("id", "vector", "floor").mapInArrow(generate_probes, schema)
    )


def _salt_and_replicate(
    df: DataFrame, part_counts: dict[str, Column], salt_col: str, replica_col: str
) -> GroupedData:
    """Salt rows into `salt_col`, replicate them across `replica_col`, and group by cell, shard and block."""
    return (
        df.where((part_counts[salt_col] > 0) & (part_counts[replica_col] > 0))
        .withColumn(salt_col, F.pmod(F.hash("id"), part_counts[salt_col]))
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), part_counts[replica_col] - 1))
        )
        .groupBy("cell", "shard", "block")
    )


def _search_cells(
    points: DataFrame,
    probes: DataFrame,
    part_counts: dict[str, Column],
    projection: Projection,
    k: int,
) -> DataFrame:
    """Search every shard of a cell's points with every block of queries routed to that cell."""

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        vectors = _to_matrix(shard["vector"].combine_chunks(), projection)
        index = ShardIndex(shard["id"].to_numpy(), vectors, projection, k)
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for batch in query_block.combine_chunks().to_batches(_QUERIES_PER_BATCH):
            query_ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], projection)
            query_idx, neighbour_ids, scores = index.search(
                query_ids, vectors, batch["floor"].to_numpy()
            )
            results.append((query_ids[query_idx], neighbour_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    shards = _salt_and_replicate(points, part_counts, "shard", "block")
    blocks = _salt_and_replicate(probes, part_counts, "block", "shard")
    schema = "query_id long, vec_id long, score double"
    return shards.cogroup(blocks).applyInArrow(search_shard, schema)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    projections: int = 8,
    shard_rows: int = 8192,
    sample_rows: int = 32768,
) -> DataFrame:
    """Return the `k` other `points` with the largest inner product for each of `queries`.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id`,
    and the exact `score` in double precision. Ties go to the smaller id. If there are fewer than
    `k` other points, all are returned.

    Each true neighbour is found with probability at least `confidence`. Every point is indexed;
    about `sample_rows` of them are sampled to fit the cell boundaries. Pruning is most effective
    when neighbours are much nearer than other points. On vectors without structure, the search
    approaches a brute-force scan.

    Vectors that are null, empty or zero, or have a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Null and duplicate ids are handled by `deduplicate_by_key`,
    other columns are ignored, and the result is empty if either input is empty.
    """
    queries, points = materialize(
        _filter_valid_vectors(queries)
    ), _filter_valid_vectors(points)
    max_size = F.max(F.size("vector"))
    num_points, max_norm, dimensions = points.agg(
        F.count("*"), F.max(_norm("vector")), max_size
    ).first()
    dimensions = max(dimensions or 1, queries.agg(max_size).first()[0] or 1)
    projection = Projection.draw(dimensions, max_norm or 1.0, projections, confidence)

    sample = (
        points.sample(min(sample_rows / (num_points + 1), 1.0), seed=0)
        .select("vector")
        .toArrow()
    )
    projected_sample = projection.of_points(
        _to_matrix(sample["vector"].combine_chunks(), projection)
    )
    depth = min(
        num_points // shard_rows, len(projected_sample) // _SAMPLED_PER_CELL
    ).bit_length()
    cell_tree = KdTree.fit(projected_sample, depth)
    points = _assign_cells(points, projection, cell_tree)
    num_shards = _parts_per_cell(points, cell_tree.leaves, shard_rows)

    def search(bounded_queries: DataFrame, home: bool) -> DataFrame:
        probes = _route_queries(bounded_queries, projection, cell_tree, home)
        num_blocks = _parts_per_cell(probes, cell_tree.leaves, shard_rows)
        return _search_cells(
            points, probes, {"shard": num_shards, "block": num_blocks}, projection, k
        )

    no_floor = F.lit(float("-inf"))
    home_top_k = materialize(
        _select_top_k(search(queries.withColumn("floor", no_floor), home=True), k)
    )
    kth_scores = home_top_k.where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), "score"
    )
    bounded_queries = queries.join(kth_scores, "id", "left").withColumn(
        "floor", F.ifnull("score", no_floor)
    )
    return _select_top_k(
        search(bounded_queries, home=False).unionByName(home_top_k.drop("rank")), k
    )
