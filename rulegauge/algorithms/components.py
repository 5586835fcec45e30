"""Connected components via alternating large-star/small-star steps (Kiveris et al., SoCC 2014).

Nodes are strings or numbers within a scope, such as a site. Each step links nodes to the smallest
node in their neighbourhood, which roughly halves every path length. The smallest neighbour is found
with partial aggregation, so the edges of a high-degree node are never collected in a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.session import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the `left`-`right` edges; return each node's smallest connected index."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: pd.DataFrame, scope: Sequence[str]) -> pd.DataFrame:
    """Rewrite `edges` so that every node links directly to the smallest node in its component."""
    key = [*scope, "node"]
    endpoints = pd.concat([edges[key], edges[[*scope, "root"]].set_axis(key, axis=1)])
    # Encode the nodes with NumPy, because pandas compares strings only up to the first NUL byte.
    codes = np.zeros(len(endpoints), np.int64)
    for name in key:
        values, ranks = np.unique(endpoints[name], return_inverse=True)
        codes = codes * len(values) + ranks
    _, first_rows, node_indices = np.unique(
        codes, return_index=True, return_inverse=True
    )
    nodes = endpoints.iloc[first_rows]
    roots = union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
    return nodes.assign(root=nodes["node"].to_numpy()[roots])[
        roots != np.arange(len(nodes))
    ]


def _contract_locally(
    edges: DataFrame, scope: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Contract each chunk of a partition's edges into stars, avoiding most global iterations."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_rows:
                yield _contract_to_stars(pd.concat(buffer), scope)
                buffer = []
        if buffer:
            yield _contract_to_stars(pd.concat(buffer), scope)

    return edges.mapInPandas(contract_partition, edges.schema)


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(*scope, F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = skew_safe_lookup(
        edges.withColumnRenamed("root", "via"), min_neighbours, [*scope, "via"]
    )
    return joined.select(*scope, "node", F.coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*scope, "node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_safe_lookup(edges, min_neighbours, [*scope, "node"]).select(
        *scope, source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
        "node", "is_leaf"
    )
    by_node = edges.select(*scope, endpoints).groupBy(*scope, "node")
    node_status = by_node.agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").count() == 0


def connected_components(
    links: DataFrame, chunk_rows: int = 500_000, scope: Sequence[str] = ("site_code",)
) -> DataFrame:
    """Find the components of the undirected edges in `links` (the `scope` columns, `a` and `b`).

    Returns the scope columns, `node` and `root` (the smallest node in the component) for every node
    linked to another. `chunk_rows` limits how many edges a task holds in memory at once, with one
    task per chunk.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        *scope, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges)
    num_partitions = edges.count() // chunk_rows + 1
    while True:
        edges = materialize(
            _contract_locally(edges.coalesce(num_partitions), scope, chunk_rows)
        )
        if _is_star_forest(edges, scope):
            return edges.unionByName(edges.withColumn("node", F.col("root")).distinct())
        edges = _small_star(_large_star(edges, scope), scope).distinct()
