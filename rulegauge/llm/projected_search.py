"""Approximate nearest neighbour search using a few random projections (Sun et al., VLDB 2014).

Gaussian projections are 2-stable: the squared distance between two projected points is the true
squared distance times a chi-square variable. The search visits candidates in order of projected
distance and scores them exactly. It can stop early once any point as close as the k-th best would,
with high probability, have a smaller projected distance than all remaining candidates.
"""

import math
from dataclasses import dataclass

import numpy as np

from rulegauge.llm.kd_tree import KdTree

_LEAF_POINTS = 256
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse chi-square CDF for an even number of degrees of freedom."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "An even number of degrees and a probability in (0, 1) are needed."
        )
    low, high = 0.0, 100.0 * dof
    for _ in range(60):
        middle = (low + high) / 2
        terms = ((middle / 2) ** n / math.factorial(n) for n in range(dof // 2))
        is_below = 1 - math.exp(-middle / 2) * sum(terms) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """Reduces maximum inner product search to nearest neighbour search, then projects the vectors.

    Points are divided by the maximum norm (`longest`) and augmented with one coordinate that puts
    them on the unit sphere. Queries are normalized to unit length and have 0 in that coordinate.
    """

    matrix: np.ndarray
    longest: float
    quantile: float

    @classmethod
    def draw(
        cls, dimensions: int, max_norm: float, n_components: int, confidence: float
    ) -> "Projection":
        matrix = np.random.default_rng(0).standard_normal(
            (dimensions + 1, n_components)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, n_components))

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def greatest_scores(self, queries: np.ndarray) -> np.ndarray:
        return self.longest * np.linalg.norm(queries, axis=1)

    def horizons(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which each query can stop searching."""
        squared_distances = 2 - 2 * min_scores / self.greatest_scores(queries)
        return self.quantile * (squared_distances + _ROUNDING_TOLERANCE)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank among the equal elements of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class ShardIndex:
    """A kd-tree over one shard's projected points, for top-`k` neighbour search."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, k: int
    ):
        # Ties are broken by lowest id, so only the first k + 1 copies of a vector can be returned.
        _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group_ids))
        order = order[_rank_within_groups(group_ids[order]) <= k]
        ids, vectors = ids[order], vectors[order]

        projected = projection.of_points(vectors)
        self._projection, self._k = projection, k
        self._tree = KdTree.fit(projected, (len(ids) // _LEAF_POINTS).bit_length())
        leaf = self._tree.leaf_of(projected)
        self._leaves = [
            (ids[leaf == n], vectors[leaf == n]) for n in range(self._tree.leaves)
        ]
        self.verified = 0

    def _verify(self, leaf: int, queries: np.ndarray, min_scores: np.ndarray) -> tuple:
        """Return the query indices, ids and exact scores of a leaf's top-k candidates."""
        (ids, vectors), k = self._leaves[leaf], self._k
        self.verified += len(queries) * len(ids)
        scores = queries @ vectors.T
        if len(ids) > k and np.isinf(min_scores).any():
            min_scores = np.maximum(
                min_scores, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
            )
        tolerance = _ROUNDING_TOLERANCE * self._projection.greatest_scores(queries)
        query_idx, point_idx = np.nonzero(scores >= (min_scores - tolerance)[:, None])
        # A matrix product may round identical vectors differently. Sum explicitly to preserve ties.
        exact_scores = np.zeros(len(query_idx))
        for query_coords, point_coords in zip(queries.T, vectors.T):
            exact_scores += query_coords[query_idx] * point_coords[point_idx]
        return query_idx, ids[point_idx], exact_scores

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of each query's top-k neighbours.

        Self-matches and points below the query's minimum score are excluded. Each query visits
        leaves in order of increasing distance, in rounds that double in size.
        """
        distances = self._tree.squared_distances(self._projection.of_queries(queries))
        leaf_ranks = distances.argsort(axis=1).argsort(axis=1)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        min_scores = min_scores.copy()
        for round_idx in range(self._tree.leaves.bit_length()):
            to_visit = (leaf_ranks >= (1 << round_idx) // 2) & (
                leaf_ranks < 1 << round_idx
            )
            to_visit &= (
                distances <= self._projection.horizons(queries, min_scores)[:, None]
            )
            candidates = [best]
            for leaf in np.flatnonzero(to_visit.any(axis=0)):
                active = np.flatnonzero(to_visit[:, leaf])
                query_idx, ids, scores = self._verify(
                    leaf, queries[active], min_scores[active]
                )
                candidates.append((active[query_idx], ids, scores))
            query_idx, ids, scores = map(np.concatenate, zip(*candidates))
            order = np.lexsort((ids, -scores, query_idx))
            order = order[ids[order] != query_ids[query_idx[order]]]
            rank = _rank_within_groups(query_idx[order])
            top_k = order[rank < self._k]
            kth = order[rank == self._k - 1]
            best, min_scores[query_idx[kth]] = (
                query_idx[top_k],
                ids[top_k],
                scores[top_k],
            ), scores[kth]
        return best
