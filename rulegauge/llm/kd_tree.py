"""A balanced kd-tree with vectorised operations over batches of points."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree. The root is node 1, and node `i` has children `2i` and `2i + 1`.

    A point goes to the right child if its coordinate `axes[i]` exceeds `cuts[i]`. Leaves are
    indexed from 0, and the bounding box of leaf `j` spans `lows[j]` to `highs[j]`.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree of the given depth using median splits on the highest-variance axis."""
        n_leaves = 1 << depth
        axes = np.zeros(n_leaves, np.int64)
        cuts = np.zeros(n_leaves)
        highs = np.full((2 * n_leaves, points.shape[1]), np.inf)
        lows, subsets = -highs, {1: points}
        for node in range(1, n_leaves):
            rows = subsets.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = axes[node] = rows.var(axis=0).argmax() if len(rows) else 0
            cut = cuts[node] = (
                np.median(rows[:, axis]) if len(rows) else highs[node, axis]
            )
            subsets[left], subsets[right] = (
                rows[rows[:, axis] <= cut],
                rows[rows[:, axis] > cut],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = cut
        return cls(axes, cuts, lows[n_leaves:], highs[n_leaves:])

    @property
    def leaves(self) -> int:
        return len(self.lows)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        row = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            node = 2 * node + (points[row, self.axes[node]] > self.cuts[node])
        return node - self.leaves

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        total = np.zeros((len(points), self.leaves))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            total += (values - np.clip(values, lows, highs)) ** 2
        return total
