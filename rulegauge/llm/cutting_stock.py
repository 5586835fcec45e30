"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram, so the cost depends on the number of distinct sizes, not the item count.
"""

from collections import Counter

import numpy as np

# The sizes of the items that share a bin, largest first.
Pattern = tuple[int, ...]

_EPSILON = 1e-9


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each of the ascending `sizes`, as rows of counts.

    All share one unbounded knapsack table: include the item, then fill the remainder optimally.
    """
    best_values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    for space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if num_fitting:
            candidate_values = (
                prices[:num_fitting] + best_values[space - sizes[:num_fitting]]
            )
            item = candidate_values.argmax()
            if candidate_values[item] > 0:
                best_values[space], counts[space] = (
                    candidate_values[item],
                    counts[space - sizes[item]],
                )
                counts[space, item] += 1
    return counts[capacity - sizes] + np.eye(len(sizes))


def _first_fit_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis greedily. Each pattern exhausts one size, so they are independent."""
    patterns = np.zeros((len(sizes), len(sizes)))
    remaining = demand.copy()
    has_demand = np.ones(len(sizes), bool)
    for pattern in patterns:
        free_space = capacity
        while len(candidates := np.flatnonzero(has_demand & (sizes <= free_space))):
            pattern[candidates[-1]], free_space = divmod(
                free_space, sizes[candidates[-1]]
            )
        items = np.flatnonzero(pattern)
        limiting_item = items[(remaining[items] / pattern[items]).argmin()]
        remaining -= pattern * remaining[limiting_item] / pattern[limiting_item]
        has_demand[limiting_item] = False
    return patterns


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional bin counts that meet the demand exactly.

    Each pass of this revised simplex method generates columns from a knapsack at the dual prices.
    It stops when a lower bound proves the total within `gap` of the optimum, or after `max_passes`.
    """
    # Perturb the demand to break ties between pivots and prevent cycling.
    perturbed_demand = demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    patterns = _first_fit_basis(sizes, perturbed_demand, capacity)
    basis_inv = np.linalg.inv(patterns.T)
    bins = np.maximum(basis_inv @ perturbed_demand, 0)
    lower_bound = sizes @ demand / capacity
    for _ in range(max_passes):
        prices = basis_inv.sum(axis=0)
        columns = price_patterns(sizes, prices, capacity)
        column_values = columns @ prices
        lower_bound = max(lower_bound, prices @ demand / column_values.max())
        if prices @ demand <= max(
            lower_bound * (1 + gap), np.ceil(lower_bound - _EPSILON)
        ):
            break
        for column in columns[np.argsort(-column_values, kind="stable")]:
            items = np.flatnonzero(column)
            gain = prices[items] @ column[items] - 1
            if gain <= _EPSILON:
                continue
            direction = basis_inv[:, items] @ column[items]
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[(bins[candidates] / direction[candidates]).argmin()]
            step = bins[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_idx = np.flatnonzero(np.abs(direction) > 1e-14)
            basis_inv[nonzero_idx] -= np.outer(direction[nonzero_idx], pivot_row)
            bins = np.maximum(bins - step * direction, 0)
            prices -= gain * pivot_row
            patterns[leaving], basis_inv[leaving], bins[leaving] = (
                column,
                pivot_row,
                step,
            )
    return patterns.astype(np.int64), np.maximum(basis_inv @ demand, 0)


def _best_fit_decreasing(items: np.ndarray, capacity: int) -> list[Pattern]:
    free_space = np.full(len(items), capacity)
    bins = [[] for _ in items]
    for size in sorted(items.tolist(), reverse=True):
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        free_space[best_bin] -= size
        bins[best_bin].append(size)
    return [tuple(sizes) for sizes in bins if sizes]


def plan_bins(
    histogram: dict[int, int], capacity: int, gap: float = 1e-4, max_passes: int = 50
) -> dict[Pattern, int]:
    """Return the number of bins for each pattern, providing exactly one slot per item.

    `histogram` counts the items of each size from 1 to `capacity`. The LP solution is rounded down,
    and the remainder, less than one bin per size, is packed by best-fit decreasing.
    """
    if not histogram:
        return {}
    sizes, remaining = np.array(sorted(histogram.items())).T
    plan = Counter()
    for counts, bins in zip(
        *solve_lp_relaxation(sizes, remaining.astype(float), capacity, gap, max_passes)
    ):
        used = counts > 0
        whole_bins = int(min(bins + 1e-6, (remaining[used] // counts[used]).min()))
        plan[tuple(np.repeat(sizes, counts)[::-1].tolist())] += whole_bins
        remaining = remaining - whole_bins * counts
    plan.update(_best_fit_decreasing(np.repeat(sizes, remaining), capacity))
    return dict(+plan)
