import numpy as np
import pytest

from rulegauge.llm.kd_tree import KdTree
from rulegauge.llm.neighbours import nearest_neighbours
from rulegauge.llm.projected_search import Projection, ShardIndex, chi_square_quantile
from tests.llm import made_up

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=count)]
    vectors += rng.normal(scale=0.05, size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_knn_pairs(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    rankings = {
        q: np.argsort(-(vectors * vectors[q]).sum(axis=1), kind="stable")
        for q in query_ids
    }
    return {
        (q, n) for q, ranking in rankings.items() for n in ranking[ranking != q][:k]
    }


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_leaf_distance_is_lower_bound_on_point_distance():
    points, other_points = np.random.default_rng(1).normal(size=(2, 20, 3))
    tree = KdTree.fit(points, 6)
    distances = ((points[:, None] - other_points) ** 2).sum(axis=2)
    assert (
        tree.squared_distances(points)[:, tree.leaf_of(other_points)] <= distances
    ).all()


def test_early_termination_skips_most_candidates_on_clustered_vectors():
    vectors = clustered(20_000)
    index = ShardIndex(
        np.arange(20_000), vectors, Projection.draw(24, 1.0, 8, 0.97), 10
    )
    query_ids, neighbour_ids, _ = index.search(
        np.arange(100), vectors[:100], np.full(100, -np.inf)
    )
    assert (
        len(
            set(zip(query_ids, neighbour_ids))
            & exact_knn_pairs(vectors, range(100), 10)
        )
        >= 970
    )
    assert index.verified < 0.15 * 100 * 20_000


@pytest.mark.parametrize("kind", ["clustered", "uneven with a third alike"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(2)
    vectors = clustered(3000)
    if kind != "clustered":
        vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 2, size=(3000, 1))
        vectors[::3] = 3 * vectors[0]
    points = made_up.frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    rows = nearest_neighbours(
        points.where("vec_id < 150"), points, shard_rows=100
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (q, n) for q in range(150) for n in range(1, 21)
    ]
    actual_pairs = {(row.query_id, row.vec_id) for row in rows}
    assert len(actual_pairs & exact_knn_pairs(vectors, range(150), 20)) >= 0.97 * 3000
    for row in rows:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )


def test_handles_edge_case_vectors_ties_and_few_candidates(spark):
    rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0]),
    ]
    rows += [(6, None), (7, []), (8, [0.0, 0.0]), (9, [1.0, None]), (None, [9.0, 9.0])]
    rows += [(10, [1.0, float("nan")]), (11, [float("-inf"), 1.0])]
    points = made_up.with_conflicting_columns(
        made_up.frame(spark, rows, VECTOR_SCHEMA), "score", "cell"
    )
    result_df = nearest_neighbours(points.where("vec_id = 1 OR vec_id > 5"), points)
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = made_up.frame(spark, [], VECTOR_SCHEMA)
    single_row_df = made_up.frame(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(single_row_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, single_row_df).collect() == []
