"""Test that the approximate reports stay within their error bounds of the exact results."""

import math

import pytest

from rulegauge.reports import queries
from tests.comparison import query_shared_relations
from tests.made_up import trigger, verdict, write_logs


@pytest.fixture(scope="module")
def large_filters_folder(tmp_path_factory) -> str:
    """Write logs whose filters match more ads than their sketches can represent exactly."""
    ad_ids = {
        "a": range(30_000),
        "b": range(30_000),
        "c": range(4_000, 30_000),
        "d": range(12_000),
    }
    decisions = [
        trigger(
            ad,
            f"04-0{1 + ad % 9} 10:00:00",
            matches=[f for f in ad_ids if ad in ad_ids[f]],
        )
        for ad in range(30_000)
    ]
    verdicts = [verdict(ad if ad % 400 else "", "04-01") for ad in range(30_000)]
    return write_logs(tmp_path_factory.mktemp("large"), decisions, verdicts=verdicts)


@pytest.fixture(
    params=["unruly_folder", "sample_folder", "large_filters_folder", "empty_folder"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, folder):
    exact_rows = query_shared_relations(
        """SELECT d.*, count(*) FILTER (f.partition_day = d.partition_day),
            count(DISTINCT ad_id) FILTER (f.partition_day = d.partition_day), count(DISTINCT ad_id)
        FROM (SELECT DISTINCT site_code, filter_id, partition_day FROM firing_rows WHERE has_ad) d
        JOIN firing_rows f USING (site_code, filter_id)
        WHERE has_ad AND d.partition_day - f.partition_day BETWEEN 0 AND 6 GROUP BY ALL""",
        folder,
    )
    approx_rows = sorted(queries.approx_filter_reach(spark, folder).collect())
    assert [row[:4] for row in approx_rows] == sorted(row[:4] for row in exact_rows)
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows)):
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05, abs=2)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = query_shared_relations(
        """SELECT site_code, filter_id, list_sort(list(date_sub('second', trigger_at, action_at)))
        FROM filter_reviews GROUP BY ALL""",
        folder,
    )
    approx_rows = sorted(queries.approx_latency_quantiles(spark, folder).collect())
    assert [row[:3] for row in approx_rows] == sorted(
        (*row[:2], len(row[2])) for row in exact_rows
    )
    for row, (*_, latencies) in zip(approx_rows, sorted(exact_rows)):
        n = len(latencies)
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert latencies[low - 1] <= estimate <= latencies[high - 1]


def test_heavy_hitter_ads_match_exact_result(spark, folder):
    exact_rows = query_shared_relations(
        """SELECT ad_id, site_code, count(*) AS n, sum(count(*)) OVER () AS total
        FROM verdicts WHERE has_ad GROUP BY ad_id, site_code QUALIFY 500 * n >= total""",
        folder,
    )
    assert sorted(queries.approx_heavy_ads(spark, folder).collect()) == sorted(
        exact_rows
    )


def test_finds_similar_filters_and_excludes_dissimilar_ones(spark, folder):
    exact_rows = query_shared_relations(
        """SELECT site_code, filter_a, filter_b, ads_a, ads_b,
            shared_ads / (ads_a + ads_b - shared_ads)
        FROM filter_pairs WHERE filter_a < filter_b AND least(ads_a, ads_b) >= 10""",
        folder,
    )
    exact = {pair[:5]: pair[5] for pair in exact_rows}
    approx_rows = queries.approx_similar_filters(spark, folder).collect()
    approx = {row[:5]: row.similarity for row in approx_rows}
    assert len(approx) == len(approx_rows)
    assert {
        pair for pair, similarity in exact.items() if similarity >= 0.8
    } <= approx.keys()
    for pair, similarity in approx.items():
        assert exact[pair] >= 0.5 and similarity == pytest.approx(exact[pair], abs=0.05)
