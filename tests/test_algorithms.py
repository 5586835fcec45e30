"""Test the distributed algorithms against brute force, with limits low enough to hit every code path."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulegauge.algorithms import baskets as overlaps
from rulegauge.algorithms.components import connected_components
from rulegauge.algorithms.cover import greedy_cover
from rulegauge.algorithms.skew import HOT_KEY_ROWS_CONF, build_hot_key_predicate
from rulegauge.algorithms.timeline import (
    Timeline,
    aggregate_preceding,
    aggregate_following,
)
from rulegauge.session import materialize
from tests.comparison import assert_same_rows
from tests.made_up import at

START = at("03-31 00:00:00")
TIMES = st.none() | st.integers(0, 12).map(lambda n: START + n * timedelta(minutes=25))
EVENTS = st.lists(st.tuples(st.sampled_from(["a", "a", "b", None]), TIMES), max_size=40)


@hypothesis.settings(max_examples=8, deadline=None, database=None, derandomize=True)
@hypothesis.given(events=EVENTS, hot_rows=st.sampled_from([1, 6, 1000]))
@hypothesis.example(
    events=[("a", START + timedelta(hours=n // 3)) for n in range(20)], hot_rows=1
)
def test_timeline_scan_matches_brute_force(spark, settings, events, hot_rows):
    with settings({HOT_KEY_ROWS_CONF: hot_rows}):
        timeline_df = Timeline(["key"], ["at"], [F.count("*").alias("copies")]).scan(
            spark.createDataFrame(events, "key string, at timestamp_ntz"),
            previous=aggregate_preceding(F.max, F.col("at")),
            remaining=aggregate_following(F.sum, F.col("copies")),
        )
    event_counts = Counter(event for event in events if event[1])
    expected = [
        (
            key,
            time,
            count,
            max((t for k, t in event_counts if k == key and t < time), default=None),
            sum(n for (k, t), n in event_counts.items() if k == key and t > time)
            or None,
        )
        for (key, time), count in event_counts.items()
    ]
    assert_same_rows(timeline_df, expected)


def test_treats_all_keys_as_hot_when_hot_key_limit_is_exceeded(spark, settings):
    df = spark.range(1001).withColumn("key", F.floor(F.col("id") / 10))
    with settings({HOT_KEY_ROWS_CONF: 10}):
        assert df.where(build_hot_key_predicate(df, ["key"])).count() == 1001


def test_hot_key_predicate_matches_only_skewed_keys(spark):
    uniform_df = spark.range(300_000).withColumnRenamed("id", "key")
    assert build_hot_key_predicate(uniform_df, ["key"]) is None
    skewed_df = uniform_df.withColumn(
        "key", F.when(F.col("key") % 3 > 0, F.col("key")).otherwise(-1)
    )
    assert_same_rows(
        skewed_df.where(build_hot_key_predicate(skewed_df, ["key"])).distinct(), [(-1,)]
    )


@pytest.mark.parametrize("chunk_rows", [7, 500_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, chunk_rows
):
    rng = random.Random(3)
    nodes = rng.sample([*map(str, range(60)), "", "😀", "～", "\0a", "\0b"], 65)
    edges = [("chain", a, b) for a, b in zip(nodes, nodes[1:])]
    edges += [("hub", "7", node) for node in nodes]
    edges += [("tangle", *rng.choices(nodes, k=2)) for _ in range(40)]

    roots = {(site, node): node for site, a, b in edges if a != b for node in (a, b)}
    for _ in nodes:
        for site, a, b in edges:
            if a != b:
                roots[site, a] = roots[site, b] = min(roots[site, a], roots[site, b])

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        edges_df = spark.createDataFrame(edges, "site_code string, a string, b string")
        components_df = connected_components(edges_df, chunk_rows)
    assert_same_rows(components_df, [(*node, root) for node, root in roots.items()])


@pytest.fixture(scope="module")
def ads() -> list[tuple[str, tuple[str, ...]]]:
    """Return a (site, basket) pair per ad: short overlapping baskets, plus one long basket per site."""
    rng = random.Random(5)
    ids = [str(n) for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    baskets = [set(rng.choices(ids, weights, k=rng.randint(1, 7))) for _ in range(300)]
    sites = rng.choices(["pl", "ro"], k=len(baskets)) + ["pl", "ro"]
    return [
        (site, tuple(sorted(basket)))
        for site, basket in zip(sites, [*baskets, ids, ids])
    ]


@pytest.fixture(scope="module")
def baskets(spark, ads):
    rows = [(site, basket, count, 0) for (site, basket), count in Counter(ads).items()]
    schema = "site_code string, filters array<string>, ads long, rejected_ads long"
    weighted_df = spark.createDataFrame(rows, schema).coalesce(2)
    return materialize(
        weighted_df.withColumn("basket_id", F.monotonically_increasing_id())
    )


def support(ads, size: int, generate_itemsets=combinations) -> Counter:
    return Counter(
        (site, *ids) for site, basket in ads for ids in generate_itemsets(basket, size)
    )


def test_co_occurrence_counts_do_not_truncate_long_baskets(ads, baskets):
    expected = [(*pair, count) for pair, count in support(ads, 2).items()]
    assert_same_rows(
        overlaps.count_co_occurrences(baskets).drop("rejected_ads"), expected
    )


@pytest.mark.parametrize("percent", [25, 50, 100])
def test_prefix_filtering_finds_all_covering_partners(ads, baskets, percent):
    ad_counts = support(ads, 1)
    expected = [
        (site, a, b, shared_ads)
        for (site, a, b), shared_ads in support(ads, 2, permutations).items()
        if 100 * shared_ads >= percent * ad_counts[site, a]
    ]
    partners_df = overlaps.find_covering_partners(baskets, percent)
    assert_same_rows(
        partners_df.select("site_code", "filter_id", "partner_id", "shared_ads"),
        expected,
    )


def test_partner_search_distributes_long_overlapping_baskets_across_tasks(spark):
    rng = random.Random(8)
    ids = [str(n) for n in range(400)]
    rows = [("pl", sorted(rng.sample(ids, 200)), 1, 0, n) for n in range(12)]
    schema = "site_code string, filters array<string>, ads long, rejected_ads long, basket_id long"
    sc = spark.sparkContext
    sc.setJobGroup("long baskets", "")
    actual = overlaps.find_covering_partners(
        spark.createDataFrame(rows, schema), 95
    ).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    basket_ids = {id_: {row[-1] for row in rows if id_ in row[1]} for id_ in ids}
    expected = {
        (a, b)
        for a, b in permutations(ids, 2)
        if basket_ids[a] and basket_ids[a] <= basket_ids[b]
    }
    assert {(row.filter_id, row.partner_id) for row in actual} == expected

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("long baskets"))
    stages = [
        store.lastStageAttempt(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleWriteRecords() > 50_000
    ]
    assert task_counts and min(task_counts) >= 8


def test_frequent_itemsets_match_brute_force(ads, baskets):
    ads_per_site = Counter(site for site, _ in ads)
    expected = [
        (site, ids, count)
        for size in (2, 3, 4)
        for (site, *ids), count in support(ads, size).items()
        if count >= 3 and 100 * count >= 2 * ads_per_site[site]
    ]
    assert max(len(ids) for _, ids, _ in expected) == 4
    itemsets_df = overlaps.find_frequent_itemsets(
        baskets, min_ads=3, min_percent=2, max_size=4
    )
    assert_same_rows(itemsets_df.select("site_code", "items", "ads"), expected)


@pytest.mark.parametrize("budget", [40, 250_000])
def test_greedy_cover_matches_sequential_implementation(ads, baskets, budget):
    expected = []
    for site in ("pl", "ro"):
        uncovered = [basket for ad_site, basket in ads if ad_site == site]
        total, rank = len(uncovered), 0
        while 100 * (total - len(uncovered)) < 97 * total:
            gains = Counter(filter_id for basket in uncovered for filter_id in basket)
            best = min(gains, key=lambda filter_id: (-gains[filter_id], filter_id))
            uncovered = [basket for basket in uncovered if best not in basket]
            rank += 1
            expected.append(
                (site, best, gains[best], total - len(uncovered), total, rank)
            )
    assert_same_rows(greedy_cover(baskets, 97, budget), expected)
