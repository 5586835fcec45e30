from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulegauge.llm import tiles
from rulegauge.llm.jaccard_join import (
    bayesian_pruner,
    posterior_tail_probability,
    jaccard_join,
)
from tests.llm import made_up


def make_near_duplicates() -> dict[int, str]:
    generator = made_up.TextGenerator(3)
    base_text = generator.text(150)
    long_text = generator.text(60_000)
    boundary_words = generator.words(104)
    texts = [generator.altered(base_text, n % 4) for n in range(90)]
    texts += [generator.text(200)]
    for _ in range(12):
        texts.append(generator.altered(texts[-1], 3))
    texts += [
        long_text,
        generator.altered(long_text, 900),
        long_text[:300_000] + generator.text(20_000),
    ]
    texts += [" ".join(boundary_words[:size]) for size in (104, 84, 83)]
    texts += [
        "Two  Wörds",
        "two\nWÖRDS",
        "two wörds more",
        "a " * 9,
        "a " * 30,
        "second",
    ]
    texts += [generator.text(40) for _ in range(20)]
    generator.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("block_shingles", [tiles.BLOCK_SHINGLES, 25_000])
def test_clusters_and_link_counts_match_brute_force(spark, settings, block_shingles):
    texts = make_near_duplicates() | made_up.EXPECTED_EDGE_CASE_TEXTS
    pairs = made_up.find_similar_pairs(texts)
    roots = made_up.find_connected_components(texts, pairs)
    link_counts = Counter(chain(*pairs))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        result_df = jaccard_join(
            made_up.corpus(spark, make_near_duplicates()), block_shingles=block_shingles
        )
    expected = [(n, roots[n], link_counts[n], roots[n] != n) for n in sorted(texts)]
    assert sorted(result_df.collect()) == expected


def test_clusters_are_unchanged_without_link_counting(spark):
    texts = make_near_duplicates()
    roots = made_up.find_connected_components(texts, made_up.find_similar_pairs(texts))
    result_df = jaccard_join(
        made_up.corpus(spark, texts, []), count_links=False, block_shingles=7000
    )
    assert sorted(result_df.collect()) == [
        (n, roots[n], roots[n] != n) for n in sorted(texts)
    ]


def test_clustering_a_large_group_takes_linear_work(spark):
    tiled_row_counts = []

    def link_all(tiled_df):
        tiled_row_counts.append(tiled_df.count())
        root = F.min("id").over(Window.partitionBy("tile"))
        return tiled_df.select("id", root.alias("root"), F.lit(1).alias("links"))

    members = spark.range(2000).withColumns({"leader": F.lit(0), "size": F.lit(8000)})
    roots = tiles.cluster_members(members, link_all, tiles.BLOCK_SHINGLES)
    assert sorted(roots.collect()) == [(n, 0) for n in range(2000)]
    assert sum(tiled_row_counts) < 2050


def test_large_group_is_partitioned_into_small_tiles(spark):
    members = spark.range(2000).withColumns({"leader": F.lit(0), "size": F.lit(8000)})
    sizes = [
        size
        for _, size in tiles.partition_into_tiles(members)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert len(sizes) > 100 and max(sizes) < 300


def test_posterior_uses_uniform_prior():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**22 * (1 - similarity) ** 10
    integral = density[similarity >= 0.8].sum() / density.sum()
    assert posterior_tail_probability(0.8, 22, 32) == pytest.approx(integral, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = np.repeat([1.0, 0.4, 0.8], [1, 5000, 5000])
    signatures = (
        np.random.default_rng(0).random((len(similarity), 160)) > similarity[:, None]
    )
    batch = pa.record_batch({"signature": signatures.astype(np.int8).tolist()})
    candidates = np.arange(1, len(similarity))
    _, retained = bayesian_pruner(0.8, 1e-6, 160)(
        batch, np.zeros_like(candidates), candidates
    )
    retained_counts = Counter(similarity[retained])
    assert retained_counts[0.8] == 5000 and retained_counts[0.4] == 0


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(made_up.empty_corpus(spark)).collect() == []
