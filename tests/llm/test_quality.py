import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rulegauge.llm.kneser_ney import KneserNeyModel, estimate_discounts
from rulegauge.llm.quality import classify_quality, select_trusted_ids
from tests.llm import made_up


class ReferenceTrigramModel:
    """Dictionary-based trigram model using the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str]):
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        for _ in range(3):
            discounts = estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = (
                    count,
                    discounts[min(count, 3) - 1],
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: list(map(sum, zip(*stats.values())))
            for context, stats in self.followers.items()
        }

    @staticmethod
    def grams(text: str | None) -> list[tuple]:
        words = [" begin", " begin", *(text or "").split(), " end"]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if ngram[1:] else 1 / (len(self.followers[()]) + 1)
        )
        total, backoff_mass = self.sums.get(ngram[:-1], (1, 1))
        count, discount = self.followers.get(ngram[:-1], {}).get(ngram[-1], (0, 0))
        return (count - discount + backoff_mass * lower_order_prob) / total


def test_discounts_match_published_estimates():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        min(estimate_discounts({1: 5})) > 0
        and min(estimate_discounts({1: 1, 2: 1, 3: 90, 4: 1})) > 0
    )


def test_kneser_ney_scores_match_reference_model(spark):
    generator = made_up.TextGenerator(9)

    def sample_text(word_count: int) -> str:
        return " ".join(
            f"w{int(generator.paretovariate(0.6))}" for _ in range(word_count)
        )

    training_texts = {n: sample_text(generator.randrange(80)) for n in range(80)}
    texts = {n: sample_text(50) for n in range(20)} | {
        20: None,
        21: "",
        22: sample_text(30_000),
        23: training_texts[1],
    }
    reference = ReferenceTrigramModel(list(training_texts.values()))
    total = sum(
        reference.chance(("w1", "w2", word))
        for word in [*reference.followers[()], "unseen"]
    )
    assert total == pytest.approx(1)

    model = KneserNeyModel.train(made_up.corpus(spark, training_texts, []))
    for hot_keys in (0, 300):
        rows = model.score(made_up.corpus(spark, texts, []), hot_keys).collect()
        assert len(rows) == len(texts)
        for row in rows:
            log_probs = [
                math.log10(reference.chance(ngram))
                for ngram in reference.grams(texts[row.doc_id])
            ]
            assert row[1:] == pytest.approx(
                (
                    len(log_probs),
                    sum(log_probs),
                    10 ** -(sum(log_probs) / len(log_probs)),
                )
            )


def test_rejects_garbled_text_and_keeps_unlabelled_prose(spark):
    generator = made_up.TextGenerator(10)
    rows = [(n, generator.prose(15), "plain") for n in range(120)]
    rows += [
        (n, f"{generator.prose(5)} {generator.text(30)}", "varied")
        for n in range(120, 180)
    ]
    rows += [(n, generator.text(50), "never labelled") for n in range(200, 210)]
    garbled = [
        " ".join(generator.sample(generator.prose(15).split(), 100)),
        "cat " * 50,
        generator.text(50),
    ]
    rows += [(300 + n, text, "plain") for n, text in enumerate(garbled)]
    rows += [(*row, None) for row in made_up.EDGE_CASE_ROWS]
    docs = made_up.frame(spark, rows, "doc_id long, text string, lang string")
    docs = made_up.with_conflicting_columns(docs, "keep", "trusted")
    results = classify_quality(docs, spark.range(0, 180, 2).toDF("doc_id")).collect()

    assert sorted(row.doc_id for row in results) == sorted(
        {row[0] for row in rows} - {None}
    )
    assert {row.doc_id for row in results if not row.keep and row.lang} == {
        300,
        301,
        302,
    }
    thresholds = {row.lang: row.threshold for row in results}
    assert 3 * thresholds["plain"] < thresholds["varied"] and thresholds[None] > 0


def test_short_texts_do_not_skew_threshold_and_are_kept(spark):
    generator = made_up.TextGenerator(11)
    rows = [(n, generator.prose(15), "en") for n in range(100)]
    rows += [(n, f"the cat sat {generator.text(1)}", "en") for n in range(100, 110)]
    # Synthetic data: prose with a garbled ending, and a valid short text.
    rows += [
        (200, f"{generator.prose(8)} {generator.text(25)}", "en"),
        (201, "a new dog", "en"),
    ]
    docs = made_up.frame(spark, rows, "doc_id long, text string, lang string")
    result_df = classify_quality(docs, spark.range(110).toDF("doc_id"))
    assert result_df.where("NOT keep").select("doc_id").collect() == [(200,)]


def test_trusted_ids_require_unanimous_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
    ]
    labels = made_up.frame(spark, rows, "doc_id long, quality int, toxic int")
    assert select_trusted_ids(labels).collect() == [(1,)]


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    docs = made_up.corpus(spark, {1: "a b"}).withColumn("lang", F.lit("en"))
    result_df = classify_quality(docs, spark.range(0).toDF("doc_id"))
    assert result_df.select("perplexity", "keep").collect() == [(1.0, True)] * 6
