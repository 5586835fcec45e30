import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulegauge.llm import context_weights
from rulegauge.llm.lm_scoring import MaxEntModel
from rulegauge.llm.maxent import (
    FACTORS,
    DEDICATED_SLOTS,
    SLOTS,
    WIDTH,
    Tokens,
    hashed_row_keys,
)
from tests.llm import made_up

TEXT_GENERATOR = made_up.TextGenerator(11)
TRAINING_TEXTS = {
    n: f"{TEXT_GENERATOR.prose(20)} {TEXT_GENERATOR.text(6)}" for n in range(200)
}


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" end"]


def compute_unigram_stats(
    training_texts: list[str], texts: dict[int, str]
) -> dict[int, tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log probability."""
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    stats = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in tokenize(text)]
        log_probs = (math.log10((count + 1) / total) for count in frequencies)
        stats[doc_id] = (
            len(frequencies),
            sum(map(bool, frequencies)),
            math.fsum(log_probs),
        )
    return stats


@pytest.fixture(scope="module")
def model(spark):
    return MaxEntModel.train(made_up.corpus(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("hot_keys", [0, 10, 10_000])
def test_unigram_stats_match_brute_force(spark, model, hot_keys):
    texts = {
        1: "THE Cat\vsat\xa0on É1 é1",
        2: TRAINING_TEXTS[0],
        3: TEXT_GENERATOR.text(90_000),
    }
    training_texts = [
        *TRAINING_TEXTS.values(),
        *made_up.EXPECTED_EDGE_CASE_TEXTS.values(),
    ]
    expected = compute_unigram_stats(
        training_texts, texts | made_up.EXPECTED_EDGE_CASE_TEXTS
    )
    rows = model.score(made_up.corpus(spark, texts), hot_keys).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[1:4] == pytest.approx(expected[row.doc_id], rel=1e-9)
        assert -math.inf < row.score < 0


def test_learned_word_order_generalizes_to_held_out_text(spark, model):
    prose = TEXT_GENERATOR.prose(100)
    texts = {1: prose, 2: " ".join(TEXT_GENERATOR.sample(prose.split(), 700))}
    ordered, shuffled = sorted(model.score(made_up.corpus(spark, texts, [])).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.4 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_next_token_probabilities_sum_to_one(model):
    softmax = model.softmax
    history = Tokens.of(pa.array(["the cat"]))
    unseen_keys = np.arange(SLOTS - DEDICATED_SLOTS)
    keys = [[*history.keys[2:4], key] for key in (*softmax.frequent, *unseen_keys)]
    slots = [[*history.shared_slots[2:4], slot] for slot in range(SLOTS)]
    target_positions = np.arange(2, 3 * SLOTS, 3)
    tokens = Tokens(
        np.ravel(keys), np.ravel(slots), target_positions, np.ones(SLOTS, int)
    )
    assert softmax.mass @ 10 ** softmax.slot_scores(tokens) == pytest.approx(
        1, rel=1e-5
    )


def test_weights_are_independent_of_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr("rulegauge.llm.lm_scoring._FAN_IN", 2)
    docs = made_up.corpus(
        spark, TRAINING_TEXTS | made_up.EXPECTED_EDGE_CASE_TEXTS, []
    ).repartition(12)
    weights = MaxEntModel.train(docs).softmax.weights
    assert np.allclose(weights, model.softmax.weights, atol=1e-3)


def test_bigram_contexts_are_learned_independently(spark):
    generator = made_up.TextGenerator(13)
    bigrams = [f"a{a} b{b}" for a in range(200) for b in range(200)]
    answers = [generator.sample(["yes", "no"], 2) for _ in bigrams]
    seen_text, swapped_text = (
        " ".join(f"{b} {a[n]}" for b, a in zip(bigrams, answers)) for n in (0, 1)
    )
    trained_model = MaxEntModel.train(
        made_up.corpus(spark, dict.fromkeys(range(30), seen_text), [])
    )
    docs = made_up.corpus(spark, {1: seen_text, 2: swapped_text}, [])
    seen, swapped = sorted(trained_model.score(docs).collect())
    assert (seen.score - swapped.score) / len(bigrams) > 0.3
    assert trained_model.contexts.count() >= len(bigrams)


def test_scores_are_independent_of_context_weight_sharding(spark, monkeypatch):
    generator = made_up.TextGenerator(14)
    phrases = [generator.text(4) for _ in range(300)]
    texts = {n: " ".join(generator.choices(phrases, k=60)) for n in range(60)}
    docs = made_up.corpus(spark, texts, [])
    baseline_model = MaxEntModel.train(docs)
    expected = dict(baseline_model.score(docs).select("doc_id", "score").collect())
    monkeypatch.setattr("rulegauge.llm.context_weights._SHARD_TOKENS", 1000)
    sharded_model = MaxEntModel.train(docs)
    assert sharded_model.contexts.count() == baseline_model.contexts.count() > 1000
    for hot_keys in (0, 500):
        actual = dict(
            sharded_model.score(docs, hot_keys).select("doc_id", "score").collect()
        )
        assert actual == pytest.approx(expected, rel=1e-5)


def test_token_counts_and_weights_are_encoded_compactly(spark, monkeypatch):
    shuffle_bytes = []
    map_texts = context_weights.map_texts

    def spy_map_texts(*args):
        mapped_df = map_texts(*args)
        shuffle_bytes.append(mapped_df.toArrow().nbytes)
        return mapped_df

    monkeypatch.setattr(context_weights, "map_texts", spy_map_texts)
    # Synthetic data: numbered words with Zipf-like frequencies, as in natural language.
    ranks = (5000 ** np.random.default_rng(15).random((100, 600))).astype(int)
    texts = {n: " ".join(f"w{rank}" for rank in row) for n, row in enumerate(ranks)}
    trained_model = MaxEntModel.train(made_up.corpus(spark, texts, []))
    assert 0 < sum(shuffle_bytes) < 12 * trained_model.tokens
    assert np.mean([len(row.weights) for row in trained_model.contexts.collect()]) < 32


def test_multi_pass_scoring_matches_single_pass(spark, model, monkeypatch):
    docs = made_up.corpus(spark, TRAINING_TEXTS, []).select("doc_id", "text")
    (total_frequency,) = model.contexts.groupBy().sum("frequency").first()
    args = docs, model.softmax, model.contexts, model.tokens
    expected = dict(context_weights.slot_scores(*args, hot_keys=1 << 18).collect())
    monkeypatch.setattr(context_weights, "_FEW_REQUESTS", total_frequency / 1.5)
    multi_pass_df = context_weights.slot_scores(*args, hot_keys=0)
    assert multi_pass_df.count() == len(TRAINING_TEXTS)
    assert dict(multi_pass_df.collect()) == pytest.approx(expected, rel=1e-9)


@pytest.fixture(scope="module")
def varied(spark):
    """Return texts, their DataFrame and a model trained on half of them.

    The vocabulary is much larger than the number of slots.
    """
    # Synthetic data: recurring phrases of numbered words with Zipf-like frequencies.
    rng = np.random.default_rng(16)
    phrases = (20_000 ** rng.random((3000, 3))).astype(int)
    ranks = phrases[(3000 ** rng.random((80, 150))).astype(int)]
    texts = {
        n - 40: " ".join(f"w{rank}" for rank in row.flat) for n, row in enumerate(ranks)
    }
    texts |= {40: None, 41: "unseen " * 200}
    docs = made_up.corpus(spark, texts, []).select("doc_id", "text").coalesce(2)
    return texts, docs, MaxEntModel.train(docs.where("doc_id < 0"))


def compute_reference_slot_scores(
    model: MaxEntModel, texts: dict[int, str]
) -> dict[int, float]:
    """Compute each text's slot score using per-key lookups in the full context table."""
    rows, scores = model.contexts.collect(), {}
    index_by_key = {row.key: n for n, row in enumerate(rows)}
    weights = np.zeros((len(rows) + 1, WIDTH), np.float32)
    for n, row in enumerate(rows):
        for outcome, weight in np.frombuffer(row.weights, "u1, f4"):
            weights[n, outcome] = weight
    for doc_id, text in texts.items():
        codes, contexts = model.softmax.encode(Tokens.of(pa.array([text], pa.string())))
        factor_keys = (
            [hashed_row_keys(n, codes, context) for context in contexts]
            for n in range(FACTORS)
        )
        features = [
            [(weights, [index_by_key.get(k, -1) for k in keys]) for keys in factor]
            for factor in factor_keys
        ]
        scores[doc_id] = model.softmax.log_ratios(codes, features).sum()
    return scores


@pytest.fixture
def bytes_per_wave(monkeypatch) -> list[int]:
    shuffle_bytes = []
    map_texts = context_weights.map_texts

    def spy_map_texts(*args):
        mapped_df = map_texts(*args)
        shuffle_bytes.append(mapped_df.toArrow().nbytes)
        assert (
            len(shuffle_bytes) <= 4
        ), "Every further wave would shuffle the whole table again."
        return mapped_df

    monkeypatch.setattr(context_weights, "map_texts", spy_map_texts)
    return shuffle_bytes


@pytest.mark.parametrize("hot_keys", [0, 300])
def test_scoring_with_few_hot_keys_uses_full_table_in_bounded_passes(
    varied, bytes_per_wave, monkeypatch, hot_keys
):
    texts, docs, trained_model = varied
    monkeypatch.setattr(context_weights, "_FEW_REQUESTS", 1)
    monkeypatch.setattr(
        context_weights, "_SHARD_ROWS", trained_model.contexts.count() // 5
    )
    args = (
        docs,
        trained_model.softmax,
        trained_model.contexts,
        trained_model.tokens,
        hot_keys,
    )
    rows = context_weights.slot_scores(*args).collect()
    assert len(bytes_per_wave) == 4 and len(rows) == len(texts)
    assert dict(rows) == pytest.approx(
        compute_reference_slot_scores(trained_model, texts), rel=1e-9
    )


def test_large_corpus_is_fitted_in_halves_with_identical_weights(
    varied, bytes_per_wave
):
    _, docs, trained_model = varied
    contexts = context_weights.fit_contexts(
        docs.where("doc_id < 0"), trained_model.softmax, 5_000_000
    )
    assert max(bytes_per_wave) < 0.6 * sum(bytes_per_wave)
    assert sorted(contexts.collect()) == sorted(trained_model.contexts.collect())


def test_repeated_scoring_does_not_recompute_exponentials(model, monkeypatch):
    tokens = Tokens.of(pa.array(list(TRAINING_TEXTS.values())))
    expected = model.softmax.slot_scores(tokens)
    input_sizes = []
    exp = np.exp

    def spy_exp(values, **kwargs):
        input_sizes.append(values.size)
        return exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", spy_exp)
    assert np.array_equal(model.softmax.slot_scores(tokens), expected)
    assert sum(input_sizes) == 0


def test_text_is_read_once_for_sizing_and_once_for_scoring(spark, model):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        reads.add(1)
        return text

    docs = made_up.corpus(spark, TRAINING_TEXTS, []).withColumn(
        "text", count_reads("text")
    )
    assert len(model.score(docs, hot_keys=10).collect()) == len(TRAINING_TEXTS)
    assert reads.value == 2 * len(TRAINING_TEXTS)


def test_gradient_matches_sum_of_per_token_gradients(varied):
    texts, _, trained_model = varied
    softmax = trained_model.softmax
    mass = trained_model.softmax.mass.reshape(WIDTH, WIDTH)
    codes, _ = softmax.encode(Tokens.of(pa.array([texts[n] for n in range(25, 42)])))
    expected = np.zeros((2, *softmax.weights.shape))
    for code in codes.tolist():
        history, slot = divmod(code, SLOTS)
        (second_last, last), (group, offset) = divmod(history, 2 * SLOTS), divmod(
            slot, WIDTH
        )
        for branch, outcome, prior in (0, group, mass.sum(axis=1)), (
            1 + group,
            offset,
            mass[group],
        ):
            rows = np.array([last, 2 * SLOTS + second_last]) * (1 + WIDTH) + branch
            odds = prior * np.exp(softmax.weights[rows].sum(axis=0, dtype=float))
            expected[0, rows, outcome] += 1
            expected[1, rows] += odds / odds.sum()
    actual = np.zeros(expected.shape, np.float32)
    for batch in np.array_split(codes, 2):
        softmax.add_gradient(batch, actual)
    assert np.allclose(actual, expected, rtol=1e-5, atol=0)


def test_model_is_independent_of_token_buffer_size(varied, settings, monkeypatch):
    _, docs, trained_model = varied
    monkeypatch.setattr("rulegauge.llm.lm_scoring._COUNTED_TOKENS", 3000)
    monkeypatch.setattr("rulegauge.llm.lm_scoring._GRADIENT_TOKENS", 2000)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        small_batch_model = MaxEntModel.train(docs.where("doc_id < 0"))
    assert sorted(small_batch_model.vocabulary.collect()) == sorted(
        trained_model.vocabulary.collect()
    )
    assert np.allclose(
        small_batch_model.softmax.weights, trained_model.softmax.weights, atol=1e-4
    )


def test_unigram_stats_match_brute_force_with_sharded_vocabulary(varied, monkeypatch):
    texts, docs, trained_model = varied
    monkeypatch.setattr(context_weights, "_SHARD_ROWS", trained_model.types // 7)
    expected = compute_unigram_stats(
        [text for doc_id, text in texts.items() if doc_id < 0], texts
    )
    rows = trained_model.score(docs, hot_keys=20).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:4] == pytest.approx(expected[row.doc_id], rel=1e-9)


def test_scoring_and_training_handle_empty_input(spark, model):
    assert model.score(made_up.empty_corpus(spark)).collect() == []
    empty_model = MaxEntModel.train(made_up.empty_corpus(spark))
    (row,) = empty_model.score(made_up.corpus(spark, {1: "a"}, [])).collect()
    assert row[:4] == (1, 2, 0, 0.0) and -math.inf < row.score < 0
