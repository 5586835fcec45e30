import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulegauge.llm.arrays import CHUNK_BYTES, iter_text_chunks
from rulegauge.llm.minhash import Banding, ShingleSets
from rulegauge.llm.tables import deduplicate_by_key
from rulegauge.llm.words import RunHasher, split_words
from tests.llm.made_up import EXPECTED_EDGE_CASE_TEXTS, TextGenerator, corpus

TEXTS = st.lists(
    st.none() | st.text("aab\0é😀\xa0 \t\n\v\f\r", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += ["abcdefgh12345678 12345678abcdefgh abcdefgh1234567 abcdefgh"]
    expected = [(text or "").encode().split() for text in texts]
    words = split_words(pa.array(["cut off", *texts], pa.string()).slice(1))
    assert words.sizes.tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_run_hash_is_independent_of_position():
    hashes = RunHasher(split_words(pa.array(["a b c a b a c b a"])).hashes).every(2)
    assert hashes[0] == hashes[3] and hashes[4] == hashes[7]
    assert len(set(hashes)) == 6


def test_chunking_never_splits_a_text():
    texts = ["x" * (CHUNK_BYTES // 3)] * 7 + [None, "y" * 2 * CHUNK_BYTES, ""]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_lsh_collision_rate_matches_theoretical_probability():
    generator = TextGenerator(1)
    banding = Banding(bands=3, rows=4)
    word_lists = [generator.words(104) for _ in range(1500)]
    words = split_words(
        pa.array(
            [
                " ".join(doc_words[:size])
                for doc_words in word_lists
                for size in (104, 84)
            ]
        )
    )
    signatures = ShingleSets.of(
        words, words.bounds[:-1], words.bounds[1:], 5
    ).signatures(12)
    keys = np.array(banding.keys(signatures).to_pylist())
    collision_rate = (keys[::2] == keys[1::2]).any(axis=1).mean()
    assert collision_rate == pytest.approx(banding.collision_chance(0.8), abs=0.035)


def test_tuning_maximizes_rows_per_band_for_target_recall():
    banding = Banding.tuned(0.8, 0.998, 48)
    assert banding.collision_chance(0.8) >= 0.998
    assert (
        Banding(48 // (banding.rows + 1), banding.rows + 1).collision_chance(0.8)
        < 0.998
    )
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)


def test_deduplicate_by_key_handles_null_and_duplicate_ids(spark):
    docs_df = corpus(spark, {})
    deduplicated_df = deduplicate_by_key(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == list(
        EXPECTED_EDGE_CASE_TEXTS.items()
    )
