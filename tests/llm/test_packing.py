import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulegauge.llm.cutting_stock import plan_bins, price_patterns
from rulegauge.llm.packing import build_sequences, pack_pieces
from rulegauge.llm.tokenizing import _Encoder, tokenize_into_pieces
from tests.llm import made_up

CAPACITY, END, PAD = 256, 2, 7


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11), max_size=40
    )
)
def test_bin_plan_has_exactly_one_slot_per_item(histogram):
    slot_counts = Counter()
    for pattern, bin_count in plan_bins(histogram, 40).items():
        assert sum(pattern) <= 40 and bin_count > 0
        for size in pattern:
            slot_counts[size] += bin_count
    assert slot_counts == histogram


def test_column_generation_beats_first_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(plan_bins(histogram, 100, max_passes=0).values()) == 11_000
    assert sum(plan_bins(histogram, 100).values()) == 9000


def test_knapsack_finds_optimal_patterns():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.13, -0.1, 0.35, 0.44])
    feasible_patterns = [
        counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23
    ]
    expected = [
        max(prices @ counts for counts in feasible_patterns if counts[item])
        for item in range(4)
    ]
    assert price_patterns(sizes, prices, 23) @ prices == pytest.approx(expected)


@pytest.mark.parametrize(
    ("name", "id_bytes", "by_word"),
    [("word_bpe_49k", 2, True), ("byte_bpe_50k", 4, False)],
)
def test_packed_sequences_round_trip_every_document(
    spark, tokenizer_folder, name, id_bytes, by_word
):
    def unpack_ids(ids: bytes) -> list[int]:
        return np.frombuffer(ids, f"<u{id_bytes}").tolist()

    generator = made_up.TextGenerator(2)
    tokenizer_path = f"{tokenizer_folder}/{name}.json"
    texts = {n: generator.text(generator.randrange(1, 60)) for n in range(300)}
    texts[300] = generator.text(20_000)
    texts[301] = "It's ΟΔΟΣ é ́x\xa0y  \x85 \x1c 😀<|endoftext|>z İ 's\0"
    texts[302] = texts[301].upper() + " a'LL'd…. b=\u0338 É!? x_.y"
    pieces = tokenize_into_pieces(
        made_up.corpus(spark, texts), tokenizer_path, END, CAPACITY, id_bytes, by_word
    )
    conflicting_columns = dict.fromkeys(
        ["offset", "piece", "rank", "size", "lane", "count"], F.lit("mine")
    )
    packed = pack_pieces(pieces.withColumns(conflicting_columns), CAPACITY, grain=2)
    sequences = {
        row[0]: row
        for row in build_sequences(packed, CAPACITY, PAD, id_bytes).collect()
    }

    actual, placements = Counter(), defaultdict(list)
    for piece in packed.collect():
        ids = unpack_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids), piece.rank] += 1
        placements[piece.sequence_id].append((piece.offset, piece.length))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in [*texts.items(), *made_up.EDGE_CASE_ROWS]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for start in range(0, len(ids), CAPACITY):
            expected[
                doc_id, start, len(ids), tuple(ids[start : start + CAPACITY]), "mine"
            ] += 1
    assert actual == expected

    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence in sequences.items():
        offsets, lengths = zip(*sorted(placements[sequence_id]))
        token_count = sum(lengths)
        assert [*offsets, token_count] == [
            0,
            *accumulate(sequence.lengths),
        ] and token_count <= CAPACITY
        padding = 0 if token_count.bit_count() == 1 else CAPACITY - token_count
        assert unpack_ids(sequence.ids)[token_count:] == [PAD] * padding
    assert sum(sum(row.lengths) for row in sequences.values()) > 0.97 * CAPACITY * len(
        sequences
    )


def test_by_word_rejects_case_or_whitespace_sensitive_tokenizer(
    spark, tokenizer_folder
):
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            made_up.empty_corpus(spark), tokenizer_path, END, CAPACITY, by_word=True
        )


def test_word_cache_has_small_memory_footprint(tokenizer_folder):
    encoder = _Encoder(
        Tokenizer.from_file(f"{tokenizer_folder}/word_bpe_49k.json").to_str(), 2
    )
    texts = pa.array([" ".join(f"w{n}" for n in range(20_000))])
    encoder.by_word(pa.array(["w7 w3"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.by_word(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 40 * 20_000
    assert encoder.by_word(texts) == encoder.by_text(texts)


def test_equal_length_pieces_fill_sequences(spark):
    packed = pack_pieces(spark.range(4000).withColumn("length", F.lit(64)), CAPACITY)
    placements = sorted(packed.select("sequence_id", "offset").collect())
    assert placements == list(product(range(1000), range(0, CAPACITY, 64)))


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(made_up.frame(spark, [(length,)], "length long"), CAPACITY)


def test_empty_input_returns_no_sequences(spark, tokenizer_folder):
    tokenizer_path = f"{tokenizer_folder}/word_bpe_49k.json"
    pieces = tokenize_into_pieces(
        made_up.empty_corpus(spark), tokenizer_path, END, CAPACITY
    )
    assert pack_pieces(pieces, CAPACITY).collect() == []
