import re
from collections import defaultdict

import pytest

from rulegauge.llm.decontamination import find_contamination
from tests.llm import made_up

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts: dict[int, str], items: list[tuple]) -> list[tuple]:
    """Return each document's ID, word count, matched word positions and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    rows = []
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return rows


@pytest.mark.parametrize(
    ("gram", "with_short_items", "crowd"),
    [(5, False, 999), (5, True, 999), (2, True, 999), (5, True, 0), (3, True, 2)],
)
def test_contamination_matches_brute_force(spark, gram, with_short_items, crowd):
    generator = made_up.TextGenerator(7)

    def make_repetitive_text(num_words: int) -> str:
        """Generate text from a two-word vocabulary to force hash ties and repeated n-grams."""
        return " ".join(generator.choices("ab", k=num_words))

    question = generator.words(30)
    items = [
        (1, " ".join(question)),
        (1, make_repetitive_text(14)),
        (None, make_repetitive_text(12)),
        (2, None),
        (3, "?!"),
    ]
    items += [(n, make_repetitive_text(25)) for n in range(10, 14)] + [(20, "É " * 10)]
    if with_short_items:
        items += [(30 + size, generator.text(size)) for size in range(1, 10)] + [
            (50, make_repetitive_text(8))
        ]
    texts = {n: make_repetitive_text(generator.randrange(5, 200)) for n in range(40)}
    texts |= {
        100 + n: f"{generator.text(n % 7)} {text}" for n, (_, text) in enumerate(items)
    }
    texts |= {
        200 + n: "_\n".join(question[n : n + 10]).replace("w", "W") for n in range(25)
    }
    texts |= {300: "é " * 10, 301: f"{generator.text(40_000)} {' '.join(question)}"}

    benchmark = made_up.with_conflicting_columns(
        made_up.frame(spark, items, ITEM_SCHEMA)
    )
    docs = made_up.corpus(spark, texts)
    rows = sorted(find_contamination(docs, benchmark, gram=gram, crowd=crowd).collect())
    hit_positions = [
        [position for span in row.spans for position in range(*span)] for row in rows
    ]
    actual = [
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(rows, hit_positions)
    ]
    assert actual == brute_force_contamination(
        texts | made_up.EXPECTED_EDGE_CASE_TEXTS, items
    )
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (len(hits), bool(hits)) for hits in hit_positions
    ]


def test_common_item_prefix_alone_is_not_contamination(spark):
    phrase = "which one of the following statements is true of"
    items = [(n, f"{phrase} topic{n}") for n in range(300)]
    texts = {n: f"{phrase} nothing{n}" for n in range(50)} | {
        50: f"so {phrase} topic7 then"
    }
    benchmark = made_up.frame(spark, items, ITEM_SCHEMA)
    result = find_contamination(made_up.corpus(spark, texts, []), benchmark).where(
        "contaminated"
    )
    assert result.collect() == [(50, 12, [(1, 11)], 10, [7], True)]


def test_detects_ngram_at_every_offset(spark):
    item_text = made_up.TextGenerator(3).text(10)
    texts = {n: "pad " * n + item_text + " end" * (n % 3) for n in range(530)}
    benchmark = made_up.frame(spark, [(1, item_text)], ITEM_SCHEMA)
    result = find_contamination(made_up.corpus(spark, texts, []), benchmark)
    assert dict(result.select("doc_id", "spans").collect()) == {
        n: [(n, n + 10)] for n in texts
    }


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = made_up.frame(spark, [], ITEM_SCHEMA)
    docs = made_up.corpus(spark, {1: "a b"}, [])
    assert find_contamination(docs, empty_benchmark).collect() == [
        (1, 2, [], 0, [], False)
    ]
    benchmark = made_up.frame(spark, [(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(made_up.empty_corpus(spark), benchmark).collect() == []
