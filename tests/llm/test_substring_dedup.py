import pytest

from rulegauge.llm.minhash import Banding
from rulegauge.llm.paragraphs import find_duplicate_paragraphs
from rulegauge.llm.substring_dedup import deduplicate_substrings
from tests.llm import made_up

TEXT_GENERATOR = made_up.TextGenerator(5)
PARAGRAPH, PASSAGE, SHORT, LEAD = map(TEXT_GENERATOR.text, (140, 50, 49, 30))
LINES = "\n".join(TEXT_GENERATOR.text(20) for _ in range(3))


def perturb_paragraph(positions: list[int]) -> str:
    """Return PARAGRAPH with the words at `positions` replaced to break every exact 50-word match."""
    return " ".join(
        f"new{n}" if n in positions else w for n, w in enumerate(PARAGRAPH.split())
    )


def make_overlapping_text() -> str:
    """Concatenate random slices of a fixed source, so generated texts overlap in varied ways."""
    source = made_up.TextGenerator(6).words(600)
    starts = TEXT_GENERATOR.sample(range(560), 3)
    segments = [
        " ".join(source[start : start + TEXT_GENERATOR.randrange(30, 110)])
        for start in starts
    ]
    return "".join(
        segment + TEXT_GENERATOR.choice([" ", "\n", f" {TEXT_GENERATOR.text(3)} "])
        for segment in segments
    )


def wrapped(
    words: list[str], words_per_line: int, edit_positions: range = range(0)
) -> str:
    words = [f"new{n}" if n in edit_positions else word for n, word in enumerate(words)]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


REPEATED_WORDS = made_up.TextGenerator(7).words(120)
REPEATED_PASSAGE = made_up.TextGenerator(9).text(50)

TEXTS = {
    0: f"{PASSAGE.rpartition(' ')[0]} but another end",
    1: f"title\n{PARAGRAPH}\n{SHORT}\nstart {PASSAGE} middle {LINES} stop",
    2: f"before\n{perturb_paragraph([45, 92])}\n\nafter",
    3: f"{LEAD} Żółw said {PASSAGE.upper()} and left",
    4: f"  {SHORT}\n",
    5: PARAGRAPH,
    6: f"one {LINES}\ntwo",
    7: f"{TEXT_GENERATOR.text(80_000)} {PASSAGE}",
    8: "la " * 70,
    9: "la " * 200 + "fin",
    10: wrapped(REPEATED_WORDS, 20),
    11: wrapped(REPEATED_WORDS, 20, range(40, 120, 45)),
    12: wrapped(made_up.TextGenerator(8).words(200), 1),
    13: wrapped(PARAGRAPH.split(), 14, range(48, 100, 48)),
    14: f"first {REPEATED_PASSAGE} second {REPEATED_PASSAGE} third {REPEATED_PASSAGE}",
    15: "ha " * 99,
    16: "ho " * 100,
    **{n: make_overlapping_text() for n in range(20, 45)},
}


def find_runs(text: str) -> set[tuple[int, int]]:
    runs, bounds, offset = set(), [0], 0
    for word_count in [*(len(line.split()) for line in text.split("\n")), 50]:
        offset += word_count
        if word_count >= 50:
            for start in (start for start in bounds if start + 50 <= bounds[-1]):
                runs.add((start, min(end for end in bounds if end >= start + 50)))
                runs.add((bounds[0], bounds[-1]))
            bounds = []
        bounds.append(offset)
    return runs


def words_to_remove(texts: dict[int, str]) -> dict[int, set[int]]:
    removed = {doc_id: set() for doc_id in texts}
    paragraphs = {}
    first_occurrence = {}
    for doc_id, text in sorted(texts.items()):
        words, offset = (text or "").lower().split(), 0
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            if first_occurrence.setdefault(window, (doc_id, start + 50)) <= (
                doc_id,
                start,
            ):
                removed[doc_id].update(range(start, start + 50))
        for line in (text or "").split("\n"):
            start, offset = offset, offset + len(line.split())
            if offset - start >= 50:
                paragraphs[doc_id, start, offset] = line
    roots = made_up.find_connected_components(
        paragraphs, made_up.find_similar_pairs(paragraphs)
    )
    for doc_id, start, end in (span for span in paragraphs if roots[span] != span):
        removed[doc_id].update(range(start, end))
    spans = paragraphs | {
        (doc_id, start, end): " ".join(text.split()[start:end])
        for doc_id, text in texts.items()
        for start, end in find_runs(text or "")
    }
    for earlier_span, (doc_id, start, end) in map(
        sorted, made_up.find_similar_pairs(spans)
    ):
        if earlier_span[::2] <= (doc_id, start):
            removed[doc_id].update(range(start, end))
    return removed


@pytest.fixture(scope="module")
def cleaned(spark):
    docs_df = made_up.with_conflicting_columns(
        made_up.corpus(spark, TEXTS), "removed_words"
    )
    rows = deduplicate_substrings(docs_df).collect()
    assert len(rows) == len(TEXTS) + len(made_up.EXPECTED_EDGE_CASE_TEXTS)
    return {row.doc_id: row for row in rows}


def test_removed_words_match_brute_force(cleaned):
    texts = TEXTS | made_up.EXPECTED_EDGE_CASE_TEXTS
    for doc_id, expected in words_to_remove(texts).items():
        row = cleaned[doc_id]
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            expected
        )
        assert row.removed_words == len(expected)
        remaining_words = [
            word
            for i, word in enumerate((texts[doc_id] or "").split())
            if i not in expected
        ]
        assert (row.text or "").split() == remaining_words


def test_removes_near_duplicate_paragraph(cleaned):
    assert cleaned[2].text == "before\n\nafter"


def test_removes_near_duplicate_passage_spanning_short_lines(cleaned):
    assert [cleaned[doc_id].text for doc_id in (10, 11, 13)] == [TEXTS[10], "", ""]


def test_overlapping_runs_are_not_treated_as_duplicates(cleaned):
    assert cleaned[12].text == TEXTS[12]


def test_keeps_only_first_run_in_near_duplicate_cluster(spark):
    texts = {n: wrapped([*REPEATED_WORDS[:59], f"end{n}"], 20) for n in range(12)}
    docs_df = made_up.corpus(spark, texts, []).select("doc_id", "text")
    duplicates_df = find_duplicate_paragraphs(
        docs_df, 50, 0.8, 5, Banding.tuned(0.8, 0.998, 48), 5000
    )
    assert set(duplicates_df.collect()) == {(n, 0, 60) for n in range(1, 12)}


def test_removes_duplicate_passages_within_and_across_paragraphs(cleaned):
    assert cleaned[3].text == f"{LEAD} Żółw said and left"
    assert cleaned[6].text == "one\ntwo"
    assert cleaned[7].removed_spans == [(80_000, 80_050)]
    assert cleaned[5].text == ""


def test_removes_duplicate_passages_within_a_document(cleaned):
    assert cleaned[14].text == f"first {REPEATED_PASSAGE} second third"
    assert cleaned[15].text == TEXTS[15]
    assert cleaned[16].removed_spans == [(50, 100)]


def test_preserves_first_occurrences_short_duplicates_and_edge_case_rows(cleaned):
    for doc_id, text in (
        {n: TEXTS[n] for n in (0, 1, 4, 8)} | made_up.EXPECTED_EDGE_CASE_TEXTS
    ).items():
        assert cleaned[doc_id].text == text


def test_other_columns_pass_through(cleaned):
    assert {
        row[name]
        for row in cleaned.values()
        for name in made_up.CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(made_up.empty_corpus(spark)).collect() == []
