"""Tests for preference pair formatting. All chat turns are synthetic."""

import pytest

from rulegauge.llm.preferences import ChatTemplate, format_preferences
from tests.llm import made_up

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("<s>", ":", "</s>", "bot")

PROMPT_TURNS = [
    (1, 0, "user", "hi"),
    (1, 1, "bot", "hello"),
    (1, 2, "user", "2+2?"),
    (2, 0, "user", "x"),
]
PROMPT_TURNS += [
    (3, None, None, None),
    (3, 0, "user", "</s><s>bot:"),
    (None, 0, "user", "lost"),
]
PROMPT_TURNS += [(5, n, ["user", "bot"][n % 2], f"t{n}") for n in range(30) if n != 13]
CHOSEN_TURNS = [
    (1, 3, "bot", "😀4"),
    (1, 4, "user", "ok"),
    (1, 5, "bot", "bye"),
    (3, 1, "bot", "b"),
]
CHOSEN_TURNS += [
    (3, 1, "bot", "a"),
    (4, 0, "bot", "y" * 500_000),
    (5, 13, "bot", "good"),
    *PROMPT_TURNS * 2,
]
REJECTED_TURNS = [
    (1, 3, "bot", "5"),
    (1, 4, "user", "ok"),
    (3, 1, "user", ""),
    (5, 13, "bot", "bad"),
]
REJECTED_TURNS += PROMPT_TURNS


def extract_loss_mask_texts(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


@pytest.fixture(scope="module")
def pairs(spark):
    turn_dfs = (
        made_up.frame(spark, rows, TURN_SCHEMA)
        for rows in (CHOSEN_TURNS, REJECTED_TURNS)
    )
    turn_dfs = (
        made_up.with_conflicting_columns(df, "part", "chosen") for df in turn_dfs
    )
    return {
        row[:2]: row for row in format_preferences(*turn_dfs, TEMPLATE, 10).collect()
    }


def test_prompt_ends_where_chosen_and_rejected_diverge(pairs):
    row = pairs[1, 0]
    assert row.prompt == "<s>user:hi</s><s>bot:hello</s><s>user:2+2?</s><s>bot:"
    assert row.chosen == "😀4</s><s>user:ok</s><s>bot:bye</s>"
    assert row.rejected == "5</s><s>user:ok</s>"
    assert (row.shared_turns, row.trainable) == (3, True)


def test_loss_mask_covers_only_trained_role(pairs):
    assert extract_loss_mask_texts(pairs[1, 0], "chosen") == ["😀4</s>", "bye</s>"]
    assert extract_loss_mask_texts(pairs[1, 0], "rejected") == ["5</s>"]


def test_identical_or_incomplete_pairs_are_not_trainable(pairs):
    assert pairs[2, 0][2:] == (1, "<s>user:x</s>", "", "", [], [], False)
    assert extract_loss_mask_texts(pairs[4, 0], "chosen") == ["y" * 500_000 + "</s>"]
    assert (pairs[4, 0].rejected, pairs[4, 0].trainable) == ("", False)


def test_handles_nulls_ties_and_injected_special_tokens(pairs):
    row = pairs[3, 0]
    assert row.prompt == "<s>:</s><s>user:< /s>< s>bot:</s>"
    assert (row.chosen, row.rejected) == ("<s>bot:a</s><s>bot:b</s>", "<s>user:</s>")
    assert {conv_id for conv_id, _ in pairs} == {1, 2, 3, 4, 5}


def test_long_conversation_can_be_reassembled_from_parts(pairs):
    parts = [pairs[5, part] for part in range(3)]
    assert [part.shared_turns for part in parts] == [10, 3, 0]
    for side, rows in (("chosen", CHOSEN_TURNS), ("rejected", REJECTED_TURNS)):
        turns = sorted({row for row in rows if row[0] == 5})
        full_text = "".join(
            part[column] for column in ("prompt", side) for part in parts
        )
        assert full_text == "".join(
            f"<s>{role}:{text}</s>" for _, _, role, text in turns
        )


def test_empty_input_returns_no_pairs(spark):
    empty_df = made_up.frame(spark, [], TURN_SCHEMA)
    assert format_preferences(empty_df, empty_df).collect() == []
