"""Rendering chosen and rejected conversations as a prompt and two masked completions.

Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.llm.tables import common_prefix_length


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, its role, `after_role`, its text and `closing`. These are ChatML's."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._defused(role), F.lit(self.after_role)
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda t: F.concat(self.header(t.role), self.body(t.text))
        )
        return F.array_join(rendered, "")

    def _defused(self, content: Column) -> Column:
        """Put a space into the template's markers, so that content cannot pose as another turn."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            )
        return content


def _mask(turns: Column, skipped: Column, template: ChatTemplate) -> Column:
    """Where the trained role's bodies lie in the rendered turns, less `skipped` characters."""

    def add_turn(state: Column, turn: Column) -> Column:
        start = state.at + F.length(template.header(turn.role))
        end = start + F.length(template.body(turn.text))
        more = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, more).otherwise(state.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct((-skipped).alias("at"), no_spans.alias("spans"))
    return F.aggregate(turns, initial, add_turn, lambda state: state.spans)


def _pair_conversation_parts(
    chosen: DataFrame, rejected: DataFrame, turns_per_part: int
) -> DataFrame:
    """A row per conversation and part, with each side's turns in order."""
    turn = F.col("turn").cast("long")
    said = F.struct(
        turn, *(F.ifnull(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    part = F.floor(F.greatest(turn, F.lit(0)) / turns_per_part)

    def tagged(turns: DataFrame, side: str) -> DataFrame:
        columns = part.alias("part"), F.lit(side).alias("side"), said.alias("said")
        return turns.where(F.col("conv_id").isNotNull()).select("conv_id", *columns)

    def in_order(side: str) -> Column:
        turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("said")))
        )
        return F.transform(turns, lambda said: said.dropFields("turn")).alias(side)

    both = tagged(chosen, "chosen").union(tagged(rejected, "rejected"))
    return both.groupBy("conv_id", "part").agg(in_order("chosen"), in_order("rejected"))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (`conv_id`, `turn`, `role`, `text`) for preference training.

    Returns `conv_id`, `part`, the number of `shared_turns` with which both sides begin, and those
    rendered once as the `prompt`. `chosen` and `rejected` are each side's rest, so that the prompt
    and a completion give the whole conversation. If both go on with the trained role, its header
    ends the prompt. `chosen_mask` and `rejected_mask` list the character ranges `[start, end)` of
    a completion that carry loss: what the trained role says, with the closing marker. A row is
    `trainable` if neither mask is empty.

    A conversation is a single row, part 0, unless its turn numbers reach `turns_per_part`. It then
    goes on in further rows whose texts add up to the whole, so no task gathers an endless one.

    A null role or text counts as empty, and texts of any length are rendered whole. Turns go by
    number, null first, and then by role and text; repeated rows count once. Rows without `conv_id`
    are left out. Equal sides give empty completions, and a missing side has no turns. Other columns
    are ignored, and empty tables give an empty result.
    """
    parts = _pair_conversation_parts(chosen, rejected, turns_per_part)
    differing = parts.where(F.col("chosen") != F.col("rejected"))
    forks = differing.groupBy("conv_id").agg(F.min("part").alias("fork"))
    part = F.col("part")
    fork = F.col("fork")
    shared = F.col("shared_turns")
    common = F.when(part > fork, 0).otherwise(
        common_prefix_length("chosen", "rejected")
    )

    sides = ("chosen", "rejected")
    rests = {side: F.slice(side, shared + 1, F.size(side)) for side in sides}
    answers = [F.get(side, shared).role == template.trained_role for side in sides]
    header = template.header(F.lit(template.trained_role))
    cue = F.when((part == fork) & answers[0] & answers[1], header).otherwise("")
    skipped = F.length("cue")
    return (
        skew_safe_lookup(parts, forks, ["conv_id"])
        .withColumn("shared_turns", common)
        .withColumn("cue", cue)
        .select(
            "conv_id",
            "part",
            "shared_turns",
            F.concat(template.render(F.slice("chosen", 1, shared)), "cue").alias(
                "prompt"
            ),
            *(
                F.substr(template.render(rests[side]), skipped + 1).alias(side)
                for side in sides
            ),
            *(
                _mask(rests[side], skipped, template).alias(f"{side}_mask")
                for side in sides
            ),
        )
        .withColumn(
            "trainable", F.least(F.size("chosen_mask"), F.size("rejected_mask")) > 0
        )
    )
