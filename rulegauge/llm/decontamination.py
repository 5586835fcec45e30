"""Finding benchmark text in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of `gram` words is hashed, and of each `window - gram + 1` consecutive hashes only the
least is kept. Two texts that share `window` words keep the same fingerprint at the same place in
them, so joining fingerprints misses no such span. Each hit is then extended word by word in both
directions, which also weeds out hash collisions. Only built-in functions are used.

A stock phrase such as "which of the following is" can be in thousands of items and in a large share
of the corpus. Its fingerprint is *crowded*: a hit on it is not compared with each of those items,
but extended to the few windows around it, which are then looked up.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small
from rulegauge.llm.spans import SPANS, merge_spans, collect_span_lists, words_covered
from rulegauge.llm.tables import (
    skew_safe_join,
    common_prefix_length,
    deduplicate_by_key,
)
from rulegauge.session import materialize

# Digits, lower-case ASCII letters, and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lowered = F.translate(
        F.ifnull(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _map_sliding_windows(values: Column, width: Column, convert) -> Column:
    """Apply `convert(run, position)` to every `width` consecutive elements of an array column."""
    last = F.size(values) - width
    positions = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array())
    return F.transform(
        positions, lambda at: convert(F.slice(values, at + 1, width), at)
    )


def _positional_hashes(words: Column, gram: Column) -> Column:
    """A number for each run of `gram` words: its hash in the high half, its position in the low."""
    return _map_sliding_windows(
        words, gram, lambda run, at: F.shiftleft(F.xxhash64(run), 32) + at
    )


def _winnow(marks: Column, width: Column) -> Column:
    return F.array_distinct(
        _map_sliding_windows(marks, width, lambda run, _: F.array_min(run))
    )


def _fingerprint(mark: Column) -> Column:
    return F.shiftright(mark, 32).alias("fingerprint")


def _explode_with_context(
    marks: Column, words: Column, window: int, gram: int
) -> Column:
    """A row per mark, with the words before it (nearest first) and from it on that a window has."""

    def describe(mark: Column) -> Column:
        at = mark.bitwiseAND(0xFFFFFFFF).cast("int")
        reach = F.least(at, F.lit(window - gram))
        return F.struct(
            _fingerprint(mark),
            at.alias("at"),
            F.reverse(F.slice(words, at - reach + 1, reach)).alias("before"),
            F.slice(words, at + 1, window).alias("after"),
        )

    return F.inline(F.transform(marks, describe))


def _build_benchmark_index(
    benchmark: DataFrame, window: int, gram: int, crowd: int
) -> DataFrame:
    """The fingerprints of all items. `span` is the number of words that a hit must reach."""
    words = F.col("words")
    span = F.col("span")
    own_gram = F.least("span", F.lit(gram))
    items = (
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("span", F.greatest(F.least(F.size(words), F.lit(window)), F.lit(1)))
        .withColumn("marks", _positional_hashes(words, own_gram))
    )
    kept = _winnow(F.col("marks"), span - own_gram + 1)
    entries = (
        items.select(
            "item_id", "span", _explode_with_context(kept, words, window, gram)
        )
        .drop("at")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )
    crowds = entries.groupBy("fingerprint").agg((F.count("*") > crowd).alias("crowded"))
    return skew_safe_join(entries, crowds, "fingerprint")


def _find_seeds(
    docs: DataFrame, known: DataFrame, spans: list[int], gram: int
) -> DataFrame:
    """A row per document: `n_words`, and its `marks` and `crowded_marks` that are `known`.

    Items shorter than a window need shorter grams or denser fingerprints. For each length of gram,
    the density that the shortest such item needs serves the longer ones too.
    """
    widths = {
        min(span, gram): max(span - gram, 0) + 1 for span in sorted(spans, reverse=True)
    }
    hashed = docs.select("doc_id", _words("text").alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *(
            _positional_hashes(F.col("words"), F.lit(size)).alias(f"grams_{size}")
            for size in widths
        ),
    )
    kept = [
        (
            F.col(f"grams_{size}")
            if width == 1
            else _winnow(F.col(f"grams_{size}"), F.lit(width))
        )
        for size, width in widths.items()
    ]
    marks = F.concat(F.array().cast("array<long>"), *kept)
    crowded, mark = F.col("crowded"), F.col("mark")
    return (
        hashed.select(
            "doc_id", "n_words", F.posexplode_outer(marks).alias("nth", "mark")
        )
        .join(known, F.shiftright("mark", 32) == F.col("fingerprint"), "left")
        .where(crowded.isNotNull() | (F.ifnull("nth", F.lit(0)) == 0))
        .groupBy("doc_id", "n_words")
        .agg(
            F.collect_list(F.when(~crowded, mark)).alias("marks"),
            F.collect_list(F.when(crowded, mark)).alias("crowded_marks"),
        )
    )


def _read_hit_contexts(
    docs: DataFrame, seeds: DataFrame, marks: str, window: int, gram: int
) -> DataFrame:
    """Read the documents that have `marks` again, for the words around each of them."""
    suspects = seeds.select("doc_id", marks).where(F.size(marks) > 0)
    (mark_count,) = suspects.agg(F.sum(F.size(marks))).first()
    return (
        docs.join(broadcast_if_small(suspects, mark_count or 0), "doc_id")
        .withColumn("words", _words("text"))
        .select(
            "doc_id", _explode_with_context(F.col(marks), F.col("words"), window, gram)
        )
    )


def _extend_hits(
    hits: DataFrame, index: DataFrame, entries: int, window: int
) -> DataFrame:
    """Grow each hit while the words agree, and keep the spans that reach their item's `span`."""
    return (
        hits.join(broadcast_if_small(index, entries * window), "fingerprint")
        .withColumn(
            "start", F.col("at") - common_prefix_length("before", "item_before")
        )
        .withColumn("end", F.col("at") + common_prefix_length("after", "item_after"))
        .where(F.col("end") - F.col("start") >= F.col("span"))
        .select("doc_id", "item_id", "start", "end")
    )


def _windows_around(before: str, after: str) -> Column:
    """A row per run of `span` words at a mark: its `words`, and how many `lead` up to the mark."""
    span = F.col("span")

    def cut(lead: Column) -> Column:
        words = F.concat(F.slice(before, 1, lead), F.slice(after, 1, span - lead))
        return F.struct(lead.alias("lead"), words.alias("words"))

    leads = F.sequence(F.lit(0), F.least(F.size(before), span - 1))
    return F.inline(
        F.filter(F.transform(leads, cut), lambda run: F.size(run.words) == span)
    )


def _extend_hot_hits(
    hits: DataFrame, index: DataFrame, entries: int, window: int
) -> DataFrame:
    """Cover the same words as `_extend`, but let a hit meet only the items that it matches."""
    spans = index.select("fingerprint", "span").distinct()
    windows = index.select(
        "item_id", _windows_around("item_before", "item_after")
    ).distinct()
    start = F.col("at") - F.col("lead")
    return (
        hits.join(broadcast_if_small(spans, entries), "fingerprint")
        .select("doc_id", "at", "span", _windows_around("before", "after"))
        .join(broadcast_if_small(windows, entries * window * window), ["lead", "words"])
        .select(
            "doc_id",
            "item_id",
            start.alias("start"),
            (start + F.col("span")).alias("end"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    crowd: int = 32,
) -> DataFrame:
    """Find every place where a document has `window` consecutive words of a benchmark item.

    An item of fewer words must occur whole. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lower-cased. `gram` trades the number of fingerprints against the number
    of chance hits, and a fingerprint with over `crowd` places in the benchmark is crowded. Neither
    affects the result. `benchmark` has `item_id` and `text`.

    Returns a row per document: `doc_id`, `n_words`, the merged word `spans` that are hit, `n_hit`
    words in them, the sorted `item_ids` that occur, and whether it is `contaminated`.

    Null and empty texts have no words, on either side. Texts of any length are searched whole. A
    repeated item id is listed once; an item without an id hits words but is not listed. Null and
    repeated document ids are settled by `identified`, and other columns are ignored. An empty
    benchmark contaminates nothing, and an empty corpus gives an empty result.
    """
    if not 1 <= gram <= window:
        raise ValueError("A gram must have at least one word and at most a window's.")
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    index = materialize(_build_benchmark_index(benchmark, window, gram, crowd))
    tally = index.groupBy("span").agg(F.count("*"), F.count_if("crowded")).collect()
    entries, crowded_entries = (sum(row[at] for row in tally) for at in (1, 2))

    known = broadcast_if_small(
        index.select("fingerprint", "crowded").distinct(), entries
    )
    seeds = materialize(_find_seeds(docs, known, [row.span for row in tally], gram))
    hits = _read_hit_contexts(docs, seeds, "marks", window, gram)
    matches = _extend_hits(
        hits, index.where(~F.col("crowded")), entries - crowded_entries, window
    )
    if crowded_entries:
        hits = _read_hit_contexts(docs, seeds, "crowded_marks", window, gram)
        more = _extend_hot_hits(hits, index.where("crowded"), crowded_entries, window)
        matches = matches.union(more)
    matches = materialize(matches)

    items = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    found = collect_span_lists(merge_spans(matches)).join(items, "doc_id")
    spans = F.ifnull("spans", F.array().cast(SPANS))
    return seeds.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        words_covered(spans).alias("n_hit"),
        F.ifnull("item_ids", F.array()).alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )
