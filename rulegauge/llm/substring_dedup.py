"""Remove duplicate paragraphs and passages from documents, keeping the first occurrence."""

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.minhash import Banding
from rulegauge.llm.paragraphs import find_duplicate_paragraphs
from rulegauge.llm.passages import find_duplicate_passages
from rulegauge.llm.spans import (
    SPANS,
    merge_spans,
    pack_spans,
    with_spans,
    words_covered,
)
from rulegauge.llm.tables import deduplicate_by_key

_WHITESPACE = " \t\n\v\f\r"
_WHITESPACE_PATTERN = re.compile(f"([{_WHITESPACE}]+)")


def _remove_spans(text: str, spans: list[dict]) -> str:
    """Remove disjoint word spans, keeping whichever adjacent separator has more line breaks."""
    parts = _WHITESPACE_PATTERN.split(text.strip(_WHITESPACE))
    for span in spans:
        before = 2 * span["start"] - 1
        after = 2 * span["end"] - 1
        separator = ""
        if before >= 0 and after < len(parts):
            separator = max(
                parts[before], parts[after], key=lambda sep: sep.count("\n")
            )
        for i in range(max(before, 0), min(after + 1, len(parts))):
            parts[i] = separator if i == before else ""
    return "".join(parts)


def _remove_spans_batch(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series(map(_remove_spans, texts, spans), dtype=object)


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_hashes: int = 48,
    recall: float = 0.998,
) -> DataFrame:
    """Remove duplicate text of at least `min_words` words, keeping the first occurrence.

    Paragraphs whose shingle sets have a Jaccard similarity of at least `threshold` are clustered,
    and each cluster keeps its first paragraph, ordered by `doc_id` and then position. The bands
    are tuned so that a pair exactly at the threshold collides with probability `recall`. Runs of
    shorter lines totalling at least `min_words` words are removed if they match an earlier run or
    paragraph at the same threshold.

    An exact duplicate passage is removed even if it starts or ends mid-paragraph, provided it
    occurs in a document with a lower id, or earlier in the same document without overlap.

    Returns every document with its input columns, the deduplicated `text`, `removed_spans` (word
    ranges in the original text) and `removed_words`. Input columns named `removed_spans` or
    `removed_words` are replaced.

    Text without duplicates is returned unchanged, including null and empty text; fully duplicated
    text becomes empty. Text is searched in full regardless of length. Null and duplicate ids are
    handled by `deduplicate_by_key`, and empty input produces an empty result.
    """
    docs = deduplicate_by_key(docs.drop("removed_spans", "removed_words"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    banding = Banding.tuned(threshold, recall, n_hashes)
    paragraph_spans = find_duplicate_paragraphs(
        texts, min_words, threshold, shingle_words, banding
    )
    duplicate_spans = pack_spans(
        merge_spans(
            paragraph_spans.unionByName(find_duplicate_passages(texts, min_words))
        )
    )

    doc_structs = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = (
        with_spans(doc_structs, duplicate_spans)
        .select("row.*", F.col("spans").alias("removed_spans"))
        .withColumn(
            "text", F.pandas_udf(_remove_spans_batch, "string")("text", "removed_spans")
        )
    )
    unchanged = doc_structs.join(duplicate_spans, "doc_id", "anti").select(
        "row.*", F.array().cast(SPANS).alias("removed_spans")
    )
    return unchanged.union(deduplicated).withColumn(
        "removed_words", words_covered("removed_spans")
    )
