"""Builders for small test corpora. All text, including the garbled samples, is synthetic."""

import random
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "key",
    "start",
    "end",
    "spans",
    "row",
    "size",
    "count",
    "words",
    "winner",
    "rank",
]

# Rows with a null ID, null or blank text, and duplicate IDs with identical or differing text.
EDGE_CASE_ROWS = [
    (None, "no id"),
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "twice"),
    (903, "twice"),
]
EDGE_CASE_ROWS += [(904, "first"), (904, "second"), (904, None)]
EXPECTED_EDGE_CASE_TEXTS = {
    900: None,
    901: "",
    902: " \n\t",
    903: "twice",
    904: "second",
}


class TextGenerator(random.Random):
    """Generates random text from a vocabulary large enough to avoid accidental duplicate passages."""

    def words(self, count: int) -> list[str]:
        stems = self.choices(["w", "é", "longword"], k=count)
        return [f"{stem}{self.randrange(9999)}" for stem in stems]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def altered(self, text: str, num_changes: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_changes):
            words[index] = self.text(1)
        return " ".join(words)

    def prose(self, num_sentences: int) -> str:
        """Generate sentences from a grammar simple enough for a small model to learn."""
        parts = (
            ["the cat", "a dog", "one bird"],
            ["sat on", "ran to"],
            ["my mat", "her hill"],
        )
        return " ".join(
            " ".join([*map(self.choice, parts), "."]) for _ in range(num_sentences)
        )


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def corpus(
    spark: SparkSession,
    texts: dict[int, str],
    edge_case_rows: Iterable = EDGE_CASE_ROWS,
) -> DataFrame:
    """Build a corpus from `texts`, adding edge-case rows and columns with conflicting names."""
    df = frame(spark, [*texts.items(), *edge_case_rows], "doc_id long, text string")
    return with_conflicting_columns(df)


def empty_corpus(spark: SparkSession) -> DataFrame:
    return frame(spark, [], "doc_id long, text string, lang string")


def find_similar_pairs(
    texts: dict, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    """Find by brute force all key pairs whose shingle sets have Jaccard similarity >= `threshold`."""
    words_by_key = {
        key: text.lower().split()
        for key, text in texts.items()
        if text and text.split()
    }
    shingles = {
        key: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        for key, words in words_by_key.items()
    }
    return [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]


def find_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
