"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the folder containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns, regardless of their
names. They drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the row whose text
sorts last. Every stage accepts an empty table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegauge.llm.decontamination import find_contamination
from rulegauge.llm.jaccard_join import jaccard_join
from rulegauge.llm.packing import pack_pieces
from rulegauge.llm.quality import classify_quality, select_trusted_ids
from rulegauge.llm.queries import SEQUENCE_LENGTH, read_table, training_pieces
from rulegauge.llm.substring_dedup import deduplicate_substrings
from rulegauge.llm.tables import counted, deduplicate_by_key
from rulegauge.session import make_unique_location, materialize
from rulegauge.sources import files


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs)
    ids = counted(materialize(excluded_docs.select("doc_id").toDF("id")))
    return docs.join(ids, docs["doc_id"] == ids["id"], "anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that differ too much from the trusted set. Null text is treated as empty."""
    predictions = classify_quality(
        docs, select_trusted_ids(read_table(spark, folder, "labels"))
    )
    return _exclude_docs(docs, predictions.where(~F.col("keep")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and blank texts never match."""
    return _exclude_docs(
        docs, jaccard_join(docs, count_links=False).where("is_duplicate")
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, and drop documents left empty as a result.

    `n_chars` is recomputed for shortened texts. Null and empty input texts are left unchanged.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = deduplicate_substrings(docs.select("doc_id", "text", other_columns))
    is_shortened = F.col("removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_shortened, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped.where(~is_shortened | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts never match."""
    contamination = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return _exclude_docs(docs, contamination.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's token id chunks and their positions. Null text yields only an end token.

    The vocabulary is small enough for ids to be stored as little-endian 16-bit integers.
    """
    return pack_pieces(training_pieces(docs, id_bytes=2), SEQUENCE_LENGTH)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _find_completed_attempt(spark: SparkSession, stage_folder: str) -> str | None:
    markers = files.glob(spark, stage_folder, f"*/{files.SUCCESS_MARKER}")
    return f"{stage_folder}/{markers[0].split('/')[-2]}" if markers else None


def run_pipeline(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Run all stages on the folder's `documents`, writing each to `target/<stage>/<attempt>`.

    Use a separate target for each input. After an interruption, the same call resumes from the
    first incomplete stage. Output from incomplete attempts is neither read nor deleted.
    """
    df = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        attempt_path = _find_completed_attempt(spark, f"{target}/{name}")
        if attempt_path is None:
            attempt_path = f"{target}/{name}/{uuid.uuid4().hex}"
            stage(spark, df, folder).write.options(
                **files.SUCCESS_MARKER_OPTIONS
            ).parquet(attempt_path)
        df = spark.read.parquet(attempt_path)
    return df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages from scratch, writing their output to the shared folder."""
    return run_pipeline(spark, sf_dir, make_unique_location(spark, "corpus"))
