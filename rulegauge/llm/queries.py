"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegauge.llm.decontamination import find_contamination
from rulegauge.llm.html_extraction import extract_main_text
from rulegauge.llm.jaccard_join import jaccard_join
from rulegauge.llm.licenses import scan_licenses
from rulegauge.llm.lm_scoring import MaxEntModel
from rulegauge.llm.neighbours import nearest_neighbours
from rulegauge.llm.packing import pack_pieces
from rulegauge.llm.quality import classify_quality, select_trusted_ids
from rulegauge.llm.substring_dedup import deduplicate_substrings
from rulegauge.llm.tokenizing import tokenize_into_pieces

SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_pieces(
    docs: DataFrame, id_bytes: int = 4, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH, id_bytes, by_word=True
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(piece_metadata, SEQUENCE_LENGTH)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return jaccard_join(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from the documents, keeping first occurrences."""
    return deduplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model of the trusted documents."""
    trusted_ids = select_trusted_ids(read_table(spark, folder, "labels"))
    return classify_quality(read_table(spark, folder, "documents"), trusted_ids)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, holding out one seventh of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = MaxEntModel.train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
