"""Test the built-in corpus queries on the sample tables against Python and SQL references."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rulegauge.definitions import list_defined_queries, load_definition
from rulegauge.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_lm_scoring import tokenize, compute_unigram_stats
from tests.llm.test_neighbours import exact_knn_pairs


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(sample_folder):
    return read_column_by_id(sample_folder, "documents", "text")


@pytest.mark.parametrize("name", list_defined_queries(queries.__package__))
def test_query_matches_sql_definition(spark, sample_folder, name):
    views = "".join(
        f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet';\n"
        for table in ("documents", "benchmark")
    )
    result_df = getattr(queries, name)(spark, sample_folder)
    assert_matches_sql(
        result_df, views + load_definition(queries.__package__, name), sample_folder
    )


def test_embedding_neighbours_meet_recall_target(spark, sample_folder):
    vectors = np.array(
        list(read_column_by_id(sample_folder, "embeddings", "embedding").values())
    )
    result_df = queries.embedding_neighbours(spark, sample_folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    expected = exact_knn_pairs(vectors, range(0, len(vectors), 20), 20)
    assert len(
        expected & set(result_df.select("query_id", "vec_id").collect())
    ) >= 0.97 * len(expected)


def test_contamination_digests(spark, sample_folder, texts):
    benchmark = list(read_column_by_id(sample_folder, "benchmark", "text").items())
    expected = []
    for doc_id, word_count, hits, item_ids in brute_force_contamination(
        texts, benchmark
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, word_count, len(hits), len(item_ids), digest, bool(hits))
        )
    assert (
        sorted(queries.benchmark_contamination(spark, sample_folder).collect())
        == expected
    )


def test_packing_checksums_and_padding(spark, sample_folder, tokenizer_folder, texts):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{queries.TOKENIZER_FILE}")
    expected = []
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    for doc_id, encoding in zip(texts, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    rows = queries.packing_layout(spark, sample_folder).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert sum(row.length for row in rows) > 0.98 * 4096 * len(
        {row.sequence_id for row in rows}
    )


def test_page_texts_extracts_article_content(spark, sample_folder):
    expected = []
    for page_id, page_html in read_column_by_id(sample_folder, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        expected.append((page_id, text := "\n\n".join(filter(None, blocks)), len(text)))
    assert (
        sorted(queries.page_texts(spark, sample_folder).drop("url").collect())
        == expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder, texts
):
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    expected = compute_unigram_stats(list(training_texts.values()), texts)
    rows = queries.language_model_scores(spark, sample_folder).collect()
    assert {
        row.doc_id for row in rows if row.held_out
    } == texts.keys() - training_texts.keys()
    assert rows[0].train_tokens == sum(
        len(tokenize(text)) for text in training_texts.values()
    )
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
