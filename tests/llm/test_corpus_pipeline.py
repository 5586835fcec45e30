import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rulegauge.llm.queries import TOKENIZER_FILE
from tests.llm import made_up

TEXT_GENERATOR = made_up.TextGenerator(12)
VOCABULARY = TEXT_GENERATOR.words(30)


def prose(num_words: int) -> str:
    return " ".join(TEXT_GENERATOR.choices(VOCABULARY, k=num_words))


PASSAGE, QUESTION = prose(60), prose(20)
CLEAN_DOCS = {n: prose(200) for n in range(40)} | {
    40: f"{prose(99)} x {PASSAGE}",
    41: prose(30_000),
}
JUNK, COPY, NEAR_COPY, QUOTING, ONLY_QUOTING, LEAKING = range(50, 56)
UNIQUE_PREFIX = f"{prose(99)} y"
DIRTY_DOCS = {
    JUNK: TEXT_GENERATOR.text(200),
    COPY: CLEAN_DOCS[1],
    NEAR_COPY: TEXT_GENERATOR.altered(CLEAN_DOCS[2], 2),
    QUOTING: f"{UNIQUE_PREFIX} {PASSAGE}",
    ONLY_QUOTING: PASSAGE,
    LEAKING: f"{prose(50)} {QUESTION} {prose(50)}",
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = (
        spark.range(30)
        .toDF("doc_id")
        .withColumns({"quality": F.lit(1), "toxic": F.lit(0)})
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = made_up.frame(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_defect(spark, folder, tokenizer_folder):
    docs = made_up.corpus(spark, CLEAN_DOCS | DIRTY_DOCS).withColumns(
        {
            "lang": F.when(F.col("doc_id") < 900, "en"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs = made_up.with_conflicting_columns(
        docs, "keep", "removed_words", "contaminated"
    )
    docs = docs.select(sorted(docs.columns, reverse=True))
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = {row.doc_id: row for row in docs.collect()}

    ids_per_stage = [
        set(CLEAN_DOCS | DIRTY_DOCS),
        *(set(rows) - {*range(900, 905)} for rows in results.values()),
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [{JUNK}, {COPY, NEAR_COPY}, {ONLY_QUOTING}, {LEAKING}, set()]
    retained_docs = results["decontamination"]
    expected = CLEAN_DOCS | made_up.EXPECTED_EDGE_CASE_TEXTS | {QUOTING: UNIQUE_PREFIX}
    assert {doc_id: row.text for doc_id, row in retained_docs.items()} == expected
    assert (retained_docs[QUOTING].n_chars, retained_docs[QUOTING].removed_words) == (
        len(UNIQUE_PREFIX),
        "mine",
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{TOKENIZER_FILE}")
    token_ids = np.frombuffer(results["packing"][QUOTING].ids, "<u2").tolist()
    assert token_ids == [*tokenizer.encode(UNIQUE_PREFIX).ids, 2]


def test_empty_corpus_returns_no_rows(spark, folder):
    made_up.empty_corpus(spark).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    made_up.corpus(spark, {1: "a", 2: "b"}, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_stages(**text_exprs) -> list:
        def make_stage(text_expr):
            return lambda spark, docs, folder: docs.withColumn(
                "text", text_expr.cast("string")
            )

        stages = [
            (name, make_stage(text_expr)) for name, text_expr in text_exprs.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(result.select("doc_id", "text").collect())

    error_expr = F.raise_error(F.concat(F.lit("made-up fault in "), "text"))
    with pytest.raises(Exception, match="made-up fault"):
        run_stages(first=F.upper("text"), second=error_expr)
    assert run_stages(first=error_expr, second=F.repeat("text", 2)) == [
        (1, "AA"),
        (2, "BB"),
    ]
