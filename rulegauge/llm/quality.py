"""Perplexity-based quality filtering with a language model trained on trusted documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small, skew_safe_lookup
from rulegauge.llm.kneser_ney import KneserNeyModel
from rulegauge.llm.tables import deduplicate_by_key
from rulegauge.session import materialize


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s whose labels all have `quality` 1 and `toxic` 0. Nulls are untrusted."""
    is_good = F.col("quality").eqNullSafe(1) & F.col("toxic").eqNullSafe(0)
    trust_flags = labels.groupBy("doc_id").agg(F.every(is_good).alias("trusted"))
    return trust_flags.where("trusted").select("doc_id")


def _round_for_quantiles(value: Column) -> Column:
    """Round to three decimals to bound memory, as exact quantiles count each distinct value."""
    return F.rint(1000 * value) / 1000


def _with_thresholds(
    scored: DataFrame, quantile: float, margin: float, short_tokens: int
) -> DataFrame:
    """Add a perplexity `threshold` column based on each document's language and length."""
    log_ppl = _round_for_quantiles(F.log10("perplexity"))
    held_out = F.col("held_out")
    is_long = F.col("n_tokens") >= short_tokens
    conditions = held_out & is_long, held_out, is_long, F.lit(True)
    median = F.coalesce(
        *(F.median(F.when(cond, log_ppl)) for cond in conditions)
    ).alias("median")
    scored = skew_safe_lookup(
        scored, materialize(scored.groupBy("lang").agg(median)), ["lang"]
    )

    noise_scale = F.sqrt(F.greatest(F.lit(1), short_tokens / F.col("n_tokens")))
    deviation = F.when(
        held_out, _round_for_quantiles((log_ppl - F.col("median")) / noise_scale)
    )
    max_deviation = F.greatest(
        F.percentile(deviation, quantile), F.log10(F.lit(margin))
    ).alias("allowed")
    scored = skew_safe_lookup(
        scored, materialize(scored.groupBy("lang").agg(max_deviation)), ["lang"]
    )
    return scored.withColumn(
        "threshold", F.pow(10, F.col("median") + F.col("allowed") * noise_scale)
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_docs: int = 1000,
    order: int = 3,
    quantile: float = 0.995,
    margin: float = 3.0,
    short_tokens: int = 50,
) -> DataFrame:
    """Classify documents by perplexity under a Kneser-Ney model trained on trusted documents.

    The model is trained on half of the documents in `trusted_ids`, up to `max_training_docs`,
    sampled by id hash. The rest are held out to calibrate each language's threshold: the
    `quantile` of their perplexities, but at least `margin` times their median, so that a small
    sample cannot make it too strict. A language with no held-out documents falls back to the
    median of all its documents.

    A mean over few tokens has higher variance. For documents shorter than `short_tokens`, the
    log-scale deviation from the median is therefore scaled by `sqrt(n_tokens / short_tokens)`,
    both when computing the quantile and when classifying. Short documents determine the median
    only if there are no longer ones.

    Returns a row per document: `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `keep`.
    A document exactly at the threshold is kept.

    Null text is treated as empty and scored on its end token alone. Text is never truncated. A
    null `lang` is treated as a separate language. Without trusted text, every perplexity is 1 and
    all documents are kept. Null and duplicate ids are handled by `deduplicate_by_key`, other
    columns are ignored, and empty input produces an empty result.
    """
    docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text", "lang"))
    trust_flags = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    doc_metadata = materialize(
        docs.select("doc_id", "lang").join(trust_flags, "doc_id", "left")
    )
    candidates = doc_metadata.where("trusted").select(
        "doc_id", F.lit(True).alias("drawn")
    )
    sample_size = min(max_training_docs, (candidates.count() + 1) // 2)
    sample = materialize(candidates.orderBy(F.xxhash64("doc_id")).limit(sample_size))
    sample = broadcast_if_small(sample, sample_size)

    training_texts = docs.join(sample, "doc_id", "semi").select("text").distinct()
    scores = KneserNeyModel.train(training_texts, order).score(docs)
    scored = materialize(
        scores.join(doc_metadata, "doc_id")
        .join(sample, "doc_id", "left")
        .withColumn("held_out", F.col("trusted") & F.col("drawn").isNull())
    )
    return _with_thresholds(scored, quantile, margin, short_tokens).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        (F.col("perplexity") <= F.col("threshold")).alias("keep"),
    )
