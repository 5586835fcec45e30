"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a table.

At each order, `p(word | context) = discounted + backoff(context) * p(word | shorter context)`. This
equals the lower-order probability times one factor for the context and one for the n-gram, where
the factor is 1 for an unseen context or n-gram. A text's log probability is therefore a sum of
weights over its n-grams, so scoring needs only a single join on their hashes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import map_texts, owners, concat_ranges
from rulegauge.llm.count_join import HOT_KEYS, sum_by_document
from rulegauge.llm.tables import skew_safe_join
from rulegauge.llm.words import RunHasher, Words, split_words
from rulegauge.session import materialize

# Discounts for counts 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(c - (c + 1) * scale * n[c + 1] / n[c] for c in (1, 2, 3))
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _ngrams_ending_at(
    words: Words, positions: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the hashes of the n-grams ending at `positions`, for each n from 1 to `order`."""
    hasher = RunHasher(words.hashes)
    return [
        hasher.every(n)[positions - (n - 1)].view(np.int64) for n in range(1, order + 1)
    ]


def _hash_token_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return one row per token with its n-gram hashes and, from order 2, their context hashes."""
    columns = [f"gram_{n}" for n in range(1, order + 1)]
    columns += [f"context_{n}" for n in range(2, order + 1)]

    def hash_ngrams(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"]).framed(order)
        pos = concat_ranges(words.bounds[:-1] + order, words.sizes - order)
        hashes = _ngrams_ending_at(words, pos, order) + _ngrams_ending_at(
            words, pos - 1, order - 1
        )
        return dict(zip(columns, hashes))

    return map_texts(texts, hash_ngrams, ", ".join(f"{name} long" for name in columns))


def _discount_column(counts: DataFrame) -> Column:
    """Build a column with the discount for each row in one order's `counts`."""
    counts_of_counts = (
        counts.where(F.col("times") <= 4).groupBy("times").count().collect()
    )
    discounts = F.array(*map(F.lit, estimate_discounts(dict(counts_of_counts))))
    return discounts[F.least("times", F.lit(3)).cast("int") - 1]


def _interpolate_probabilities(
    ngrams: DataFrame, n: int, discount: Column
) -> DataFrame:
    """Compute interpolated probabilities and weights from n-gram counts.

    Each row needs its context's `total` count and backoff mass (`spare`), and the lower-order
    probability (`lower`).
    """
    discounted = F.col("times") - discount
    backoff = F.col("spare") * F.col("lower")
    return ngrams.select(
        F.col(f"gram_{n}").alias("key"),
        F.log10(1 + discounted / backoff).alias("weight"),
        (discounted + backoff).cast("float").alias("frequency"),
        ((discounted + backoff) / F.col("total")).alias("probability"),
    )


def _mass_aggregates(discount: Column) -> list[Column]:
    return [F.sum("times").alias("total"), F.sum(discount).alias("spare")]


def _compute_backoff_weights(contexts: DataFrame, n: int) -> DataFrame:
    return contexts.select(
        F.col(f"context_{n}").alias("key"),
        F.log10(F.col("spare") / F.col("total")).alias("weight"),
        (F.col("total") - F.col("spare")).cast("float").alias("frequency"),
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained n-gram language model.

    `weights` has one row per observed n-gram. `unknown` is the log10 probability of an
    out-of-vocabulary word.
    """

    order: int
    weights: DataFrame
    unknown: float

    @classmethod
    def train(cls, texts: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Train on the `text` column, using unnormalised words plus an end-of-text token."""
        counts = {}
        level = _hash_token_ngrams(texts.select("text"), order)
        for n in range(order, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding words.
            level = level.drop("times", f"gram_{n + 1}", f"context_{n + 1}")
            level = materialize(
                level.groupBy(*level.columns).agg(F.count("*").alias("times"))
            )
            counts[n] = level

        discount = _discount_column(counts[1])
        total, backoff_mass, vocab_size = (
            counts[1].agg(*_mass_aggregates(discount), F.count("*")).first()
        )
        total = total or 1
        backoff_mass = backoff_mass or 1
        uniform = 1 / (vocab_size + 1)
        no_context = {
            "total": F.lit(total),
            "spare": F.lit(backoff_mass),
            "lower": F.lit(uniform),
        }
        terms = ngrams = _interpolate_probabilities(
            counts[1].withColumns(no_context), 1, discount
        )
        for n in range(2, order + 1):
            context = f"context_{n}"
            suffix = f"gram_{n - 1}"
            discount = _discount_column(counts[n])
            contexts = counts[n].groupBy(context).agg(*_mass_aggregates(discount))
            lower_order = ngrams.select("key", "probability").toDF(suffix, "lower")
            joined = skew_safe_join(
                counts[n].join(lower_order, suffix), contexts, context
            )
            ngrams = _interpolate_probabilities(joined, n, discount)
            ngrams = materialize(ngrams) if n < order else ngrams
            terms = terms.union(ngrams).unionByName(
                _compute_backoff_weights(contexts, n), allowMissingColumns=True
            )

        weights = terms.groupBy("key").agg(
            F.max("frequency").alias("frequency"), F.sum("weight").alias("weight")
        )
        return cls(
            order, materialize(weights), math.log10(backoff_mass / total * uniform)
        )

    def score(self, docs: DataFrame, hot_keys: int = HOT_KEYS) -> DataFrame:
        """Return `n_tokens`, `log10_probability` and `perplexity` for each document.

        `docs` must have a unique `doc_id` and a `text` column.
        """
        order = self.order

        def extract_ngrams(batch: pa.RecordBatch) -> tuple:
            # Include the last start-of-text token, which is the context of the first word.
            words = split_words(batch["text"]).framed(order)
            lengths = words.sizes - order + 1
            ngrams = _ngrams_ending_at(
                words, concat_ranges(words.bounds[:-1] + order - 1, lengths), order
            )
            return (
                owners(lengths * order),
                np.stack(ngrams, axis=1).ravel(),
                {"tokens": lengths - 1},
            )

        texts = docs.select("doc_id", "text")
        sums = sum_by_document(
            texts, extract_ngrams, ["tokens"], self.weights, hot_keys
        )
        log_probability = F.col("weight") + F.col("tokens") * self.unknown
        return sums.select(
            "doc_id",
            F.col("tokens").cast("long").alias("n_tokens"),
            log_probability.alias("log10_probability"),
            F.pow(10, -log_probability / F.col("tokens")).alias("perplexity"),
        )
