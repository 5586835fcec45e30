"""Distributed training and document scoring for a maximum-entropy language model."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import (
    from_binaries,
    argsort_and_count,
    map_batches,
    iter_text_chunks,
    to_binaries,
)
from rulegauge.llm.bundles import bundle_rows, materialize_bundles
from rulegauge.llm.context_weights import fit_contexts, slot_scores
from rulegauge.llm.count_join import HOT_KEYS
from rulegauge.llm.maxent import (
    DEDICATED_SLOTS,
    SLOT_ROWS,
    SLOTS,
    WIDTH,
    Softmax,
    Tokens,
    scaled_step,
)
from rulegauge.llm.tables import deduplicate_by_key
from rulegauge.session import release_shuffles, get_shuffle_partitions

# Number of weights per gradient block, and the fan-in of the tree aggregation over tasks.
_WEIGHTS_PER_BLOCK = 1 << 13
_FAN_IN = 512

# Number of tokens a task buffers before counting words and before computing a gradient.
_COUNTED_TOKENS = 1 << 20
_GRADIENT_TOKENS = 1 << 22

_WORD_DTYPES = {"key": np.int64, "shared_slot": np.int16, "frequency": np.int64}


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]], min_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks into batches of at least `min_tokens` tokens. The last may be smaller."""
    buffer, size = [], 0
    for columns in chunks:
        buffer.append(columns)
        size += len(columns[0])
        if size >= min_tokens:
            merged = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield merged
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _aggregate_word_counts(
    keys: np.ndarray, slots: np.ndarray, counts: np.ndarray | None = None
) -> dict:
    """Aggregate word counts by key and return the columns listed in `_WORD_DTYPES`."""
    key_indices, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    shared_slots = np.zeros(len(unique_keys), _WORD_DTYPES["shared_slot"])
    shared_slots[key_indices] = slots
    return dict(
        zip(
            _WORD_DTYPES,
            (
                unique_keys,
                shared_slots,
                np.bincount(key_indices, counts).astype(np.int64),
            ),
        )
    )


def _count_words(texts: DataFrame, num_shards: int) -> DataFrame:
    """Return a materialized DataFrame with the `frequency` of each distinct token hash `key`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (Tokens.of(chunk["text"]) for chunk in iter_text_chunks(batches))
        chunks = (
            (tokens.keys[tokens.at], tokens.shared_slots[tokens.at])
            for tokens in tokenized
        )
        for columns in _coalesce_chunks(chunks, _COUNTED_TOKENS):
            words = _aggregate_word_counts(*columns)
            order, sizes = argsort_and_count(words["key"] % num_shards, num_shards)
            packed = {
                name: to_binaries(words[name].take(order), sizes)
                for name in _WORD_DTYPES
            }
            yield pa.record_batch({"shard": np.arange(num_shards), **packed}).filter(
                sizes > 0
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        words = _aggregate_word_counts(
            *(
                from_binaries(partials[name], dtype)[0]
                for name, dtype in _WORD_DTYPES.items()
            )
        )
        return bundle_rows(
            pa.table({name: words[name].astype(np.int64) for name in _WORD_DTYPES})
        )

    partial_counts = map_batches(
        texts,
        count_partition,
        "shard long, " + ", ".join(f"{n} binary" for n in _WORD_DTYPES),
    )
    bundle_schema = ", ".join(f"{name} array<long>" for name in _WORD_DTYPES)
    return materialize_bundles(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, bundle_schema)
    )


def _compute_gradients(texts: DataFrame, broadcast_softmax: Broadcast) -> DataFrame:
    """Compute observed and expected outcome counts per task and weight `block`."""

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_softmax.value
        sums = np.zeros((2, *model.weights.shape), np.float32)
        chunks = (
            (model.codes(Tokens.of(chunk["text"])),)
            for chunk in iter_text_chunks(batches)
        )
        for (codes,) in _coalesce_chunks(chunks, _GRADIENT_TOKENS):
            model.add_gradient(codes, sums)
        blocks = np.split(
            sums.reshape(2, -1), -(-model.weights.size // _WEIGHTS_PER_BLOCK), axis=1
        )
        yield pa.record_batch(
            {"block": range(len(blocks)), "sums": [b.tobytes() for b in blocks]}
        )

    return map_batches(texts, accumulate, "block long, sums binary")


def _sum_gradients(gradients: pa.Table) -> np.ndarray:
    partial_sums = (
        np.frombuffer(value.as_buffer(), np.float32) for value in gradients["sums"]
    )
    return sum(partial_sums).reshape(2, -1)


def _compute_weight_update(
    texts: DataFrame, softmax: Softmax, num_tasks: int
) -> np.ndarray:
    """Compute one update for all weights, aggregating gradients by block on the executors."""

    def merge_gradients(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": partials["block"][:1],
                "sums": [_sum_gradients(partials).tobytes()],
            }
        )

    def compute_block_update(partials: pa.Table) -> pa.Table:
        update = scaled_step(*_sum_gradients(partials))
        return pa.table({"block": partials["block"][:1], "step": [update.tobytes()]})

    broadcast_softmax = texts.sparkSession.sparkContext.broadcast(softmax)
    gradients = _compute_gradients(texts.coalesce(num_tasks), broadcast_softmax)
    while (num_tasks := math.ceil(num_tasks / _FAN_IN)) > 1:
        salted = gradients.withColumn("lane", F.spark_partition_id() % num_tasks)
        gradients = salted.groupBy("block", "lane").applyInArrow(
            merge_gradients, gradients.schema
        )
    updates = gradients.groupBy("block").applyInArrow(
        compute_block_update, "block long, step binary"
    )
    update_bytes = b"".join(update for _, update in sorted(updates.collect()))
    release_shuffles(updates)
    broadcast_softmax.destroy()
    return np.frombuffer(update_bytes, np.float32).reshape(softmax.weights.shape)


@dataclass(frozen=True)
class MaxEntModel:
    """A trained maximum-entropy language model.

    `vocabulary` has one row per distinct token. `types` is the distinct token count and `tokens`
    is the total. `softmax` holds the weights for the preceding slots, and the `contexts` DataFrame
    holds the weights for words and word pairs.
    """

    vocabulary: DataFrame
    tokens: int
    types: int
    softmax: Softmax
    contexts: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, num_steps: int = 4, learning_rate: float = 0.4
    ) -> "MaxEntModel":
        """Train on the `text` column, fitting the slot weights and then the context weights.

        The first pass is split into `num_steps` synchronous mini-batch updates. In each, the tasks
        compute partial gradients and the executors aggregate them. The vocabulary and context
        weights remain DataFrames, so they can be any size. Null, empty and duplicate rows are
        handled as in `score`.
        """
        docs = deduplicate_by_key(docs.select("doc_id", "text"))
        num_partitions = docs.rdd.getNumPartitions()
        num_shards = 2 * num_partitions + get_shuffle_partitions(docs.sparkSession)
        vocabulary = _count_words(docs.select("text"), num_shards)
        slot_counts = (
            vocabulary.groupBy("shared_slot")
            .agg(F.sum("frequency"), F.count("*"))
            .collect()
        )
        top_words = vocabulary.orderBy(F.desc("frequency"), "key").take(DEDICATED_SLOTS)

        # Apply add-one smoothing, reserving one count in each shared slot for an unseen word.
        mass = (np.arange(SLOTS) >= DEDICATED_SLOTS).astype(float)
        for slot, num_tokens, num_types in slot_counts:
            mass[slot] += num_tokens + num_types
        for slot, word in enumerate(top_words):
            mass[slot] = word.frequency + 1
            mass[word.shared_slot] -= mass[slot]

        weights = np.zeros((SLOT_ROWS, WIDTH), np.float32)
        softmax = Softmax(
            np.array([word.key for word in top_words], np.int64), mass, weights
        )
        num_tasks = math.ceil(num_partitions / num_steps)
        for step in range(num_steps if top_words else 0):
            minibatch = docs.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_steps)) == step
            )
            weights = weights + learning_rate * _compute_weight_update(
                minibatch.select("text"), softmax, num_tasks
            )
            softmax = replace(softmax, weights=weights.astype(np.float32, copy=False))
        num_tokens = sum(row[1] for row in slot_counts)
        num_types = sum(row[2] for row in slot_counts)
        contexts = fit_contexts(docs.select("text"), softmax, num_tokens)
        return cls(vocabulary, num_tokens, num_types, softmax, contexts)

    def score(self, docs: DataFrame, hot_keys: int = HOT_KEYS) -> DataFrame:
        """Score each document's ASCII-lowercased words plus an end-of-document token.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the model's
        log10 probability) and `base_score` (an add-one smoothed unigram baseline).

        Null or empty text is scored as just the end token, and long text is never truncated. A
        model trained on no text treats every token as unknown. Null and duplicate IDs are handled
        by `deduplicate_by_key`, other columns are ignored, and empty input gives an empty result.
        """
        docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
        doc_totals = slot_scores(
            docs, self.softmax, self.contexts, self.tokens, hot_keys, self.vocabulary
        )
        log_total = math.log10(self.tokens + self.types + 1)
        return doc_totals.select(
            "doc_id",
            F.col("tokens").cast("long").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            (F.col("log_count") - F.col("tokens") * log_total).alias("base_score"),
            (F.col("log_count") + F.col("slot_score")).alias("score"),
        )
