"""Language model weights for word and word-pair contexts, in a table that grows with the corpus.

Training counts tokens and shuffles them to the shard of their context. Each shard therefore sees
all tokens of a context, and no gradients are shuffled. Scoring also moves tokens to the weights,
because a token has a fixed size while the rows it needs grow in number and length with the corpus.
A token's *home* shard holds the rows for its pair and for one context word. Rows for the other word
are fetched from an intermediate shard, unless they are *hot*: frequent enough to be broadcast to
every executor. The vocabulary is stored in the same shards, so texts are tokenized once for both.

To reduce shuffle size, row keys, which are larger than the words they represent, are recomputed on
the receiving shard wherever possible, and zero weights are omitted.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import (
    BATCH_BYTES,
    sizes_to_offsets,
    changes,
    from_binaries,
    argsort_and_count,
    map_texts,
    mix64,
    split_by_budget,
    iter_text_chunks,
    to_binaries,
)
from rulegauge.llm.bundles import bundle_rows, materialize_bundles
from rulegauge.llm.count_join import collect_hot_rows
from rulegauge.llm.key_index import ShardFilters
from rulegauge.llm.maxent import (
    FACTORS,
    NO_CONTEXT,
    DEDICATED_SLOTS,
    WIDTH,
    Feature,
    Softmax,
    Tokens,
    accumulate_expected_counts,
    branch_indices,
    sparse_scaled_step,
    factor_outcomes,
    raw_row_keys,
    preceding_slots,
    hashed_row_keys,
)
from rulegauge.llm.model_shards import (
    CELL_DTYPE,
    PLACE_BITS,
    Rows,
    WordCounts,
    build_shard_filters,
    cells_to_gains,
    hash_to_bucket,
    hash_to_shard,
    pack_shard_parts,
)
from rulegauge.session import materialize_and_release

_SHARD_TOKENS = 1 << 18
_SHARD_ROWS = 1 << 17

# Rows with fewer tokens than this are skipped, because their `scaled_step` is exactly zero.
_MIN_CONTEXT_COUNT = 3

# Scoring takes several passes unless there are few lookups. Each pass shuffles the whole table.
_MAX_WAVES = 4
_FEW_REQUESTS = 1 << 22

# Contexts are fitted in two passes if there are more tokens than this.
_SMALL_CORPUS_TOKENS = 1 << 22

# Bytes of input text per shard in each pass, and the number of tokens a shard unpacks at once.
_SHARD_TEXT_BYTES = 1 << 22
_BATCH_TOKENS = 1 << 18

# A primary context counts as skewed if its bucket gets more tokens than this from one text chunk.
_HOT_CONTEXT_THRESHOLD = 48
_HOT_CONTEXT_BUCKETS = 1 << 14

_LARGE_COUNT = np.iinfo(np.uint8).max

_BUNDLE_SCHEMA = (
    "key array<long>, place array<long>, frequency array<long>, weights array<binary>"
)

# The payload a task sends to a shard: tokens to score, words to look up, and partial metrics to
# sum. A document id is stored once per run of tokens; a bit-inverted code marks the start of a run.
_SHARD_PAYLOAD_SCHEMA = """shard long, doc_ids binary, codes binary, last binary, skipped binary, sizes binary,
    cells binary, asking_ids binary, words binary, scored_ids binary, figures binary"""
_METRIC_COLUMNS = ("slot_score", "tokens", "known", "log_count")


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned hashes by their high bits and return the sorted buckets and the sort order.

    Indices are packed into the low bits, which is several times faster than `argsort`.
    """
    bits = len(hashes).bit_length()
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    return (packed >> 64 - PLACE_BITS).view(np.int64), (packed & (1 << bits) - 1).view(
        np.int64
    )


def _primary_context(*contexts: np.ndarray) -> np.ndarray:
    """Return each token's first non-missing context, which its pair's rows are co-located with."""
    return reduce(lambda acc, context: acc + context * (acc == NO_CONTEXT), contexts)


def _shared_slot_masks(codes: np.ndarray) -> list[np.ndarray]:
    """Return a mask for each of the two preceding words, true where the code cannot identify it."""
    return [slots >= DEDICATED_SLOTS for slots in preceding_slots(codes)]


class _Counted(NamedTuple):
    """Token counts by context. A pair shares a record with one word; the other has its own."""

    words: np.ndarray
    pairs: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, contexts: tuple, pass_id: int, num_passes: int
    ) -> "_Counted":
        """Build records for the contexts fitted in this pass. `num_passes` is a power of two."""
        last, skipped, pairs = contexts
        words = _primary_context(last, skipped)
        paired = np.flatnonzero(
            _primary_context(words, pairs) & (num_passes - 1) == pass_id
        )
        has_two_words = (last != NO_CONTEXT) & (skipped != NO_CONTEXT)
        unpaired = np.flatnonzero(
            has_two_words & (skipped & (num_passes - 1) == pass_id)
        )
        words = np.concatenate([words.take(paired), skipped.take(unpaired)])
        pairs = np.concatenate([pairs.take(paired), np.full(len(unpaired), NO_CONTEXT)])
        codes = np.concatenate([codes.take(paired), codes.take(unpaired)])
        return cls(words, pairs, codes, np.ones(len(codes), np.int8))

    def ranks(self) -> np.ndarray:
        """Return sort keys that order tokens by context bucket and make duplicates adjacent."""
        context_hash = mix64(_primary_context(self.words, self.pairs).view(np.uint64))
        return (
            context_hash
            ^ mix64((self.pairs + self.codes).view(np.uint64)) >> PLACE_BITS
        )

    def merged(self, sort_keys: np.ndarray) -> tuple[np.ndarray, "_Counted"]:
        """Sum the counts of duplicate tokens and return the sorted context buckets and records."""
        buckets, order = _sort_hashes(sort_keys)
        words, pairs, codes, counts = (column.take(order) for column in self)
        starts = np.flatnonzero(changes(words) | changes(pairs) | changes(codes))
        counts = np.diff(sizes_to_offsets(counts).take(starts), append=counts.sum())
        buckets, *columns = (
            column.take(starts) for column in (buckets, words, pairs, codes)
        )
        return buckets, _Counted(*columns, counts)

    def packed(self, shard: np.ndarray) -> dict:
        """Serialize to one row per run of `shard`, storing each run of equal words once.

        A bit-inverted code marks a word's first token. A pair is stored only if it cannot be
        derived from the word and the code, and a count takes one byte unless it is large.
        """
        starts = np.flatnonzero(changes(shard))
        sizes = np.diff(starts, append=len(shard))
        is_run_start = changes(self.words) | changes(shard)
        needs_pair = np.logical_and(*_shared_slot_masks(self.codes))
        is_large = self.counts >= _LARGE_COUNT
        return {
            "shard": shard[starts],
            "words": to_binaries(
                self.words.compress(is_run_start), np.add.reduceat(is_run_start, starts)
            ),
            "pairs": to_binaries(
                self.pairs.compress(needs_pair), np.add.reduceat(needs_pair, starts)
            ),
            "codes": to_binaries(self.codes ^ -is_run_start.astype(np.int32), sizes),
            "counts": to_binaries(
                self.counts.clip(max=_LARGE_COUNT).astype(np.uint8), sizes
            ),
            "large": to_binaries(
                self.counts.compress(is_large), np.add.reduceat(is_large, starts)
            ),
        }

    @classmethod
    def unpacked(cls, payloads: pa.Table, softmax: Softmax) -> "_Counted":
        flagged_codes, _ = from_binaries(payloads["codes"], np.int32)
        codes = np.maximum(flagged_codes, ~flagged_codes)
        words = from_binaries(payloads["words"], np.int64)[0][
            np.cumsum(flagged_codes < 0) - 1
        ]
        pairs = softmax.pairs(codes, words)
        needs_pair = np.logical_and(*_shared_slot_masks(codes))
        pairs[np.flatnonzero(needs_pair)] = from_binaries(payloads["pairs"], np.int64)[
            0
        ]
        counts = from_binaries(payloads["counts"], np.uint8)[0].astype(np.int64)
        counts[counts == _LARGE_COUNT] = from_binaries(payloads["large"], np.int64)[0]
        return cls(words, pairs, codes, counts)


def _factorize_contexts(contexts: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct context, with one lookup per run of equal values."""
    is_run_start = changes(contexts)
    return pd.factorize(contexts.compress(is_run_start))[0].take(
        is_run_start.cumsum() - 1
    )


def _filter_frequent_groups(
    group_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the groups that have enough tokens for a nonzero weight update.

    Returns the indices of their tokens, those tokens' new group ids, and each group's frequency.
    """
    frequency = np.bincount(group_ids, counts)
    frequent_groups = np.flatnonzero(frequency >= _MIN_CONTEXT_COUNT)
    new_ids = np.full(len(frequency), -1)
    new_ids[frequent_groups] = np.arange(len(frequent_groups))
    group_ids = new_ids.take(group_ids)
    idx = np.flatnonzero(group_ids >= 0)
    return idx, group_ids.take(idx), frequency[frequent_groups].astype(np.int64)


def _fit_weight_rows(softmax: Softmax, records: _Counted) -> Iterator[pa.Table]:
    """Yield the nonzero weight rows, fitting words first and then pairs on the residual."""
    features = [[] for _ in range(FACTORS)]
    for contexts in (records.words, records.pairs):
        idx = np.flatnonzero(contexts != NO_CONTEXT)
        rows = _factorize_contexts(contexts.take(idx))

        # Each factor subdivides the previous factor's rows, so pruned tokens need no recheck.
        for factor in range(FACTORS):
            if factor:
                rows = rows.astype(np.int64) * WIDTH + branch_indices(
                    factor, records.codes.take(idx)
                )
            frequent_idx, rows, frequency = _filter_frequent_groups(
                rows, records.counts.take(idx)
            )
            idx = idx.take(frequent_idx)
            codes = records.codes.take(idx)
            counts = records.counts.take(idx).astype(np.float32)
            observed, expected = np.zeros((2, len(frequency) * WIDTH), np.float32)
            np.add.at(observed, rows * WIDTH + factor_outcomes(factor, codes), counts)
            fitted = [
                (gains, token_rows.take(idx)) for gains, token_rows in features[factor]
            ]
            for batch, odds, totals in softmax.odds(factor, codes, fitted):
                odds *= (counts[batch] / totals)[:, None]
                accumulate_expected_counts(expected, rows[batch], odds)

            nonzero_idx, weights = sparse_scaled_step(observed, expected)
            cells = np.zeros(len(nonzero_idx), CELL_DTYPE)
            cells["outcome"], cells["weight"] = nonzero_idx % WIDTH, weights
            updated_rows, sizes = np.unique(nonzero_idx // WIDTH, return_counts=True)
            if contexts is records.words:
                row_numbers, token_rows = np.zeros_like(frequency), np.zeros_like(
                    contexts
                )
                row_numbers[updated_rows] = 1 + np.arange(len(updated_rows))
                token_rows[idx] = row_numbers.take(rows)
                features[factor].append((cells_to_gains(cells, sizes), token_rows))

            sample_idx = np.zeros(len(frequency), np.int64)
            sample_idx[rows] = idx
            sample_idx = sample_idx[updated_rows]
            yield pa.table(
                {
                    "key": hashed_row_keys(
                        factor, records.codes[sample_idx], contexts[sample_idx]
                    ),
                    "place": hash_to_bucket(
                        _primary_context(
                            records.words[sample_idx], records.pairs[sample_idx]
                        )
                    ),
                    "frequency": frequency[updated_rows],
                    "weights": to_binaries(cells, sizes),
                }
            )


def fit_contexts(texts: DataFrame, softmax: Softmax, tokens: int) -> DataFrame:
    """Fit corrections to `softmax` and return each row's `key`, `frequency` and `weights`.

    Rows with the same `place` are accessed together. `tokens`, the token count of `texts`, sets the
    number of shards and whether they are fitted in two passes, with the first freeing its disk
    space before the second starts. Neither affects the result.
    """
    softmax_bc = texts.sparkSession.sparkContext.broadcast(softmax)
    num_passes = 2 if tokens > _SMALL_CORPUS_TOKENS else 1
    num_shards = tokens // num_passes // _SHARD_TOKENS + 1
    schema = "shard long, words binary, pairs binary, codes binary, counts binary, large binary"

    def fit_shard(payloads: pa.Table) -> pa.Table:
        records = _Counted.unpacked(payloads, softmax_bc.value)
        _, records = records.merged(records.ranks())
        return bundle_rows(
            pa.concat_tables(_fit_weight_rows(softmax_bc.value, records))
        )

    def fit_pass(pass_id: int) -> DataFrame:
        def count_and_partition(block: pa.RecordBatch) -> dict:
            model = softmax_bc.value
            chunks = iter_text_chunks([block])
            encoded = (model.encode(Tokens.of(chunk["text"])) for chunk in chunks)
            parts = (_Counted.of(*chunk, pass_id, num_passes) for chunk in encoded)
            sort_keys, *columns = map(
                np.concatenate, zip(*((part.ranks(), *part) for part in parts))
            )
            buckets, records = _Counted(*columns).merged(sort_keys)
            return records.packed(buckets * num_shards >> PLACE_BITS)

        counts_by_shard = map_texts(
            texts, count_and_partition, schema, BATCH_BYTES
        ).groupBy("shard")
        return materialize_bundles(
            counts_by_shard.applyInArrow(fit_shard, _BUNDLE_SCHEMA)
        )

    return reduce(lambda acc, df: acc.union(df), map(fit_pass, range(num_passes)))


class _Sums(NamedTuple):
    """Partial per-document sums of `_METRIC_COLUMNS`."""

    doc_ids: np.ndarray
    figures: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, **token_metrics: np.ndarray) -> "_Sums":
        starts = np.flatnonzero(changes(doc_ids))
        metrics = np.zeros((len(starts), len(_METRIC_COLUMNS)))
        for name, values in token_metrics.items():
            metrics[:, _METRIC_COLUMNS.index(name)] = np.add.reduceat(
                values, starts, dtype=float
            )
        return cls(doc_ids.take(starts), metrics)

    @classmethod
    def unpacked(cls, parcels: pa.Table) -> "_Sums":
        doc_ids, _ = from_binaries(parcels["scored_ids"], np.int64)
        return cls(
            doc_ids,
            from_binaries(parcels["figures"], float)[0].reshape(
                -1, len(_METRIC_COLUMNS)
            ),
        )

    @classmethod
    def total(cls, partial_sums: Iterable["_Sums"]) -> "_Sums":
        doc_ids, metrics = map(np.concatenate, zip(*partial_sums))
        group_ids, unique_doc_ids = pd.factorize(doc_ids, size_hint=len(doc_ids) // 4)
        totals = [np.bincount(group_ids, metric) for metric in metrics.T]
        return cls(unique_doc_ids, np.stack(totals, axis=1, dtype=float))


class _Unscored(NamedTuple):
    """Tokens to be scored, with their document ids and three contexts."""

    doc_ids: np.ndarray
    codes: np.ndarray
    last: np.ndarray
    skipped: np.ndarray
    pairs: np.ndarray

    @classmethod
    def unpacked(cls, parcels: pa.Table, softmax: Softmax) -> "_Unscored":
        flagged_codes, _ = from_binaries(parcels["codes"], np.int32)
        codes = np.maximum(flagged_codes, ~flagged_codes)
        run_starts = np.flatnonzero(flagged_codes < 0)
        doc_ids, _ = from_binaries(parcels["doc_ids"], np.int64)
        context_words = np.full((2, len(codes)), NO_CONTEXT)
        for words, name, is_sent in zip(
            context_words, ("last", "skipped"), _shared_slot_masks(codes)
        ):
            words[np.flatnonzero(is_sent)] = from_binaries(parcels[name], np.int64)[0]
        pairs = softmax.pairs(codes, np.add(*context_words))
        return cls(
            doc_ids.repeat(np.diff(run_starts, append=len(codes))),
            codes,
            *context_words,
            pairs,
        )

    @property
    def contexts(self) -> tuple[np.ndarray, ...]:
        return self.last, self.skipped, self.pairs

    @property
    def have_two_words(self) -> np.ndarray:
        return (self.last != NO_CONTEXT) & (self.skipped != NO_CONTEXT)

    def take(self, at: np.ndarray) -> "_Unscored":
        return _Unscored(*(column.take(at) for column in self))

    def where(self, mask: np.ndarray) -> "_Unscored":
        return self.take(np.flatnonzero(mask))

    def leaving(
        self, at: np.ndarray, routing_keys: np.ndarray, num_shards: int
    ) -> tuple[np.ndarray, ...]:
        """Return all columns except `pairs` for the selected tokens, plus their target shards."""
        return *(column.take(at) for column in self[:-1]), hash_to_shard(
            routing_keys.take(at), num_shards
        )


def _group_by_shard(
    batches: Sequence[tuple], num_columns: int, num_shards: int
) -> tuple:
    """Concatenate `(*columns, shard)` batches; return the columns, shard order and shard counts."""
    *columns, shard = map(
        np.concatenate, zip(np.zeros((num_columns + 1, 0), np.int32), *batches)
    )
    return columns, *argsort_and_count(shard, num_shards)


@dataclass(frozen=True)
class _TokenRouter:
    """Broadcast state for scoring tokens locally or routing them to other shards."""

    softmax: Softmax
    hot: Rows
    all_hot: bool
    hot_words: WordCounts
    filters: ShardFilters
    shards: int

    def _need_shard(
        self, codes: np.ndarray, home: np.ndarray, *contexts: np.ndarray
    ) -> np.ndarray:
        """Flag tokens whose `contexts` may have a non-broadcast row on the shard of `home`."""
        needs_shard = np.zeros(len(codes), bool)
        for context in contexts:
            present_idx = np.flatnonzero(context != NO_CONTEXT)
            for factor in range(FACTORS):
                keys = raw_row_keys(factor, codes, context)
                idx = present_idx.compress(
                    self.hot.keys.find(keys.take(present_idx)) == 0
                )
                shard = hash_to_shard(home.take(idx), self.shards)
                needs_shard[
                    idx.compress(self.filters.may_contain(shard, keys.take(idx)))
                ] = True
        return needs_shard

    def _score(self, tokens: _Unscored, *features: Iterable[Feature]) -> _Sums:
        ratios = self.softmax.ratios(tokens.codes, list(zip(*features)))
        return _Sums.of(tokens.doc_ids, slot_score=np.log(ratios) / math.log(10))

    def _parcels(
        self,
        partial_sums: list[_Sums],
        outgoing: Sequence[tuple] = (),
        lookups: Sequence[tuple] = (),
        carried: tuple[Rows, np.ndarray] | None = None,
    ) -> pa.Table:
        """Serialize partial sums, tokens and word lookups into one payload per target shard.

        `carried` holds weight rows and, for each token and factor, the number of the row to attach.
        """
        sums = _Sums.total(partial_sums)
        doc_order, doc_counts = argsort_and_count(
            hash_to_shard(sums.doc_ids, self.shards), self.shards
        )
        (lookup_doc_ids, words), lookup_order, lookup_counts = _group_by_shard(
            lookups, 2, self.shards
        )
        (doc_ids, codes, *context_words), order, counts = _group_by_shard(
            outgoing, 4, self.shards
        )
        doc_ids = doc_ids.take(order)
        codes = codes.take(order)
        offsets = sizes_to_offsets(counts)
        is_run_start = changes(doc_ids)
        is_run_start[offsets[:-1][counts > 0]] = True
        run_starts, last, skipped = map(
            np.flatnonzero, (is_run_start, *_shared_slot_masks(codes))
        )
        cells = np.zeros(0, CELL_DTYPE)
        sizes = np.zeros(0, int)
        rows_sent = np.zeros_like(counts)
        if carried is not None:
            source, rows = carried
            (cells, sizes), rows_sent = (
                source.take(rows.take(order, 0).ravel()),
                FACTORS * counts,
            )

        def count_by_shard(at: np.ndarray) -> np.ndarray:
            return np.diff(at.searchsorted(offsets))

        payloads = {
            "shard": np.arange(self.shards),
            "doc_ids": to_binaries(
                doc_ids.take(run_starts), count_by_shard(run_starts)
            ),
            "codes": to_binaries(codes ^ -is_run_start.astype(np.int32), counts),
            "last": to_binaries(
                context_words[0].take(order.take(last)), count_by_shard(last)
            ),
            "skipped": to_binaries(
                context_words[1].take(order.take(skipped)), count_by_shard(skipped)
            ),
            "sizes": to_binaries(sizes.astype(np.uint8), rows_sent),
            "cells": to_binaries(
                cells, np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(rows_sent)])
            ),
            "asking_ids": to_binaries(lookup_doc_ids.take(lookup_order), lookup_counts),
            "words": to_binaries(words.take(lookup_order), lookup_counts),
            "scored_ids": to_binaries(sums.doc_ids[doc_order], doc_counts),
            "figures": to_binaries(
                sums.figures.take(doc_order, 0), len(_METRIC_COLUMNS) * doc_counts
            ),
        }
        return pa.table(payloads).filter(counts + lookup_counts + doc_counts > 0)

    def _look_up(self, doc_ids: np.ndarray, words: np.ndarray) -> tuple[_Sums, tuple]:
        """Return sums for hot words, and shard lookups for others that may be in the vocabulary."""
        log_counts = self.hot_words.log_counts(words)
        idx = np.flatnonzero(log_counts == 0)
        shard = hash_to_shard(words.take(idx), self.shards)
        candidates = np.flatnonzero(self.filters.may_contain(shard, words.take(idx)))
        idx = idx.take(candidates)
        sums = _Sums.of(doc_ids, known=log_counts > 0, log_count=log_counts)
        return sums, (doc_ids.take(idx), words.take(idx), shard.take(candidates))

    def send(self, block: pa.RecordBatch) -> pa.Table:
        """Tokenize documents and score each token locally or route it to its first shard."""
        partial_sums, outgoing, lookups = [], [], []
        for chunk in iter_text_chunks([block]):
            doc_ids = chunk["doc_id"].to_numpy()
            tokenized = Tokens.of(chunk["text"])
            codes, contexts = self.softmax.encode(tokenized)
            tokens = _Unscored(doc_ids.repeat(tokenized.sizes), codes, *contexts)
            hot_word_sums, cold_lookups = self._look_up(
                tokens.doc_ids, tokenized.keys.take(tokenized.at)
            )
            partial_sums += [_Sums.of(doc_ids, tokens=tokenized.sizes), hot_word_sums]
            lookups.append(cold_lookups)
            routing_keys = _primary_context(*contexts)

            # Avoid skew: try to score locally if the context is common or has two frequent words.
            bucket = routing_keys & (_HOT_CONTEXT_BUCKETS - 1)
            is_local = (routing_keys == tokens.pairs) | (
                np.bincount(bucket) > _HOT_CONTEXT_THRESHOLD
            ).take(bucket)
            if self.all_hot:
                is_local[:] = True
            else:
                idx = np.flatnonzero(is_local)
                skewed = tokens.take(idx)
                needs_home = self._need_shard(
                    skewed.codes, routing_keys.take(idx), skewed.last, skewed.pairs
                )
                needs_other = self._need_shard(
                    skewed.codes, skewed.skipped, skewed.skipped
                )
                is_local[idx] = ~(needs_home | needs_other)
            is_pair_only = routing_keys == tokens.pairs
            ready = tokens.where(is_local & is_pair_only)
            partial_sums.append(
                self._score(ready, self.hot.features(ready.codes, ready.pairs))
            )
            ready = tokens.where(is_local & ~is_pair_only)
            features = (
                self.hot.features(ready.codes, context) for context in ready.contexts
            )
            partial_sums.append(self._score(ready, *features))

            idx = np.flatnonzero(tokens.have_two_words & ~is_local)
            skipped = tokens.skipped.take(idx)
            idx = idx.compress(self._need_shard(codes.take(idx), skipped, skipped))
            routing_keys[idx] = tokens.skipped[idx]
            outgoing.append(
                tokens.leaving(np.flatnonzero(~is_local), routing_keys, self.shards)
            )
        return self._parcels(partial_sums, outgoing, lookups)

    def _unpacked(self, parcels: pa.Table) -> Iterator[tuple[pa.Table, _Unscored]]:
        counts = (
            pc.binary_length(parcels["codes"]).to_numpy() // np.dtype(np.int32).itemsize
        )
        for start, end in split_by_budget(counts, _BATCH_TOKENS):
            yield parcels[start:end], _Unscored.unpacked(
                parcels[start:end], self.softmax
            )

    def first_stop(self, parcels: pa.Table, shard_parts: pa.Table) -> pa.Table:
        """Score tokens that need only local and hot rows; forward the rest with rows attached."""
        if not len(parcels):
            return parcels
        local_rows = Rows.unpacked(shard_parts)
        shard = parcels["shard"][0].as_py()
        partial_sums = [_Sums.unpacked(parcels)]
        outgoing = []
        attached_rows = []
        doc_ids, words = (
            from_binaries(parcels[n], np.int64)[0] for n in ("asking_ids", "words")
        )
        log_counts = WordCounts.unpacked(shard_parts).log_counts(words)
        partial_sums.append(
            _Sums.of(doc_ids, known=log_counts > 0, log_count=log_counts)
        )

        def score_tokens(tokens: _Unscored, contexts: tuple, *sources: Rows) -> None:
            features = (
                rows.features(tokens.codes, c) for rows, c in zip(sources, contexts)
            )
            partial_sums.append(self._score(tokens, *features))

        for _, tokens in self._unpacked(parcels):
            has_two_words = tokens.have_two_words
            simple = tokens.where(~has_two_words)
            two_word_idx = np.flatnonzero(has_two_words)
            score_tokens(
                simple,
                (simple.last + simple.skipped, simple.pairs),
                local_rows,
                local_rows,
            )
            is_home = (
                hash_to_shard(tokens.last.take(two_word_idx), self.shards) == shard
            )
            home_idx, remote_idx = two_word_idx.compress(
                is_home
            ), two_word_idx.compress(~is_home)

            # The skipped word may also hash to this shard, in which case its rows need not be hot.
            is_colocated = (
                hash_to_shard(tokens.skipped.take(home_idx), self.shards) == shard
            )
            last = tokens.last[remote_idx]
            should_forward = self._need_shard(
                tokens.codes[remote_idx], last, last, tokens.pairs[remote_idx]
            )
            for ready, sources in (
                (
                    tokens.take(home_idx[is_colocated]),
                    (local_rows, local_rows, local_rows),
                ),
                (
                    tokens.take(home_idx[~is_colocated]),
                    (local_rows, self.hot, local_rows),
                ),
                (
                    tokens.take(remote_idx[~should_forward]),
                    (self.hot, local_rows, self.hot),
                ),
            ):
                score_tokens(ready, ready.contexts, *sources)

            remote_idx = remote_idx[should_forward]
            local_row_numbers, hot_row_numbers = (
                np.stack(
                    source.numbers(
                        tokens.codes[remote_idx], tokens.skipped[remote_idx]
                    ),
                    axis=1,
                )
                for source in (local_rows, self.hot)
            )
            attached_rows.append(local_row_numbers * (hot_row_numbers == 0))
            outgoing.append(tokens.leaving(remote_idx, tokens.last, self.shards))
        return self._parcels(
            partial_sums, outgoing, carried=(local_rows, np.concatenate(attached_rows))
        )

    def second_stop(self, parcels: pa.Table, shard_parts: pa.Table) -> pa.Table:
        """Score tokens forwarded to their home shard with their skipped word's rows attached."""
        if not len(parcels):
            return parcels
        local_rows = Rows.unpacked(shard_parts)
        partial_sums = [_Sums.unpacked(parcels)]
        for batch, tokens in self._unpacked(parcels):
            sizes, _ = from_binaries(batch["sizes"], np.uint8)
            attached_gains = cells_to_gains(
                from_binaries(batch["cells"], CELL_DTYPE)[0], sizes
            )
            features = (
                local_rows.few_features(tokens.codes, tokens.last),
                self.hot.features(tokens.codes, tokens.skipped),
                [
                    (attached_gains, np.arange(n, len(sizes), FACTORS) + 1)
                    for n in range(FACTORS)
                ],
                local_rows.few_features(tokens.codes, tokens.pairs),
            )
            partial_sums.append(self._score(tokens, *features))
        return self._parcels(partial_sums)


def _sum_document_metrics(parcels: pa.Table) -> pa.Table:
    doc_ids, metrics = _Sums.total([_Sums.unpacked(parcels)])
    return pa.table([doc_ids, *metrics.T], ["doc_id", *_METRIC_COLUMNS])


def _collect_hot_rows_by_usage(table: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect the hot rows in ascending order of `uses`, as later keys are fastest to look up."""
    hot_columns = collect_hot_rows(table.withColumn("uses", F.col("frequency")), limit)
    order = np.argsort(hot_columns["uses"])
    return {name: column[order] for name, column in hot_columns.items()}


def slot_scores(
    docs: DataFrame,
    softmax: Softmax,
    table: DataFrame,
    tokens: int,
    hot_keys: int,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Return `slot_score` per `doc_id`: the sum of its tokens' `log_ratios` under all weights.

    With a `vocabulary`, also return the document's number of `tokens`, how many of them are
    `known`, and `log_count`, the sum of log10(frequency + 1) over them.

    At most `hot_keys` rows of each table are broadcast. If the training `tokens` were numerous or
    often needed non-broadcast rows, the documents are hash-partitioned into a few passes, each of
    which frees its disk space before the next starts. Neither affects the result.
    """
    metric_columns = _METRIC_COLUMNS[:1] if vocabulary is None else _METRIC_COLUMNS
    vocabulary = (table.limit(0) if vocabulary is None else vocabulary).select(
        "key", "frequency"
    )
    vocab_size = vocabulary.count()
    hot_vocab = _collect_hot_rows_by_usage(vocabulary, hot_keys)
    hot_words = WordCounts.of(hot_vocab["key"], hot_vocab["uses"])

    num_rows, total_frequency = table.agg(
        F.count("*"), F.zeroifnull(F.sum("frequency"))
    ).first()
    hot_columns = _collect_hot_rows_by_usage(table.drop("place"), hot_keys)
    hot_rows = Rows.of(hot_columns.pop("key"), hot_columns.pop("weights"))

    num_lookups = tokens + total_frequency - hot_columns["uses"].sum()
    num_passes = min(math.ceil(num_lookups / _FEW_REQUESTS), _MAX_WAVES) or 1
    (text_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    num_shards = (
        max(
            max(num_rows, vocab_size) // _SHARD_ROWS,
            text_bytes // num_passes // _SHARD_TEXT_BYTES,
        )
        + 1
    )
    parts = pack_shard_parts(table, vocabulary, num_shards)
    parts_by_shard = parts.groupBy("shard")
    filters = build_shard_filters(parts, num_rows + vocab_size, num_shards)
    router = _TokenRouter(
        softmax,
        hot_rows,
        len(hot_rows.keys) == num_rows,
        hot_words,
        filters,
        num_shards,
    )
    router_bc = docs.sparkSession.sparkContext.broadcast(router)

    def route_tokens(block: pa.RecordBatch) -> dict:
        payloads = router_bc.value.send(block)
        return {name: payloads[name].combine_chunks() for name in payloads.column_names}

    def score_first_hop(parcels: pa.Table, shard_parts: pa.Table) -> pa.Table:
        return router_bc.value.first_stop(parcels, shard_parts)

    def score_second_hop(parcels: pa.Table, shard_parts: pa.Table) -> pa.Table:
        return router_bc.value.second_stop(parcels, shard_parts)

    def score_pass(pass_id: int) -> DataFrame:
        pass_docs = docs.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_id
        )
        payloads = map_texts(
            pass_docs, route_tokens, _SHARD_PAYLOAD_SCHEMA, BATCH_BYTES // 2
        )
        for score_hop in (score_first_hop, score_second_hop):
            payloads = (
                payloads.groupBy("shard")
                .cogroup(parts_by_shard)
                .applyInArrow(score_hop, _SHARD_PAYLOAD_SCHEMA)
            )
        schema = "doc_id long, " + ", ".join(
            f"{name} double" for name in _METRIC_COLUMNS
        )
        scores = payloads.groupBy("shard").applyInArrow(_sum_document_metrics, schema)
        return materialize_and_release(scores.select("doc_id", *metric_columns))

    return reduce(lambda acc, df: acc.union(df), map(score_pass, range(num_passes)))
