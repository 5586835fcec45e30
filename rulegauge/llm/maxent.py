"""Numerical routines for a maximum-entropy language model (based on Mikolov et al., ASRU 2011).

The softmax is class-factored (Goodman, 2001): it predicts a word's class, then its slot within the
class. The most frequent words get dedicated slots in frequency order. All other words are assigned
a class by their last character and share hashed slots, where probability is proportional to count.

Each feature of the preceding words has one weight row per factor, so a token touches only a few
short rows regardless of vocabulary size. Slot features of the previous two words are few enough to
store in a dense array. *Context* features (either word if its slot is shared, and the word pair)
grow with the corpus, so their rows are looked up by 64-bit key.

A *gain* is `exp(weight)`. Multiplying gains needs one exponential per weight, whereas summing
weights would need one per token and outcome.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulegauge.llm.arrays import (
    changes,
    argsort_and_count,
    mix64,
    owners,
    concat_ranges,
)
from rulegauge.llm.key_index import KeyIndex
from rulegauge.llm.words import split_words

# Number of classes, and of slots per class. Half of the classes are reserved for frequent words.
WIDTH = 32
SLOTS = WIDTH * WIDTH
DEDICATED_SLOTS = SLOTS // 2

FACTORS = 2
NO_CONTEXT = 0

# Each feature has one row to predict the class and one row per class to predict the slot. Each slot
# has two features as the previous word (repeated or not) and one as the word before that.
SLOT_ROWS = 3 * SLOTS * (1 + WIDTH)

_HISTORY_LENGTH = 2
_TOKENS_PER_BATCH = 2048

# Token code layout, from low to high bits: position within the class, class, whether the previous
# word is a repeat, slot of the previous word, and slot of the word before that.
_WIDTH_BITS = WIDTH.bit_length() - 1
_SLOT_BITS = 2 * _WIDTH_BITS

# Precomputed for a full batch because NumPy is slow at broadcasting a short row.
_CELL_PAIRS = np.tile(np.arange(WIDTH // 2), _TOKENS_PER_BATCH)
_FIRST_CELLS = WIDTH * np.arange(_TOKENS_PER_BATCH)


@dataclass(frozen=True)
class Tokens:
    """A tokenized chunk of texts. `at` indexes the target tokens; the rest are start markers."""

    keys: np.ndarray
    shared_slots: np.ndarray
    at: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize each text into ASCII-lowercased words followed by an end token."""
        words = split_words(pc.ascii_lower(texts)).framed(_HISTORY_LENGTH)
        keys = words.hashes.view(np.int64)
        last_bytes = words.last_bytes
        suffix_classes = 2 * (last_bytes & (WIDTH // 4 - 1)) + (last_bytes >= ord("a"))
        slot_offsets = keys.astype(np.int16) & (WIDTH - 1)
        shared_slots = (
            DEDICATED_SLOTS + suffix_classes.astype(np.int16) * WIDTH + slot_offsets
        )
        sizes = words.sizes - _HISTORY_LENGTH
        return cls(
            keys,
            shared_slots,
            concat_ranges(words.bounds[:-1] + _HISTORY_LENGTH, sizes),
            sizes,
        )


def factor_outcomes(factor: int, codes: np.ndarray) -> np.ndarray:
    """Return each token's class (factor 0) or its position within the class (factor 1)."""
    return (codes if factor else codes >> _WIDTH_BITS) & (WIDTH - 1)


def branch_indices(factor: int, codes: np.ndarray) -> np.ndarray | int:
    """Return each token's offset into a feature's weight rows."""
    return 1 + factor_outcomes(0, codes) if factor else 0


def preceding_slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of the two words preceding each token, most recent first."""
    return (codes >> _SLOT_BITS + 1) & (SLOTS - 1), codes >> 2 * _SLOT_BITS + 1


def _slot_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices for each token's two preceding slots."""
    return (codes >> _SLOT_BITS) & (2 * SLOTS - 1), 2 * SLOTS + (
        codes >> 2 * _SLOT_BITS + 1
    )


def raw_row_keys(factor: int, codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the key of each token's context weight row. A context's rows have consecutive keys."""
    return contexts + branch_indices(factor, codes) if factor else contexts


def hashed_row_keys(factor: int, codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Hash `raw_row_keys` into uniformly distributed table keys."""
    return mix64(raw_row_keys(factor, codes, contexts).view(np.uint64)).view(np.int64)


def accumulate_expected_counts(
    sums: np.ndarray, rows: np.ndarray, expected: np.ndarray
) -> None:
    """Add each token's expected counts to its row of `sums`, for one `Softmax.odds` batch."""
    # View adjacent cells as one complex number to add both in a single operation.
    cell_indices = (rows * (WIDTH // 2)).repeat(WIDTH // 2)
    cell_indices += _CELL_PAIRS[: len(cell_indices)]
    np.add.at(
        sums.reshape(-1).view(np.complex64),
        cell_indices,
        expected.ravel().view(np.complex64),
    )


def _accumulate_gradient_terms(
    sums: np.ndarray, gains: np.ndarray, codes: np.ndarray, factor: int
) -> None:
    """Accumulate observed and expected counts for one branch. `codes` must be sorted.

    The odds given two features are the product of their gains, so matrix products yield the
    normalizers for all feature pairs and then each feature's expected counts over its tokens.
    """
    starts = np.flatnonzero(changes(codes >> _SLOT_BITS))
    outcomes = factor_outcomes(factor, codes)
    active_features = []
    pair_indices = 0
    for features in _slot_features(codes):
        observed = np.bincount(
            features * WIDTH + outcomes, minlength=gains.size
        ).reshape(-1, WIDTH)
        sums[0] += observed
        is_active = observed.any(axis=1)
        active_features.append(np.flatnonzero(is_active))
        pair_indices = pair_indices * len(active_features[-1]) + (
            is_active.cumsum() - 1
        ).take(features.take(starts))
    prev_gains, prev2_gains = (gains[features] for features in active_features)
    pair_matrix = prev_gains @ prev2_gains.T
    normalizers = pair_matrix.take(pair_indices)
    pair_matrix.fill(0)
    pair_matrix.put(pair_indices, np.diff(starts, append=len(codes)) / normalizers)
    sums[1, active_features[0]] += prev_gains * (pair_matrix @ prev2_gains)
    sums[1, active_features[1]] += prev2_gains * (pair_matrix.T @ prev_gains)


def scaled_step(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the gradient scaled by its curvature, as in iterative scaling.

    The gradient is first soft-thresholded to suppress sampling noise, so a row seen only once or
    twice stays at zero.
    """
    gradient = observed - expected
    threshold = 2 * np.sqrt(expected + 1)
    return np.log1p(
        (gradient - np.clip(gradient, -threshold, threshold)) / (expected + 2)
    )


def sparse_scaled_step(
    observed: np.ndarray, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the nonzero `scaled_step` entries for flat arrays."""
    # The noise threshold is always at least 2, and few cells have a larger gradient.
    indices = np.flatnonzero(np.abs(observed - expected) > 2)
    steps = scaled_step(observed.take(indices), expected.take(indices))
    return indices.compress(steps != 0), steps.compress(steps != 0)


# A gain matrix and each token's row index into it.
Feature = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Softmax:
    """A class-factored softmax over word slots.

    `frequent` holds the keys of words with dedicated slots, `mass` the count for each slot, and
    `weights` the rows for the preceding-slot features. When all weights are zero, a slot's
    probability is proportional to its mass.
    """

    frequent: np.ndarray
    mass: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Pickle without cached properties, which are faster to recompute than to transfer."""
        return Softmax, (self.frequent, self.mass, self.weights)

    @cached_property
    def _own_slots(self) -> KeyIndex:
        return KeyIndex(self.frequent)

    @cached_property
    def _gains(self) -> np.ndarray:
        """Gains indexed by branch and feature. Previous-word gains are scaled by outcome mass."""
        mass_by_class = self.mass.reshape(WIDTH, WIDTH).astype(np.float32)
        gains = np.exp(
            self.weights.reshape(-1, 1 + WIDTH, WIDTH).swapaxes(0, 1), order="C"
        )
        gains[:, : 2 * SLOTS] *= np.vstack([mass_by_class.sum(axis=1), mass_by_class])[
            :, None
        ]
        return gains

    def codes(self, tokens: Tokens) -> np.ndarray:
        """Bit-pack each token's slot and its two preceding slots into an integer code."""
        ranks = self._own_slots.find(tokens.keys).astype(np.int32)
        keys = tokens.keys
        slots = ranks - 1 + (ranks == 0) * (tokens.shared_slots.astype(np.int32) + 1)
        history = (slots[:-2] * SLOTS + slots[1:-1]) * 2 + (keys[1:-1] == keys[:-2])
        return (history * SLOTS + slots[2:]).take(tokens.at - 2)

    def encode(self, tokens: Tokens) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the token `codes` and three context keys per token.

        The contexts are the previous word, the word before that, and the pair. A word with a
        dedicated slot is already identified by the code, so it maps to `NO_CONTEXT`.
        """
        codes = self.codes(tokens)
        history_starts = tokens.at - 2
        prev_keys = tokens.keys[1:].take(history_starts)
        prev2_keys = mix64(tokens.keys.take(history_starts).view(np.uint64)).view(
            np.int64
        )
        pair_keys = prev_keys + prev2_keys
        for keys, slots in zip((prev_keys, prev2_keys), preceding_slots(codes)):
            keys *= slots >= DEDICATED_SLOTS
        return codes, (prev_keys, prev2_keys, pair_keys)

    def pairs(self, codes: np.ndarray, word_key_sums: np.ndarray) -> np.ndarray:
        """Rebuild the pair context of `encode` from the codes and the summed word contexts."""
        keys = np.pad(self.frequent, (0, SLOTS - len(self.frequent))).view(np.uint64)
        prev_slots, prev2_slots = preceding_slots(codes)
        return word_key_sums + (
            keys.take(prev_slots) + mix64(keys).take(prev2_slots)
        ).view(np.int64)

    def odds(
        self, factor: int, codes: np.ndarray, features: Sequence[Feature]
    ) -> Iterator:
        """Yield (token slice, unnormalized probabilities, normalizers) batches for one factor."""
        slot_gains = self._gains.reshape(-1, WIDTH)
        row_offsets = branch_indices(factor, codes) * self._gains.shape[1]
        prev_rows, prev2_rows = (
            (row_offsets + n).astype(np.int64) for n in _slot_features(codes)
        )
        for start in range(0, len(codes), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            odds = slot_gains.take(prev_rows[batch], axis=0)
            for gains, rows in [(slot_gains, prev2_rows), *features]:
                odds *= gains.take(rows[batch], axis=0)
            yield batch, odds, np.einsum("ij->i", odds)

    def ratios(
        self, codes: np.ndarray, features: Sequence[Sequence[Feature]]
    ) -> np.ndarray:
        """Return each token's slot probability / slot mass, given extra `features` per factor."""
        ratios = 1 / self.mass.take(codes & (SLOTS - 1))
        for factor in range(FACTORS):
            outcomes = factor_outcomes(factor, codes)
            for batch, odds, normalizers in self.odds(factor, codes, features[factor]):
                ratios[batch] *= (
                    odds.take(_FIRST_CELLS[: len(odds)] + outcomes[batch]) / normalizers
                )
        return ratios

    def log_ratios(
        self, codes: np.ndarray, features: Sequence[Sequence[Feature]]
    ) -> np.ndarray:
        """Return the log10 of `ratios`, for features that hold weights instead of gains."""
        gains = [
            [(np.exp(weights), rows) for weights, rows in factor_features]
            for factor_features in features
        ]
        return np.log10(self.ratios(codes, gains))

    def slot_scores(self, tokens: Tokens) -> np.ndarray:
        """Sum `log_ratios` per text, using only the preceding-slot features."""
        log_ratios = self.log_ratios(self.codes(tokens), [()] * FACTORS)
        return np.bincount(owners(tokens.sizes), log_ratios)

    def add_gradient(self, codes: np.ndarray, sums: np.ndarray) -> None:
        """Add the observed and expected terms of the log-likelihood gradient to `sums`.

        Each term has the same shape as the weights. Per-call overhead is high, so pass millions of
        tokens at a time.
        """
        sums_by_branch = np.moveaxis(sums.reshape(2, -1, 1 + WIDTH, WIDTH), 2, 0)
        codes = np.sort(codes)
        _accumulate_gradient_terms(sums_by_branch[0], self._gains[0], codes, factor=0)
        order, sizes = argsort_and_count(factor_outcomes(0, codes), WIDTH)
        for branch, indices in enumerate(np.split(order, sizes.cumsum()[:-1]), start=1):
            _accumulate_gradient_terms(
                sums_by_branch[branch],
                self._gains[branch],
                codes.take(indices),
                factor=1,
            )
