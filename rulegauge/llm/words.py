"""Vectorized conversion of texts to arrays of 64-bit word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Words and word n-grams are treated as equal when their hashes match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulegauge.llm.arrays import sizes_to_offsets, mix64, concat_ranges

# Sentinel hashes that mark the beginning and end of a text.
BEGIN, END = mix64(np.array([1, 2], np.uint64))

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text `i` spans `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    last_bytes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def framed(self, left_padding: int) -> "Words":
        """Pad each text with `left_padding` leading `BEGIN` sentinels and one trailing `END`."""
        bounds = sizes_to_offsets(self.sizes + left_padding + 1)
        positions = concat_ranges(bounds[:-1] + left_padding, self.sizes)
        hashes = np.full(bounds[-1], BEGIN)
        last_bytes = np.zeros(bounds[-1], np.uint8)
        hashes[positions], last_bytes[positions] = self.hashes, self.last_bytes
        hashes[bounds[1:] - 1] = END
        return Words(hashes, last_bytes, bounds)


def _hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices of `data` in 8-byte chunks. Needs at least 7 bytes after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = np.maximum(64 - 8 * remaining, 0).view(np.uint64)
        return mix64(
            (uint64_view[offsets] << unused_bits) + remaining.view(np.uint64) * _BASE
        )

    hashes = hash_chunk(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunk(
            starts[word_indices] + chunk_offsets, sizes[word_indices] - chunk_offsets
        ),
    )
    return hashes


def split_words(texts: pa.Array) -> Words:
    """Split Arrow strings into words and hash them. A null text has no words."""
    spaced = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets = sizes_to_offsets(pc.binary_length(spaced).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[:-8] = np.frombuffer(spaced.buffers()[2] or b"", np.uint8, offsets[-1])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes = _hash_bytes(data, starts, ends - starts)
    return Words(hashes, data[ends - 1], np.searchsorted(starts, offsets))


class RunHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(len(hashes) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def every(self, size: int) -> np.ndarray:
        """Hash every full sliding window of `size` words."""
        return self.between(slice(None, -size), slice(size, None))
