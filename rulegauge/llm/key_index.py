"""Looking up many 64-bit hashes at once, inside a task."""

from dataclasses import dataclass

import numpy as np

_MIN_BUCKETS = 1 << 14

# A key picks a word of its shard's filter by at most these low bits, and four bits by the next 24.
_FILTER_BITS = 22
_MIN_FILTER_WORDS = 64
_TWO_BIT_MASKS = np.bitwise_or.outer(1 << np.arange(64), 1 << np.arange(64)).ravel()


class KeyIndex:
    """Numbers distinct keys from one. Every other key gets zero.

    Hashes need no hashing again: their low bits pick a bucket, which mostly holds one key or none.
    Keys that find theirs taken make its number negative, and go to a smaller index by other bits.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        self._keys = np.append(0, keys)
        self._buckets = np.zeros(
            max(1 << (3 * len(keys)).bit_length(), _MIN_BUCKETS), np.int32
        )
        bucket = keys & (len(self._buckets) - 1)
        numbers = np.arange(1, len(self._keys))
        self._buckets[bucket] = numbers
        left = np.flatnonzero(self._buckets.take(bucket) != numbers)
        self._buckets[bucket[left]] = -self._buckets[bucket[left]]
        self._rest = KeyIndex(keys[left].byteswap()) if len(left) else None
        self._rest_numbers = np.append(0, left + 1)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        marked = self._buckets.take(keys & (len(self._buckets) - 1))
        numbers = np.abs(marked).astype(np.int64)
        is_found = self._keys.take(numbers) == keys
        numbers *= is_found
        (at,) = ((marked < 0) & ~is_found).nonzero()
        if len(at):
            numbers[at] = self._rest_numbers.take(
                self._rest.find(keys.take(at).byteswap())
            )
        return numbers


def _filter_bits(keys: np.ndarray) -> np.ndarray:
    first, second = (
        keys >> shift & 0xFFF for shift in (_FILTER_BITS, _FILTER_BITS + 12)
    )
    return _TWO_BIT_MASKS.take(first) | _TWO_BIT_MASKS.take(second)


@dataclass(frozen=True)
class ShardFilters:
    """A Bloom filter per shard of a table, as rows of 64-bit words. Each shard fills its own."""

    words: np.ndarray

    @staticmethod
    def width(keys: int, shards: int) -> int:
        """The words of a shard: up to 32 bits for each key, while all filters fit in 32 MB."""
        wanted = max(min(keys // 2, 1 << _FILTER_BITS) // shards, _MIN_FILTER_WORDS)
        return 1 << wanted.bit_length() - 1

    @staticmethod
    def row(keys: np.ndarray, width: int) -> np.ndarray:
        words = np.zeros(width, np.int64)
        np.bitwise_or.at(words, keys & (width - 1), _filter_bits(keys))
        return words

    def may_contain(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        width = self.words.shape[1]
        bits = _filter_bits(keys)
        return self.words.take(shard * width + (keys & (width - 1))) & bits == bits
