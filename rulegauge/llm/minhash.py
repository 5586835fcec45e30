"""Word shingling, MinHash signatures and locality-sensitive hashing (LSH) banding."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rulegauge.llm.arrays import sizes_to_offsets, mix64, concat_ranges, to_lists
from rulegauge.llm.words import RunHasher, Words

# Mask for the low bits of a band key, which store the band index.
BAND_MASK = 63


@dataclass(frozen=True)
class ShingleSets:
    """Non-empty sets of shingle hashes, concatenated into a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> "ShingleSets":
        """Shingle non-empty word ranges. A range shorter than `width` words yields one shingle."""
        sizes = np.maximum(ends - starts - width + 1, 1)
        shingle_starts = concat_ranges(starts, sizes)
        shingle_ends = np.minimum(shingle_starts + width, np.repeat(ends, sizes))
        values = RunHasher(words.hashes).between(shingle_starts, shingle_ends)
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        unique_mask = values != np.roll(values, 1)
        unique_mask[offsets[:-1]] = True
        return cls(
            values[unique_mask],
            np.add.reduceat(unique_mask, offsets[:-1], dtype=np.int64),
        )

    def digests(self) -> np.ndarray:
        """Return a 64-bit digest of each set. Identical sets have the same digest."""
        return mix64(
            np.add.reduceat(self.values, sizes_to_offsets(self.sizes)[:-1])
        ).view(np.int64)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute MinHash signatures using `num_hashes` fixed permutations, one row per set."""
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        values = self.values.astype(np.uint32)
        starts = sizes_to_offsets(self.sizes)[:-1]
        return np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
        )

    def to_arrow(self) -> pa.ListArray:
        return to_lists(self.values.view(np.int64), self.sizes)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, num_hashes: int) -> "Banding":
        """Find the most selective banding within `num_hashes` reaching `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(num_hashes, 0, -1):
            for bands in range(1, min(num_hashes // rows, BAND_MASK) + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{num_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, signatures: np.ndarray) -> pa.ListArray:
        """Return one LSH bucket key per band for each signature."""
        banded = signatures[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = np.zeros(banded.shape[:2], np.uint64)
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        keys = (keys.view(np.int64) & ~BAND_MASK) | np.arange(self.bands)
        return to_lists(keys.ravel(), np.full(len(keys), self.bands))
