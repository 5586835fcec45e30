import numpy as np
import pytest

from rulegauge.llm.arrays import mix64, unmix64
from rulegauge.llm.key_index import KeyIndex, ShardFilters

HASHES = mix64(np.arange(40_000, dtype=np.uint64)).view(np.int64)


def test_unmix64_inverts_mix64():
    assert np.array_equal(unmix64(mix64(HASHES.view(np.uint64))).view(np.int64), HASHES)


@pytest.mark.parametrize(
    "keys", [HASHES[:0], HASHES[::2], HASHES[1::2], HASHES[1:500] << 20]
)
def test_key_lookup_is_exact_with_or_without_bucket_collisions(keys):
    lookup_keys = np.concatenate([HASHES, HASHES << 20])
    positions = {key: n for n, key in enumerate(keys.tolist(), start=1)}
    assert KeyIndex(keys).find(lookup_keys).tolist() == [
        positions.get(key, 0) for key in lookup_keys.tolist()
    ]


def test_shard_filters_have_no_false_negatives_and_few_false_positives():
    shard_ids = np.arange(len(HASHES)) % 3
    width = ShardFilters.width(len(HASHES), 3)
    rows = [ShardFilters.row(HASHES[shard_ids == n], width) for n in range(3)]
    filters = ShardFilters(np.stack(rows))
    assert filters.may_contain(shard_ids, HASHES).all()
    assert filters.may_contain((shard_ids + 1) % 3, HASHES).mean() < 0.01
