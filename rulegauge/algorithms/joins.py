"""Join helpers that handle key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows (short keys and numbers) to broadcast.
BROADCAST_ROWS = 500_000

_LOOKUP_KEY = "_lookup_key"


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df`, which may be heavily skewed on the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A side that was just aggregated by the join key does not: it reuses the aggregation's
    shuffle, leaving the hot key in one task. Wrapping the join key in a struct column forces a
    separate shuffle on both sides. Key fields are compared with null-safe equality.
    """
    struct_key = F.struct(*key)
    keyed_lookup = lookup_df.withColumn(_LOOKUP_KEY, struct_key).drop(*key)
    return (
        df.withColumn(_LOOKUP_KEY, struct_key)
        .join(keyed_lookup, _LOOKUP_KEY, how)
        .drop(_LOOKUP_KEY)
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow `df` if `row_count` is within the limit; otherwise leave it to shuffle."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def hint_hash_join(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a hash join on a narrow, unique-keyed `df` to avoid sorting or buffering the other side."""
    return df.hint("broadcast" if row_count <= BROADCAST_ROWS else "shuffle_hash")
