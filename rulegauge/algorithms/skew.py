"""Detect hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.session import get_shuffle_partitions

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.rulegauge.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of `df`, or None if there are none.

    Runs a Spark job to sample the key columns. An estimate is enough, as it only selects between
    two exact strategies. If there are too many hot keys to list, every key is treated as hot.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    max_keys = 4 * get_shuffle_partitions(df.sparkSession)
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    key_hash = f"xxhash64({', '.join(key)})"
    sample_counts = (
        df.select(*key)
        .sample(min_samples / threshold, seed=0)
        .groupBy(F.expr(key_hash))
        .count()
    )
    hot_keys = (
        sample_counts.where(F.col("count") >= min_samples)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    if len(hot_keys) > max_keys:
        return F.lit(True)
    return (
        F.expr(f"{key_hash} IN ({', '.join(str(row[0]) for row in hot_keys)})")
        if hot_keys
        else None
    )
