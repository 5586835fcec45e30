"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that require unique ids.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `content_col` is
    kept (nulls sort lowest), with ties broken by the other columns. Keys are usually unique, so a
    job on the key column alone checks that first and avoids shuffling full rows if they are.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where(F.col("count") > 1).count() == 0:
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
    return df.groupBy(key).agg(max_row.alias("winner")).select("winner.*")


def counted(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and mark it for a broadcast join if it is small."""
    return broadcast_if_small(df, df.count())


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the aggregated `agg_df` to `df`, which may be heavily skewed on the integer `key`.

    Recomputing the join key forces a separate shuffle of `agg_df`. Without it, adaptive query
    execution (AQE) would not split the skewed partition.
    """
    return df.join(agg_df.withColumn(key, F.col(key).bitwiseXOR(0)), key, how)


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the common prefix of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
