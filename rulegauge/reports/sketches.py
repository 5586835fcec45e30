"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rulegauge.algorithms.baskets import explode_baskets
from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.days import (
    ALL_DAYS,
    DateRange,
    day_partition_columns,
    partition_day,
)
from rulegauge.functions.times import SECOND, elapsed
from rulegauge.operators.events import firings, has_ad
from rulegauge.operators.matches import explode_filters
from rulegauge.session import materialize, get_shuffle_partitions
from rulegauge.sources.schemas import LONG, columns
from rulegauge.sources.tables import Database, DayTable
from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS, FILTER_KEY

REACH_SKETCHES_SCHEMA = columns(
    *FILTER_KEY, ("firings", LONG), ("sketch", BinaryType()), *DAY_PARTITION_COLUMNS
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch and a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13

# Target number of signatures per block when a MinHash bucket's self-join is split across tasks.
_BUCKET_BLOCK_SIZE = 64


def write_reach_sketches(
    decisions: DataFrame, target: Database, days: DateRange = ALL_DAYS
) -> DayTable:
    """Write a HyperLogLog sketch of each filter's ads for each day in `days`."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ad_id"), _HLL_LG_CONFIG_K)
    daily_df = (
        firings(decisions.where(days.partitions() & has_ad()))
        .groupBy(*FILTER_KEY, "partition_day")
        .agg(F.count("*").alias("firings"), sketch.alias("sketch"))
    )
    table = DayTable(target, "filter_reach_sketches", REACH_SKETCHES_SCHEMA).ensure()
    table.replace_days(
        daily_df.withColumns(day_partition_columns(F.col("partition_day"))), days
    )
    return table


def estimate_filter_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each filter's distinct ads per day and trailing week from the stored sketches."""
    week_window = (
        Window.partitionBy(FILTER_KEY)
        .orderBy(F.unix_date(partition_day()))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        *FILTER_KEY,
        partition_day().alias("partition_day"),
        "firings",
        F.hll_sketch_estimate("sketch").alias("ads_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "ads_week"
        ),
    )


def estimate_latency_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate latency percentiles per filter, in seconds, with a rank error of 1 / `accuracy`."""
    latency_df = reviews.withColumn(
        "seconds", elapsed(F.col("trigger_at"), F.col("action_at"), SECOND)
    )
    quantiles = F.percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    estimates = (quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles))
    return (
        explode_filters(latency_df)
        .groupBy(FILTER_KEY)
        .agg(F.count("*").alias("reviews"), *estimates)
    )


def find_heavy_hitter_ads(verdicts: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find ads with at least 1 / `inverse_support` of the verdicts, without shuffling the rest.

    A Misra-Gries summary with 2 * `inverse_support` counters has no false negatives. Its size is
    fixed, so it is broadcast, and a second scan counts only those candidates.
    """
    ads = verdicts.where(has_ad()).select(F.struct(*AD_KEY).alias("ad"))
    frequent_items = ads.freqItems(["ad"], support=1 / (2 * inverse_support))
    candidates = F.broadcast(
        frequent_items.select(F.explode("ad_freqItems").alias("candidate"))
    )
    counts = (
        ads.join(candidates, F.col("ad") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("estimated_verdicts"))
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct("candidate.*", "estimated_verdicts")).alias(
            "candidates"
        ),
        F.sum("estimated_verdicts").alias("total_verdicts"),
    ).select(F.inline("candidates"), "total_verdicts")
    is_heavy_hitter = F.col("estimated_verdicts") * inverse_support >= F.col(
        "total_verdicts"
    )
    return counts_with_total.where(has_ad() & is_heavy_hitter)


def _compute_minhash_signatures(
    ads: DataFrame, min_ads: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Compute each filter's `ads` count, theta `sketch`, MinHash `signature` and LSH `buckets`."""
    minhash_cols = [f"min_{index}" for index in range(num_bands * rows_per_band)]
    return (
        explode_baskets(ads.withColumn("ad", F.xxhash64("ad_id")))
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("ads"),
            F.theta_sketch_agg("ad").alias("sketch"),
            *(
                F.expr(f"min(xxhash64('{name}', ad)) AS {name}")
                for name in minhash_cols
            ),
        )
        .where(F.col("ads") >= min_ads)
        .withColumn("signature", F.xxhash64(*minhash_cols))
        .withColumn(
            "buckets",
            F.array(
                *(F.xxhash64(*minhash_cols[i::num_bands]) for i in range(num_bands))
            ),
        )
        .drop(*minhash_cols)
    )


def _find_lsh_candidate_pairs(filters: DataFrame) -> DataFrame:
    """Find signature pairs `a` <= `b` that share a bucket, splitting large buckets across tasks."""
    bucket_key = ["site_code", "bucket"]
    exploded_bucket = F.explode("buckets").alias("bucket")
    members = filters.select("site_code", "signature", exploded_bucket).distinct()
    block_counts = members.groupBy(bucket_key).agg(
        F.ceil(F.count("*") / _BUCKET_BLOCK_SIZE).alias("blocks")
    )
    enriched_df = materialize(skew_safe_lookup(members, block_counts, bucket_key))
    num_partitions = get_shuffle_partitions(members.sparkSession)
    assigned_block = F.pmod("signature", "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left, right = (
        enriched_df.select(
            *bucket_key, F.col("signature").alias(side), block.alias("block")
        )
        for side, block in (("a", assigned_block), ("b", all_blocks))
    )
    join_key = [*bucket_key, "block"]
    pairs = left.repartition(num_partitions, *join_key).join(
        right.repartition(num_partitions, *join_key), join_key
    )
    return (
        pairs.where(F.col("a") <= F.col("b")).select("site_code", "a", "b").distinct()
    )


def find_similar_filters(
    ads: DataFrame,
    min_ads: int = 10,
    threshold: float = 0.65,
    num_bands: int = 16,
    rows_per_band: int = 4,
) -> DataFrame:
    """Find pairs of filters within a site that match nearly the same ads, using MinHash LSH.

    Filters are compared only if a band of their signatures is equal. With the defaults, a pair with
    Jaccard similarity 0.8 is missed 0.02% of the time. Signatures are deduplicated per bucket.
    Theta sketches then give the similarity: exactly for small filters, within 0.02 for large ones.
    """
    filters = materialize(
        _compute_minhash_signatures(ads, min_ads, num_bands, rows_per_band)
    )
    pairs = _find_lsh_candidate_pairs(filters)
    for side in "ab":
        summary = F.struct("filter_id", "ads").alias(f"of_{side}")
        signature_lookup = filters.select(
            "site_code", F.col("signature").alias(side), summary
        )
        pairs = skew_safe_lookup(pairs, signature_lookup, ["site_code", side], "inner")
    is_canonical_pair = (F.col("a") < F.col("b")) | (F.col("of_a") < F.col("of_b"))
    size_cols = "of_a.ads", "of_b.ads"
    pairs = pairs.where(
        is_canonical_pair & (F.least(*size_cols) >= threshold * F.greatest(*size_cols))
    ).select(
        "site_code",
        F.least("of_a", "of_b").alias("a"),
        F.greatest("of_a", "of_b").alias("b"),
    )
    for side in "ab":
        summary = F.struct("filter_id", "ads", "sketch").alias(f"of_{side}")
        sketch_lookup = filters.select(
            "site_code", F.struct("filter_id", "ads").alias(side), summary
        )
        pairs = skew_safe_lookup(pairs, sketch_lookup, ["site_code", side], "inner")

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("of_a.sketch", "of_b.sketch")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("of_a.sketch", "of_b.sketch"))
    scored_pairs = pairs.select(
        "site_code",
        *(F.col(f"of_{side}.filter_id").alias(f"filter_{side}") for side in "ab"),
        *(F.col(f"of_{side}.ads").alias(f"ads_{side}") for side in "ab"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"),
    )
    return scored_pairs.where(F.col("similarity") >= threshold)
