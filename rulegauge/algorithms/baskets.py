"""Market basket analysis of the overlap between filters.

A basket is the sorted array `filters` of the filter ids that fired on an ad. Many ads share a
basket, so the input has one row per site and distinct basket, with a `basket_id` and the weights
`ads` and `rejected_ads`. Cost therefore scales with the number of distinct baskets, not of ads.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.session import materialize, get_shuffle_partitions
from rulegauge.vocabulary import FILTER_KEY

WEIGHT_COLUMNS = ["ads", "rejected_ads"]

# Number of members of a single basket for which one task generates pairs.
_BLOCK_SIZE = 32


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in WEIGHT_COLUMNS]


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after a zero-based index."""
    return F.slice(array_col, F.col(index_col) + 2, F.array_size(array_col))


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode to one row per basket and `filter_id`, dropping the array to avoid copying it."""
    return baskets.withColumn("filter_id", F.explode("filters")).drop("filters")


def count_ads_per_filter(baskets: DataFrame) -> DataFrame:
    """Sum `ads` and `rejected_ads` for each filter."""
    return explode_baskets(baskets).groupBy(FILTER_KEY).agg(*_sums())


def find_equivalent_filters(baskets: DataFrame) -> DataFrame:
    """Map each filter to `twin_id`, the smallest filter id with exactly the same baskets.

    Basket sets are compared by 128-bit fingerprints to avoid collecting any set in a single task.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "basket_id")) for salt in ("first", "second")
    ]
    fingerprints = (
        explode_baskets(baskets)
        .groupBy(FILTER_KEY)
        .agg(F.struct(*hashes).alias("fingerprint"))
    )
    window = Window.partitionBy("site_code", "fingerprint")
    return fingerprints.select(
        *FILTER_KEY, F.min("filter_id").over(window).alias("twin_id")
    )


def restrict_to_filters(baskets: DataFrame, filters: DataFrame) -> DataFrame:
    """Keep only the given filters in each basket."""
    members = skew_safe_lookup(explode_baskets(baskets), filters, FILTER_KEY, "semi")
    filter_ids = F.sort_array(F.collect_list("filter_id")).alias("filters")
    return members.groupBy("site_code", "basket_id", *WEIGHT_COLUMNS).agg(filter_ids)


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Sum `ads` and `rejected_ads` for every pair `filter_a` < `filter_b` that shares a basket.

    A basket emits each pair at most once, and only pairs that appear in the result.
    Long baskets are first split into blocks, which are distributed across the cluster.
    """
    length = F.array_size("filters")
    block_starts = F.explode(F.sequence(F.lit(1), length, F.lit(_BLOCK_SIZE)))
    blocks = (
        baskets.where(length > _BLOCK_SIZE)
        .withColumn("start", block_starts)
        .withColumn("filters", F.slice("filters", F.col("start"), length))
    )
    left_filters = F.posexplode(F.slice("filters", 1, _BLOCK_SIZE)).alias(
        "index", "filter_a"
    )
    return (
        baskets.where(length <= _BLOCK_SIZE)
        .unionByName(
            _repartition_for_explode(blocks, "basket_id", "start").drop("start")
        )
        .select("*", left_filters)
        .withColumn("filter_b", F.explode(_slice_after("filters", "index")))
        .groupBy("site_code", "filter_a", "filter_b")
        .agg(*_sums())
    )


def _collect_member_blocks(members: DataFrame, *columns: str) -> DataFrame:
    """Collect the given columns of each basket's members into `heads`, with one row per block."""
    block = F.pmod(
        F.xxhash64("filter_id"), F.ceil(F.col("length") / _BLOCK_SIZE)
    ).alias("block")
    block_members = F.collect_list(F.struct("filter_id", *columns)).alias("heads")
    return members.groupBy("site_code", "basket_id", "ads", block).agg(block_members)


def _repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Spread rows across all shuffle partitions before an explode, even if the input is small."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key)


def _find_candidate_partners(
    baskets: DataFrame, percent: int, min_ads: int
) -> DataFrame:
    """Return each filter's `totals` and the `candidates` that pass prefix filtering.

    The prefix is the filter's shortest baskets, covering the ads a partner may miss plus a fifth
    of the rest. A candidate must match at least that fifth, so there are few candidates no matter
    how many filters co-occur. Filters with too few ads to be a partner are pruned first, and long
    baskets are split into blocks that are searched in parallel.
    """
    members = explode_baskets(baskets.withColumn("length", F.array_size("filters")))
    window = Window.partitionBy(FILTER_KEY)
    cumulative_ads = F.sum("ads").over(window.orderBy("length"))
    total_ads = F.sum("ads").over(window)
    is_prefix_complete = 500 * cumulative_ads >= (500 - 4 * percent) * total_ads
    prefixes = (
        members.groupBy(*FILTER_KEY, "length")
        .agg(*_sums())
        .withColumn(
            "prefix",
            F.when(is_prefix_complete, F.struct("length", cumulative_ads.alias("ads"))),
        )
        .groupBy(FILTER_KEY)
        .agg(F.min("prefix").alias("prefix"), F.struct(*_sums()).alias("totals"))
        .where(100 * F.col("totals.ads") >= percent * min_ads)
    )
    eligible = materialize(skew_safe_lookup(members, prefixes, FILTER_KEY, "inner"))
    filter_ads = F.col("totals.ads")
    prefix_members = eligible.where(
        (filter_ads >= min_ads) & (F.col("length") <= F.col("prefix.length"))
    )
    partner = F.struct(
        F.col("filter_id").alias("partner_id"), filter_ads.alias("partner_ads")
    )
    partners = eligible.groupBy("basket_id").agg(
        F.collect_list(partner).alias("partners")
    )
    blocks = _collect_member_blocks(prefix_members, "totals", "prefix").join(
        partners, "basket_id"
    )
    is_large_enough = 100 * F.col("partner_ads") >= percent * filter_ads
    missed_ads = F.col("prefix.ads") - F.sum("ads")
    return (
        _repartition_for_explode(blocks, "basket_id", "block")
        .select("site_code", "ads", "partners", F.inline("heads"))
        .select(*FILTER_KEY, "ads", "totals", "prefix", F.inline("partners"))
        .where(is_large_enough & (F.col("partner_id") != F.col("filter_id")))
        .groupBy(*FILTER_KEY, "totals", "prefix", "partner_id")
        .agg(
            (100 * missed_ads <= (100 - percent) * F.col("totals.ads")).alias(
                "possible"
            )
        )
        .where("possible")
        .groupBy(*FILTER_KEY, "totals")
        .agg(F.collect_list("partner_id").alias("candidates"))
    )


def find_covering_partners(
    baskets: DataFrame, percent: int, min_ads: int = 1
) -> DataFrame:
    """For each filter with at least `min_ads`, find partners sharing at least `percent` of its ads.

    This is an exact set-containment join using prefix filtering (Chaudhuri et al., ICDE 2006). A
    qualifying partner misses at most the remaining share of the filter's ads, so it must appear in
    any larger subset. Candidates are therefore generated only from a filter's shortest baskets.
    Longer baskets are only probed for those candidates and are never expanded into pairs.

    Returns the filter's `ads` and `rejected_ads`, `partner_id`, `shared_ads` and `shared_rejected`.
    """
    memberships = explode_baskets(baskets).select(
        "basket_id", F.col("filter_id").alias("partner_id")
    )
    candidates = skew_safe_lookup(
        explode_baskets(baskets),
        _find_candidate_partners(baskets, percent, min_ads),
        FILTER_KEY,
        "inner",
    )
    return (
        _repartition_for_explode(candidates, "basket_id", "filter_id")
        .withColumn("partner_id", F.explode("candidates"))
        .join(memberships, ["basket_id", "partner_id"], "semi")
        .groupBy(*FILTER_KEY, "totals", "partner_id")
        .agg(
            F.sum("ads").alias("shared_ads"),
            F.sum("rejected_ads").alias("shared_rejected"),
        )
        .where(100 * F.col("shared_ads") >= percent * F.col("totals.ads"))
        .select(*FILTER_KEY, "totals.*", "partner_id", "shared_ads", "shared_rejected")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_ads: int, min_percent: int, max_size: int
) -> DataFrame:
    """Find sets of 2 to `max_size` filters whose per-site support meets `min_ads` and `min_percent`.

    Itemsets grow by one id per level using projected baskets (Han et al., SIGMOD 2000): each
    frequent prefix keeps only the later ids that are frequent with it, and identical projections
    are merged. An id that is infrequent after a prefix is thus pruned, regardless of basket length.

    Returns `items`, its `ads` and `rejected_ads`, and `site_ads`, the site's total basket weight.
    """
    site_ads = baskets.groupBy("site_code").agg(F.sum("ads").alias("site_ads"))
    ads = F.col("ads")
    is_frequent = (ads >= min_ads) & (100 * ads >= min_percent * F.col("site_ads"))
    prefix_key = ["site_code", "site_ads", "items"]
    projected = skew_safe_lookup(baskets, site_ads, ["site_code"], "inner").withColumn(
        "items", F.array().cast("array<string>")
    )
    levels = []
    for size in range(1, max_size + 1):
        extensions = (
            explode_baskets(projected).groupBy(*prefix_key, "filter_id").agg(*_sums())
        )
        frequent = materialize(extensions.where(is_frequent))
        levels.append(frequent)
        if size == max_size or frequent.isEmpty():
            break
        frequent_ids = frequent.groupBy(prefix_key).agg(
            F.collect_list("filter_id").alias("viable")
        )
        projected = materialize(
            skew_safe_lookup(projected, frequent_ids, prefix_key, "inner")
            .withColumn("filters", F.array_intersect("filters", "viable"))
            .select("*", F.posexplode("filters").alias("index", "filter_id"))
            .withColumns(
                {
                    "items": F.array_append("items", F.col("filter_id")),
                    "filters": _slice_after("filters", "index"),
                }
            )
            .where(F.array_size("filters") > 0)
            .groupBy(*prefix_key, "filters")
            .agg(*_sums())
        )
    itemsets = reduce(DataFrame.unionByName, levels).where(F.array_size("items") > 0)
    return itemsets.withColumn(
        "items", F.array_append("items", F.col("filter_id"))
    ).drop("filter_id")
