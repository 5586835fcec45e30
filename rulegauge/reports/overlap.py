"""Redundancy between filters: overlap, subsumption, set cover and duplicate rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms import baskets as overlaps
from rulegauge.algorithms.components import connected_components
from rulegauge.algorithms.cover import greedy_cover
from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.matches import distinct_filter_ids, full_body, pieces
from rulegauge.functions.payloads import decode_list
from rulegauge.operators.events import (
    has_ad,
    is_from_filters,
    is_rejection,
    count_match_texts,
    select_scorer_flags,
)
from rulegauge.operators.matches import parse_match_fields
from rulegauge.session import materialize
from rulegauge.vocabulary import AD_KEY, FILTER_KEY


def build_ad_baskets(decisions: DataFrame) -> DataFrame:
    """Collect the `filters` that ever fired on each triggered or rejected ad, with a `rejected` flag.

    Basket size is bounded by the site's number of filters, however many rows the ad has.
    """
    filter_ids = distinct_filter_ids(
        decode_list(F.when(is_from_filters(), F.col("matches_json")))
    )
    return (
        decisions.where(has_ad() & (is_from_filters() | is_rejection()))
        .withColumn("filter_id", F.explode_outer(filter_ids))
        .groupBy(AD_KEY)
        .agg(
            F.sort_array(F.collect_set("filter_id")).alias("filters"),
            F.max(is_rejection().eqNullSafe(True)).alias("rejected"),
        )
    )


def build_weighted_baskets(ads: DataFrame) -> DataFrame:
    """Deduplicate the non-empty baskets from `build_ad_baskets`, weighting each by its ad counts.

    The result is materialized for reuse in later passes.
    """
    return materialize(
        ads.where(F.array_size("filters") > 0)
        .groupBy("site_code", "filters")
        .agg(F.count("*").alias("ads"), F.count_if("rejected").alias("rejected_ads"))
        .withColumn("basket_id", F.monotonically_increasing_id())
    )


def _with_filter_ad_count(
    df: DataFrame, baskets: DataFrame, filter_column: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the number of ads matched by the filter in `filter_column`."""
    ad_counts = overlaps.count_ads_per_filter(baskets).select(
        "site_code",
        F.col("filter_id").alias(filter_column),
        F.col("ads").alias(output_column),
    )
    return skew_safe_lookup(df, ad_counts, ["site_code", filter_column])


def filter_overlap_pairs(ads: DataFrame) -> DataFrame:
    """Compute shared ad counts and Jaccard similarity for each site's overlapping filter pairs."""
    baskets = build_weighted_baskets(ads)
    pairs = _with_filter_ad_count(
        overlaps.count_co_occurrences(baskets), baskets, "filter_a", "ads_a"
    )
    return _with_filter_ad_count(pairs, baskets, "filter_b", "ads_b").select(
        "site_code",
        "filter_a",
        "filter_b",
        "ads_a",
        "ads_b",
        F.col("ads").alias("shared_ads"),
        F.col("rejected_ads").alias("shared_rejected"),
        (F.col("ads") / (F.col("ads_a") + F.col("ads_b") - F.col("ads"))).alias(
            "jaccard"
        ),
    )


def subsumed_filters(
    ads: DataFrame, min_overlap_pct: int = 95, min_ads: int = 10
) -> DataFrame:
    """Find filters that share at least `min_overlap_pct` of their ads with a single other filter.

    `missed_rejected` counts the rejected ads that the covering filter alone would miss.
    """
    baskets = build_weighted_baskets(ads)
    rank_window = Window.partitionBy(FILTER_KEY).orderBy(
        F.desc("shared_ads"), "partner_id"
    )
    top_partners = (
        overlaps.find_covering_partners(baskets, min_overlap_pct, min_ads)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
    )
    return _with_filter_ad_count(
        top_partners, baskets, "partner_id", "partner_ads"
    ).select(
        *FILTER_KEY,
        F.col("partner_id").alias("covered_by"),
        "ads",
        "shared_ads",
        (F.col("rejected_ads") - F.col("shared_rejected")).alias("missed_rejected"),
        (100 * F.col("shared_ads") >= min_overlap_pct * F.col("partner_ads")).alias(
            "mutual"
        ),
    )


def _build_similarity_edges(baskets: DataFrame, min_jaccard_pct: int) -> DataFrame:
    """Return filter pairs (`a`, `b`) with a Jaccard similarity of at least `min_jaccard_pct`.

    A similarity of t implies that the larger filter covers at least 2t / (1 + t) of the smaller
    filter's ads.
    """
    candidates = overlaps.find_covering_partners(
        baskets, 200 * min_jaccard_pct // (100 + min_jaccard_pct)
    )
    candidates = _with_filter_ad_count(candidates, baskets, "partner_id", "partner_ads")
    union_size = F.col("ads") + F.col("partner_ads") - F.col("shared_ads")
    return candidates.where(
        100 * F.col("shared_ads") >= min_jaccard_pct * union_size
    ).select("site_code", F.col("filter_id").alias("a"), F.col("partner_id").alias("b"))


def redundant_filter_groups(ads: DataFrame, min_jaccard_pct: int = 50) -> DataFrame:
    """Find connected components of filters with a Jaccard similarity of at least `min_jaccard_pct`.

    Filters with identical ad sets, such as the one-off ids in a single long match list, are
    deduplicated to one representative before comparison.
    """
    baskets = build_weighted_baskets(ads)
    filters = materialize(overlaps.find_equivalent_filters(baskets))
    representatives = filters.where(F.col("filter_id") == F.col("twin_id"))
    edges = _build_similarity_edges(
        materialize(overlaps.restrict_to_filters(baskets, representatives)),
        min_jaccard_pct,
    )
    components = connected_components(edges)
    with_roots = skew_safe_lookup(
        filters,
        components.withColumnRenamed("node", "twin_id"),
        ["site_code", "twin_id"],
    )
    filter_groups = with_roots.select(
        *FILTER_KEY, F.coalesce("root", "twin_id").alias("group_id")
    )

    group_key = ["site_code", "group_id"]
    group_baskets = skew_safe_lookup(
        overlaps.explode_baskets(baskets), filter_groups, FILTER_KEY
    ).select(*group_key, "basket_id", "ads")
    group_ad_counts = (
        group_baskets.distinct().groupBy(group_key).agg(F.sum("ads").alias("group_ads"))
    )
    with_group_size = filter_groups.withColumn(
        "group_size", F.count("*").over(Window.partitionBy(group_key))
    )
    return skew_safe_lookup(with_group_size, group_ad_counts, group_key)


def frequent_filter_sets(
    ads: DataFrame, min_ads: int = 10, min_support_pct: int = 1, max_size: int = 5
) -> DataFrame:
    """Find frequent itemsets of filters that match the same ads, with support and reject rate."""
    return overlaps.find_frequent_itemsets(
        build_weighted_baskets(ads), min_ads, min_support_pct, max_size
    ).select(
        "site_code",
        F.array_join("items", "|").alias("filter_ids"),
        F.array_size("items").alias("set_size"),
        "ads",
        (F.col("ads") / F.col("site_ads")).alias("support"),
        (F.col("rejected_ads") / F.col("ads")).alias("reject_rate"),
    )


def minimal_filter_cover(ads: DataFrame, target_pct: int = 95) -> DataFrame:
    """Select filters by greedy set cover to reach `target_pct` of each site's matched rejected ads."""
    return greedy_cover(
        build_weighted_baskets(ads.where("rejected")), target_pct
    ).select(
        "site_code",
        "pick",
        "filter_id",
        "new_ads",
        (F.col("covered_ads") / F.col("site_ads")).alias("covered_share"),
    )


def filter_unique_catches(ads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the rejected ads matched by each filter alone, and the subset no scorer flagged."""
    scorer_flags = (
        select_scorer_flags(verdicts)
        .select(*AD_KEY, F.lit(True).alias("flagged"))
        .distinct()
    )
    is_sole_detection = F.col("rejected") & (F.array_size("filters") == 1)
    # Count each ad once in its site total: under its first filter, or a null id if it has none.
    is_first_ad_row = F.zeroifnull("index") == 0
    counts = (
        ads.join(scorer_flags, AD_KEY, "left")
        .select("*", F.posexplode_outer("filters").alias("index", "filter_id"))
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("ads"),
            F.count_if("rejected").alias("rejected_ads"),
            F.count_if(is_sole_detection).alias("sole_catches"),
            F.count_if(is_sole_detection & F.isnull("flagged")).alias("sole_unflagged"),
            F.count_if(F.col("rejected") & is_first_ad_row).alias("for_site"),
        )
    )
    site_rejected_count = F.sum("for_site").over(Window.partitionBy("site_code"))
    with_recall = counts.withColumn(
        "site_recall", F.try_divide("rejected_ads", site_rejected_count)
    )
    return with_recall.dropna(subset="filter_id").drop("for_site")


def duplicate_filter_bodies(decisions: DataFrame) -> DataFrame:
    """Find rule bodies duplicated across filter ids, after normalizing case and whitespace."""
    matches = parse_match_fields(
        count_match_texts(decisions).dropna(subset="site_code")
    )
    normalized_body = F.regexp_replace(F.lower("body"), r"[ \t\r\n]+", " ")
    groups = (
        matches.withColumn("body", full_body(pieces(F.col("match_text"))))
        .groupBy(F.trim(normalized_body).alias("body_key"))
        .agg(
            F.sort_array(F.collect_set("filter_id")).alias("filter_ids"),
            F.count_distinct("site_code").alias("sites"),
            F.count_distinct("body").alias("spellings"),
            F.sum("occurrences").alias("match_count"),
        )
    )
    return groups.where((F.col("body_key") != "") & (F.array_size("filter_ids") > 1))
