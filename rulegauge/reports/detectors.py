"""Reports comparing the filters as a whole with the other detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import partition_day
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.functions.payloads import decode_list, text_elements
from rulegauge.functions.statistics import cohen_kappa
from rulegauge.operators.events import (
    has_ad,
    is_from_filters,
    is_scorer_flag,
    mark_ever_rejected,
)
from rulegauge.vocabulary import AD_KEY


def _has_filter_matches() -> Column:
    return is_from_filters() & (F.array_size(decode_list(F.col("matches_json"))) > 0)


def scorer_agreement(verdicts: DataFrame) -> DataFrame:
    """Compute the filters vs. scorer contingency table of ads and Cohen's kappa per site and day."""
    ads = (
        verdicts.where(has_ad())
        .groupBy(*AD_KEY, partition_day().alias("partition_day"))
        .agg(
            F.max(_has_filter_matches().eqNullSafe(True)).alias("filters"),
            F.max(is_scorer_flag().eqNullSafe(True)).alias("scorer"),
        )
    )
    filter_flagged = F.col("filters")
    scorer_flagged = F.col("scorer")
    conditions = {
        "by_both": filter_flagged & scorer_flagged,
        "filters_only": filter_flagged & ~scorer_flagged,
        "scorer_only": ~filter_flagged & scorer_flagged,
        "by_neither": ~filter_flagged & ~scorer_flagged,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    contingency_table = ads.groupBy("site_code", "partition_day").agg(*counts)
    return contingency_table.withColumn("kappa", cohen_kappa(*conditions))


def detector_combinations(verdicts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count total and rejected ads by the exact set of detectors that ever flagged them."""
    ads = (
        verdicts.where(has_ad())
        .select(
            *AD_KEY,
            F.explode_outer(text_elements(F.col("rules_json"))).alias("detector")
        )
        .groupBy(AD_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_set("detector")), "+").alias(
                "detectors"
            )
        )
    )
    return (
        mark_ever_rejected(ads, decisions)
        .groupBy("site_code", "detectors")
        .agg(F.count("*").alias("ads"), F.count_if("rejected").alias("rejected_ads"))
        .withColumn("reject_rate", F.col("rejected_ads") / F.col("ads"))
    )


def filter_blind_spots(decisions: DataFrame) -> DataFrame:
    """Count rejected ads on which no filter ever fired, by rejection source and category.

    The redundancy scores are derived from hits, so they cannot show these false negatives.
    Every source forms a group, including null and the filters themselves.
    """
    has_filter_id = F.size(distinct_filter_ids(decode_list(F.col("matches_json")))) > 0
    triggers = decisions.where(has_ad() & is_from_filters() & has_filter_id)
    matched_ads = triggers.select(*AD_KEY, F.lit(True).alias("caught")).distinct()
    group_key = ["site_code", "source", "moderation_category"]
    return (
        decisions.where(has_ad() & (F.col("decision") == "reject"))
        .select("ad_id", *group_key)
        .distinct()
        .join(matched_ads, AD_KEY, "left")
        .groupBy(group_key)
        .agg(
            F.count("*").alias("rejected_ads"),
            F.count_if(F.isnull("caught")).alias("missed_ads"),
        )
        .withColumn("miss_rate", F.col("missed_ads") / F.col("rejected_ads"))
    )
