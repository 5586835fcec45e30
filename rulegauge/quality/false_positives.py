"""Break down the false positives in the daily redundancy scores by ad outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.days import partition_day
from rulegauge.functions.matches import filter_id
from rulegauge.operators import events
from rulegauge.operators.redundancy import get_filter_verdicts
from rulegauge.vocabulary import AD_KEY, FILTER_KEY

# In precedence order: a false positive is assigned the first category that applies to its ad.
_OUTCOME_CATEGORIES = [
    "rejected_later",
    "rejected_earlier",
    "rejected_otherwise",
    "cleared",
    "unreviewed",
]


def _summarize_ad_outcomes(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return `rejection_days` and a `refused` flag for each rejected or reviewed ad."""
    rejections = decisions.where(F.col("decision") == "reject").select(
        *AD_KEY,
        F.when(events.is_rejection(), partition_day()).alias("day"),
        F.lit(True).alias("refused"),
    )
    final_actions = events.select_final_actions(actions).select(
        *AD_KEY, events.ended_in("reject").alias("refused")
    )
    return (
        rejections.unionByName(final_actions, allowMissingColumns=True)
        .where(events.has_ad())
        .groupBy(AD_KEY)
        .agg(
            F.collect_set("day").alias("rejection_days"),
            F.max("refused").alias("refused"),
        )
    )


def false_positive_audit(
    verdicts: DataFrame, decisions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count each filter's false positives by the ad's eventual outcome.

    The scores consider only same-day rejections, so their false positives include ads that were
    rejected on another day, rejected in another way, or never reviewed.
    """
    day = F.col("partition_day")
    rejection_days = F.col("rejection_days")
    outcome = (
        F.when(F.array_contains(rejection_days, day), None)
        .when(F.array_max(rejection_days) > day, "rejected_later")
        .when(F.array_size(rejection_days) > 0, "rejected_earlier")
        .when(F.col("refused"), "rejected_otherwise")
        .when(~F.col("refused"), "cleared")
        .otherwise("unreviewed")
    )
    filter_verdicts = get_filter_verdicts(verdicts.dropna(subset="ad_id"))
    outcome_counts = (
        F.count_if(F.col("fate") == name).alias(name) for name in _OUTCOME_CATEGORIES
    )
    return (
        skew_safe_lookup(
            filter_verdicts, _summarize_ad_outcomes(decisions, actions), AD_KEY
        )
        .withColumn("fate", outcome)
        .dropna(subset="fate")
        .withColumn("filter_id", F.explode(F.transform("match_list", filter_id)))
        .groupBy(FILTER_KEY)
        .agg(F.count("*").alias("false_positives"), *outcome_counts)
    )
