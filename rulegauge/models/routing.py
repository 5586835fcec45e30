"""Learn a short list of rules per site that automatically accept or reject queued ads.

A rule's condition tests a filter, the scorer's verdict, or both. It may reject or accept only if
the training reviews show with 95% confidence that moderators nearly always do the same. Greedy set
cover then selects the few eligible conditions that together cover the most reviews.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.cover import greedy_cover
from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.functions.statistics import wilson_interval
from rulegauge.operators.events import (
    ended_in,
    has_ad,
    is_scorer_flag,
    select_scorer_flags,
)
from rulegauge.session import materialize
from rulegauge.vocabulary import AD_KEY

_RULE_KEY = ["site_code", "condition"]
_FLAGGED = "the scorer has flagged the ad"
_PASSED = "the scorer has not flagged the ad"


def get_flags_by_arrival_day(verdicts: DataFrame) -> DataFrame:
    """Return the verdict log's flags. They lack timestamps, so `known_at` is the end of the day."""
    end_of_day = F.date_add("partition_day", 1).cast("timestamp_ntz")
    return select_scorer_flags(verdicts).select(*AD_KEY, end_of_day.alias("known_at"))


def get_flags_by_event_time(timed_verdicts: DataFrame) -> DataFrame:
    """Return the timed verdict feed's flags, using `received_at` as `known_at`."""
    return timed_verdicts.where(is_scorer_flag() & has_ad()).select(
        F.col("ad_id").cast("string"),
        "site_code",
        F.col("received_at").alias("known_at"),
    )


def aggregate_review_cases(
    reviews: DataFrame, flags: DataFrame, is_holdout: Column
) -> DataFrame:
    """Count reviews by site, filter set, `held_out`, and whether the ad was flagged (`scored`).

    Only flags known at trigger time count, since later ones would not be available to a rule.
    """
    first_flags = flags.groupBy(AD_KEY).agg(F.min("known_at").alias("known_at"))
    is_flagged = F.coalesce(F.col("known_at") <= F.col("trigger_at"), F.lit(False))
    with_flags = skew_safe_lookup(reviews, first_flags, AD_KEY).withColumn(
        "scored", is_flagged
    )
    cases = with_flags.withColumn("filters", distinct_filter_ids(F.col("match_list")))
    return materialize(
        cases.groupBy("site_code", "filters", "scored", is_holdout.alias("held_out"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(ended_in("reject")).alias("rejected"),
        )
        .withColumn("case_id", F.monotonically_increasing_id())
    )


def _explode_conditions(cases: DataFrame) -> DataFrame:
    """Explode each case into one row per `condition` that it matches."""
    scorer_condition = F.when(F.col("scored"), _FLAGGED).otherwise(_PASSED)

    def build_conditions(filter_id: Column) -> Column:
        filter_condition = F.concat(F.lit("filter "), filter_id, F.lit(" fires"))
        return F.array(
            filter_condition,
            F.concat(filter_condition, F.lit(" and "), scorer_condition),
        )

    conditions = F.array_append(
        F.flatten(F.transform("filters", build_conditions)), scorer_condition
    )
    return cases.withColumn("condition", F.explode(conditions))


def learn_rules(
    cases: DataFrame,
    max_rules: int = 10,
    reject_threshold: float = 0.8,
    accept_threshold: float = 0.1,
) -> DataFrame:
    """Learn each site's rules as `priority`, `condition` and `route`, with reject rules first."""
    case_conditions = _explode_conditions(cases.where(~F.col("held_out")))
    lower, upper = wilson_interval(F.sum("rejected"), F.sum("reviews"))
    route = F.when(lower >= reject_threshold, "reject").when(
        upper <= accept_threshold, "accept"
    )
    candidates = materialize(
        case_conditions.groupBy(_RULE_KEY)
        .agg(route.alias("route"))
        .dropna(subset="route")
    )
    baskets = (
        skew_safe_lookup(case_conditions, candidates, _RULE_KEY, "inner")
        .withColumnsRenamed({"case_id": "basket_id", "reviews": "ads"})
        .groupBy("site_code", "basket_id", "ads")
        .agg(F.sort_array(F.collect_set("condition")).alias("filters"))
    )
    selected = greedy_cover(baskets, percent=95).where(F.col("pick") <= max_rules)
    priority_window = Window.partitionBy("site_code").orderBy(
        F.col("route") != "reject", "pick"
    )
    rules = selected.withColumnRenamed("filter_id", "condition").join(
        candidates, _RULE_KEY
    )
    return rules.select(
        *_RULE_KEY, F.row_number().over(priority_window).alias("priority"), "route"
    )


def evaluate_rules(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Count reviews and errors per rule, assigning each review to its first matching rule.

    Each site ends with a fallback rule that routes unmatched ads to a moderator. `holdout_share`
    is the fraction of the site's holdout reviews assigned to the rule.
    """
    rule_cols = ["priority", "condition", "route"]
    first_match = F.min(F.when(F.isnotnull("priority"), F.struct(*rule_cols))).alias(
        "rule"
    )
    case_cols = ["site_code", "case_id", "held_out", "reviews", "rejected"]
    routed = (
        skew_safe_lookup(_explode_conditions(cases), rules, _RULE_KEY)
        .groupBy(case_cols)
        .agg(first_match)
    )
    # Include rules that are fully shadowed by higher-priority rules.
    routed = routed.select(*case_cols, "rule.*").unionByName(
        rules, allowMissingColumns=True
    )

    errors = F.when(F.col("route") == "accept", F.col("rejected"))
    errors = errors.when(
        F.col("route") == "reject", F.col("reviews") - F.col("rejected")
    )
    metrics = [
        F.zeroifnull(F.sum(F.when(F.col("held_out") == is_holdout, value))).alias(
            f"{split}_{name}"
        )
        for split, is_holdout in (("training", False), ("holdout", True))
        for name, value in (("reviews", F.col("reviews")), ("errors", errors))
    ]
    site_window = Window.partitionBy("site_code")
    site_holdout_total = F.sum("holdout_reviews").over(site_window)
    return (
        routed.groupBy("site_code", *rule_cols)
        .agg(*metrics)
        .fillna({"condition": "otherwise", "route": "review"})
        .withColumn(
            "priority",
            F.row_number().over(site_window.orderBy(F.asc_nulls_last("priority"))),
        )
        .withColumn(
            "holdout_share", F.try_divide("holdout_reviews", site_holdout_total)
        )
    )
