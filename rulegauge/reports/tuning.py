"""Reports on which filters to tighten, promote or retire, based on moderator decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.timeline import Timeline, aggregate_preceding
from rulegauge.functions.matches import distinct_filter_ids, distinct_filter_versions
from rulegauge.functions.statistics import two_proportion_z, wilson_interval
from rulegauge.operators.attribution import count_reviews_by_filter
from rulegauge.operators.events import ended_in, firings, has_ad, is_auto_reject
from rulegauge.operators.matches import explode_filters
from rulegauge.session import materialize
from rulegauge.vocabulary import AD_KEY, FILTER_KEY, VERSION_KEY


def filter_tuning_advice(
    reviews: DataFrame, autoreject_threshold: float = 0.8, retire_threshold: float = 0.1
) -> DataFrame:
    """Recommend an action for each filter from the 95% confidence interval of its reject rate."""
    lower, upper = wilson_interval(F.col("rejected"), F.col("reviews"))
    advice = (
        F.when(lower >= autoreject_threshold, "autoreject")
        .when(upper <= retire_threshold, "retire")
        .otherwise("keep")
    )
    return count_reviews_by_filter(reviews).select(
        *FILTER_KEY,
        "reviews",
        "rejected",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        advice.alias("advice"),
    )


def noisiest_filters(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's `top_n` filters by false positives (reviews that ended in acceptance).

    Each wasted review is attributed equally to the filters that fired together.
    """
    filter_set_counts = reviews.groupBy(
        "site_code", distinct_filter_ids(F.col("match_list")).alias("filters")
    ).agg(
        F.count("*").alias("reviews"), F.count_if(ended_in("accept")).alias("accepted")
    )
    filter_counts = (
        filter_set_counts.withColumn(
            "filter_id", F.explode(F.coalesce("filters", F.array()))
        )
        .groupBy(FILTER_KEY)
        .agg(
            F.sum("reviews").alias("reviews"),
            F.sum("accepted").alias("accepted"),
            F.sum(F.col("accepted") / F.array_size("filters")).alias("wasted_reviews"),
        )
        .where(F.col("accepted") > 0)
    )
    site_window = Window.partitionBy("site_code")
    ranked_df = filter_counts.select(
        *FILTER_KEY,
        F.row_number()
        .over(site_window.orderBy(F.desc("accepted"), "filter_id"))
        .alias("place"),
        "reviews",
        "accepted",
        "wasted_reviews",
        (F.col("wasted_reviews") / F.sum("wasted_reviews").over(site_window)).alias(
            "waste_share"
        ),
    )
    return ranked_df.where(F.col("place") <= top_n)


def filter_queue_costs(reviews: DataFrame) -> DataFrame:
    """Compute each filter's wait-time cost in both queues, to help choose between them.

    Premoderation holds an ad back, which delays good ads. Postmoderation leaves it online, which
    exposes buyers to bad ads. A wait ends at its first review, so later reviews of the same
    trigger count toward `reviews` but add no cost.
    """
    first_review = F.min(
        F.struct("action_at", "moderator_decision", "latency_min")
    ).alias("first")
    waits = (
        reviews.groupBy(*AD_KEY, "trigger_at", "filter_decision", "match_list")
        .agg(first_review, F.count("*").alias("reviews"))
        .select("*", "first.*")
    )
    is_premoderated = F.col("filter_decision") == "premoderate"
    cost_conditions = {
        "delayed": is_premoderated & ~ended_in("reject"),
        "exposed": ~is_premoderated & ended_in("reject"),
    }
    agg_exprs = [F.sum("reviews").alias("reviews")]
    for name, condition in cost_conditions.items():
        minutes = F.when(condition, F.col("latency_min")).otherwise(0)
        agg_exprs += [
            F.count_if(condition).alias(name),
            F.sum(minutes).alias(f"{name}_minutes"),
        ]
    return explode_filters(waits).groupBy(FILTER_KEY).agg(*agg_exprs)


def filter_version_comparison(reviews: DataFrame) -> DataFrame:
    """Compare each version's reject rate with the previously reviewed version's using a z-test."""
    versions = (
        reviews.select("*", F.inline(distinct_filter_versions(F.col("match_list"))))
        .groupBy(VERSION_KEY)
        .agg(
            F.min("trigger_at").alias("since"),
            F.count("*").alias("reviews"),
            F.count_if(ended_in("reject")).alias("rejected"),
        )
    )
    version_window = Window.partitionBy(FILTER_KEY).orderBy("since", "filter_version")
    previous = F.lag(F.struct("filter_version", "reviews", "rejected")).over(
        version_window
    )
    current_counts = F.col("rejected"), F.col("reviews")
    previous_counts = F.col("previous.rejected"), F.col("previous.reviews")
    return (
        versions.withColumn("previous", previous)
        .where(F.isnotnull("previous"))
        .select(
            *VERSION_KEY,
            F.col("previous.filter_version").alias("previous_version"),
            "reviews",
            F.col("previous.reviews").alias("previous_reviews"),
            F.try_divide(*current_counts).alias("reject_rate"),
            F.try_divide(*previous_counts).alias("previous_rate"),
            two_proportion_z(*current_counts, *previous_counts).alias("z_score"),
        )
    )


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Count, per filter, reviews of ads accepted for the same filters in their previous review."""
    review_cols = ["moderator_decision", "trigger_at", "filters"]
    reviews_with_filters = reviews.withColumn(
        "filters", distinct_filter_ids(F.col("match_list"))
    )
    reviews_with_previous = Timeline(
        AD_KEY, ["action_at"], [F.first(name).alias(name) for name in review_cols]
    ).scan(
        materialize(reviews_with_filters.select(*AD_KEY, "action_at", *review_cols)),
        previous=aggregate_preceding(F.max, F.struct("action_at", *review_cols)),
    )
    is_repeat = (
        (F.col("previous.moderator_decision") == "accept")
        & (F.col("previous.trigger_at") != F.col("trigger_at"))
        & (F.col("previous.filters") == F.col("filters"))
    )
    return (
        reviews_with_previous.withColumn("is_repeat", is_repeat)
        .withColumn("filter_id", F.explode("filters"))
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("is_repeat").alias("repeats"),
            F.count_if(F.col("is_repeat") & ended_in("reject")).alias(
                "repeats_rejected"
            ),
        )
        .withColumn("repeat_share", F.col("repeats") / F.col("reviews"))
    )


def autoreject_audit_sample(decisions: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return a deterministic, uniform sample of each filter's auto-rejected ads, which skip review.

    Selects the ads with the lowest SHA-256 `draw`; `weight` scales the sample to the population.
    """
    ads = (
        firings(decisions)
        .where(is_auto_reject() & has_ad())
        .select(*FILTER_KEY, "ad_id")
        .distinct()
    )
    sample_df = (
        ads.withColumn("draw", F.sha2(F.concat_ws("|", *FILTER_KEY, "ad_id"), 256))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(FILTER_KEY).orderBy("draw"))
        )
        .where(F.col("place") <= sample_size)
        .drop("place")
    )
    totals = ads.groupBy(FILTER_KEY).agg(F.count("*").alias("candidates"))
    weight = F.col("candidates") / F.least("candidates", F.lit(sample_size))
    return sample_df.join(totals, FILTER_KEY).withColumn("weight", weight)
