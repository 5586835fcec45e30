"""Per-filter models: smoothed reject rates, rejection strength and behaviour clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.baskets import explode_baskets
from rulegauge.algorithms.joins import broadcast_if_small, skew_safe_lookup
from rulegauge.algorithms.kmeans import fit_best_centres, nearest_centre
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.operators.attribution import count_reviews_by_filter
from rulegauge.operators.events import ended_in
from rulegauge.session import materialize
from rulegauge.vocabulary import FILTER_KEY

# A site's fitted prior is unusable if its variance or weight is below this threshold.
_EPSILON = 1e-6

_RANDOM_STARTS = 3


def smoothed_reject_rates(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Shrink each filter's reject rate toward a per-site beta prior (empirical Bayes).

    The prior is fitted by the method of moments to filters with at least `min_reviews` reviews.
    Sites without a usable fit fall back to the uniform prior.
    """
    site_window = Window.partitionBy("site_code")
    eligible_rate = F.when(
        F.col("reviews") >= min_reviews, F.col("rejected") / F.col("reviews")
    )
    moments = count_reviews_by_filter(reviews).withColumns(
        {
            "mean": F.avg(eligible_rate).over(site_window),
            "variance": F.var_pop(eligible_rate).over(site_window),
        }
    )
    mean, variance = F.col("mean"), F.col("variance")
    fitted_weight = F.try_divide(mean * (1 - mean), variance) - 1
    has_valid_prior = (variance >= _EPSILON) & (fitted_weight >= _EPSILON)
    prior_mean = F.when(has_valid_prior, mean).otherwise(0.5)
    prior_weight = F.when(has_valid_prior, fitted_weight).otherwise(2.0)
    smoothed = (F.col("rejected") + prior_mean * prior_weight) / (
        F.col("reviews") + prior_weight
    )
    return moments.select(
        *FILTER_KEY,
        "reviews",
        "rejected",
        prior_mean.alias("prior_mean"),
        prior_weight.alias("prior_weight"),
        smoothed.alias("smoothed_rate"),
    )


def filter_rejection_strength(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each filter's probability of causing a rejection with a noisy-OR model.

    A filter that merely co-occurs with strong filters scores far below its raw reject rate. The
    expectation-maximisation iterations run over distinct filter sets, not individual reviews.
    """
    filter_sets = materialize(
        reviews.groupBy(
            "site_code", distinct_filter_ids(F.col("match_list")).alias("filters")
        )
        .agg(
            F.count("*").alias("set_reviews"),
            F.count_if(ended_in("reject")).alias("set_rejects"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    totals = materialize(
        explode_baskets(filter_sets)
        .groupBy(FILTER_KEY)
        .agg(
            F.sum("set_reviews").alias("reviews"),
            F.sum("set_rejects").alias("rejected"),
        )
    )
    filter_count = totals.count()
    rejected_set_filters = explode_baskets(filter_sets.where(F.col("set_rejects") > 0))
    set_reject_prob = 1 - F.product(1 - F.col("strength")).over(
        Window.partitionBy("set_id")
    )
    credit = F.col("set_rejects") * F.least(
        F.col("strength") / set_reject_prob, F.lit(1.0)
    )

    strengths = totals.withColumn("strength", F.lit(0.5))
    for _ in range(iterations):
        strengths = (
            skew_safe_lookup(
                rejected_set_filters,
                broadcast_if_small(strengths, filter_count),
                FILTER_KEY,
                "inner",
            )
            .withColumn("credit", credit)
            .groupBy(totals.columns)
            .agg((F.sum("credit") / F.col("reviews")).alias("strength"))
        )
    zero_reject_filters = totals.where(F.col("rejected") == 0).withColumn(
        "strength", F.lit(0.0)
    )
    return strengths.unionByName(zero_reject_filters)


def filter_behaviour_clusters(
    reviews: DataFrame, k: int = 4, min_reviews: int = 10
) -> DataFrame:
    """Cluster the filters of all sites by their shares of accepts, edits and rejects (k-means).

    One initialisation uses the means of equal-width bins of the reject share, so the fit is never
    worse than that binning. The other initialisations use distinct sampled points.
    """
    shares = {
        "accept_share": "accepted",
        "edit_share": "edited",
        "reject_share": "rejected",
    }
    points = materialize(
        count_reviews_by_filter(reviews)
        .where(F.col("reviews") >= min_reviews)
        .select(
            *FILTER_KEY,
            *((F.col(n) / F.col("reviews")).alias(s) for s, n in shares.items()),
        )
    )
    point = F.array(*shares).alias("point")
    shuffled = points.select(point).distinct().orderBy(F.xxhash64("point"))
    samples = [row.point for row in shuffled.take(k * _RANDOM_STARTS)]
    if len(samples) <= k:
        return points.withColumn(
            "cluster_id", nearest_centre(point, sorted(samples)).cluster
        )

    reject_bin = F.least(F.floor(F.col("reject_share") * k), F.lit(k - 1))
    means = [
        row[1]
        for row in points.groupBy(reject_bin)
        .agg(F.array(*map(F.avg, shares)))
        .collect()
    ]
    initial_centres = [
        [*sorted(means), *(sample for sample in samples if sample not in means)][:k]
    ]
    initial_centres += [samples[end - k : end] for end in range(k, len(samples) + 1, k)]
    centres = fit_best_centres(points.select(point), initial_centres)
    return points.withColumn("cluster_id", nearest_centre(point, centres).cluster)
