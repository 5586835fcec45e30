"""Exact greedy set cover in a few passes over the data.

Standard greedy needs one pass per pick. Here each pass shortlists a site's highest-gain filters and
reduces the uncovered baskets to their distinct intersections with the shortlist. The shortlist is
truncated so that this summary has a fixed maximum size, regardless of the number of ads. Greedy
then runs on the summary for as long as its pick also beats the best excluded filter. Marginal gains
never increase, so the picks are identical to those of standard greedy.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.baskets import explode_baskets
from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.session import materialize
from rulegauge.vocabulary import FILTER_KEY

_SITE_KEY = ["site_code"]
_PICKS_SCHEMA = (
    "site_code string, filter_id string, new_ads long, covered_ads long, site_ads long"
)


def _build_shortlists(uncovered: DataFrame, budget: int) -> DataFrame:
    """Flag shortlisted filters as `listed` and add the gain and id of the site's best excluded one.

    The summary of n filters holds at most n * 2^(n-1) ids, and at most one id per filter and basket
    containing it. A shortlist grows while either bound fits the budget.
    """
    gains = explode_baskets(uncovered).groupBy(FILTER_KEY)
    gains = gains.agg(F.sum("ads").alias("gain"), F.count("*").alias("baskets"))
    gain_window = Window.partitionBy(_SITE_KEY).orderBy(F.desc("gain"), "filter_id")
    rank = F.row_number().over(gain_window)
    size_bound = F.least(rank * F.pow(2, rank - 1), F.sum("baskets").over(gain_window))
    is_shortlisted = size_bound <= budget
    excluded = F.when(
        ~is_shortlisted, F.struct(rank.alias("place"), "gain", "filter_id")
    )
    ranked = gains.withColumns({"listed": is_shortlisted, "unlisted": excluded})
    return ranked.withColumn(
        "rival", F.min("unlisted").over(Window.partitionBy(_SITE_KEY))
    ).select(
        *FILTER_KEY,
        "listed",
        F.zeroifnull("rival.gain").alias("rival_gain"),
        F.coalesce("rival.filter_id", F.lit("")).alias("rival_id"),
    )


def _pick_from_shortlists(uncovered: DataFrame, percent: int, budget: int) -> DataFrame:
    def pick_filters(key: tuple, summary: pd.DataFrame) -> pd.DataFrame:
        site, site_ads, best_excluded_gain, best_excluded_id = key
        ads = summary["ads"].to_numpy()
        basket_indices = np.repeat(np.arange(len(summary)), summary["filters"].map(len))
        ids, filter_indices = np.unique(
            np.concatenate(summary["filters"].tolist()), return_inverse=True
        )
        covered_ads, picks = site_ads - ads.sum(), []
        while 100 * covered_ads < percent * site_ads and len(basket_indices):
            gains = np.bincount(filter_indices, weights=ads[basket_indices]).astype(
                np.int64
            )
            best = gains.argmax()
            if (-gains[best], ids[best]) > (-best_excluded_gain, best_excluded_id):
                break
            covered_ads += gains[best]
            picks.append((site, ids[best], gains[best], covered_ads, site_ads))
            is_uncovered = ~np.isin(
                basket_indices, basket_indices[filter_indices == best]
            )
            basket_indices = basket_indices[is_uncovered]
            filter_indices = filter_indices[is_uncovered]
        return pd.DataFrame(picks)

    key = [*_SITE_KEY, "site_ads", "rival_gain", "rival_id"]
    shortlisted_ids = F.sort_array(
        F.collect_list(F.when(F.col("listed"), F.col("filter_id")))
    )
    summaries = (
        skew_safe_lookup(
            explode_baskets(uncovered),
            _build_shortlists(uncovered, budget),
            FILTER_KEY,
            "inner",
        )
        .groupBy(*key, "basket_id", "ads")
        .agg(shortlisted_ids.alias("filters"))
        .groupBy(*key, "filters")
        .agg(F.sum("ads").alias("ads"))
    )
    return summaries.groupBy(key).applyInPandas(pick_filters, _PICKS_SCHEMA)


def greedy_cover(baskets: DataFrame, percent: int, budget: int = 250_000) -> DataFrame:
    """Per site, pick the filter with the most uncovered `ads` until `percent` of ads are covered.

    Ties are broken by smallest id. `baskets` must not contain empty arrays. `budget` is the maximum
    number of ids in a site's summary; it affects the number of passes but not the result.

    Returns `pick` (1-based), `filter_id`, `new_ads`, cumulative `covered_ads` and `site_ads`.
    """
    site_ads = baskets.groupBy(_SITE_KEY).agg(F.sum("ads").alias("site_ads"))
    uncovered = skew_safe_lookup(baskets, site_ads, _SITE_KEY, "inner")
    picks_by_pass = []
    while True:
        uncovered = materialize(uncovered)
        picks_by_pass.append(
            materialize(_pick_from_shortlists(uncovered, percent, budget))
        )
        picks_by_site = picks_by_pass[-1].groupBy(_SITE_KEY)
        unfinished_sites = picks_by_site.agg(
            F.collect_list("filter_id").alias("picked"),
            (100 * F.max("covered_ads") < percent * F.max("site_ads")).alias(
                "unfinished"
            ),
        ).where("unfinished")
        if unfinished_sites.isEmpty():
            break
        uncovered = (
            skew_safe_lookup(uncovered, unfinished_sites, _SITE_KEY, "inner")
            .where(~F.arrays_overlap("filters", "picked"))
            .select(uncovered.columns)
        )
    pick_window = Window.partitionBy(_SITE_KEY).orderBy("covered_ads")
    return reduce(DataFrame.unionByName, picks_by_pass).withColumn(
        "pick", F.row_number().over(pick_window)
    )
