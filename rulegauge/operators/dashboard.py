"""Build the decision counts and review samples tables from stored hits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.timeline import Timeline, aggregate_following
from rulegauge.options import DEFAULT_OPTIONS
from rulegauge.session import materialize
from rulegauge.sources.schemas import (
    FILTER_DECISION_COUNTS_SCHEMA,
    FILTER_REVIEW_SAMPLES_SCHEMA,
)
from rulegauge.vocabulary import VERSION_KEY

# Tiebreakers for hits with the same filter version and trigger timestamp. Nulls sort last.
_TIEBREAK_COLUMNS = ["ad_id"] + [
    name
    for name in FILTER_REVIEW_SAMPLES_SCHEMA.names
    if name not in (*VERSION_KEY, "trigger_timestamp", "ad_id")
]


def count_decisions(hits: DataFrame) -> DataFrame:
    """Count hits with a non-null ad id per filter, outcome and trigger time (to the second)."""
    group_keys = [
        name
        for name in FILTER_DECISION_COUNTS_SCHEMA.names
        if name != "total_decisions"
    ]
    counts_df = hits.groupBy(group_keys).agg(
        F.count("ad_id").cast("int").alias("total_decisions")
    )
    return counts_df.select(FILTER_DECISION_COUNTS_SCHEMA.names)


def select_accepted_hits(hits: DataFrame) -> DataFrame:
    """Return the hits whose ad was queued for review and then accepted by a moderator."""
    return hits.where(
        (F.col("moderator_decision") == "accept")
        & (F.col("filter_decision") != "reject")
    )


def recency_rank(hits: DataFrame) -> DataFrame:
    """Rank all hits within each filter version, starting at 1 for the latest trigger.

    `recency_rank` is the number of later hits plus the hit's position among those with the same
    timestamp. Unlike `row_number` partitioned by filter, this spreads a hot key across many tasks.
    """
    version_time_keys = [*VERSION_KEY, "trigger_timestamp"]
    distinct_hits = hits.groupBy(FILTER_REVIEW_SAMPLES_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    reverse_tiebreak_window = Window.partitionBy(version_time_keys).orderBy(
        *map(F.desc_nulls_first, _TIEBREAK_COLUMNS)
    )
    tiebreak_df = materialize(
        distinct_hits.withColumn("tie", F.row_number().over(reverse_tiebreak_window))
    )
    passthrough_aggs = [
        F.first(name).alias(name) for name in (*_TIEBREAK_COLUMNS, "copies")
    ]
    timeline = Timeline(VERSION_KEY, ["trigger_timestamp", "tie"], passthrough_aggs)
    offsets_df = timeline.scan(
        tiebreak_df, ahead=aggregate_following(F.sum, F.col("copies"))
    )
    rank_offset = F.zeroifnull("ahead")
    ranks = F.explode(F.sequence(rank_offset + 1, rank_offset + F.col("copies")))
    return offsets_df.select(
        *FILTER_REVIEW_SAMPLES_SCHEMA.names, ranks.alias("recency_rank")
    )


def get_latest_hits_per_filter(
    hits: DataFrame, sample_size: int = DEFAULT_OPTIONS.sample_size
) -> DataFrame:
    """Return the top `sample_size` hits per filter version, in `recency_rank` order.

    An ad may appear more than once. Spark also applies the limit before the shuffle, so each task
    writes at most `sample_size` rows per filter version.
    """
    recency_window = Window.partitionBy(VERSION_KEY).orderBy(
        F.desc("trigger_timestamp"), *map(F.asc_nulls_last, _TIEBREAK_COLUMNS)
    )
    ranked_df = hits.withColumn("rank", F.row_number().over(recency_window))
    return ranked_df.where(F.col("rank") <= sample_size).select(
        FILTER_REVIEW_SAMPLES_SCHEMA.names
    )


def review_samples(
    hits: DataFrame, sample_size: int = DEFAULT_OPTIONS.sample_size
) -> DataFrame:
    """Build the review samples table: the latest accepted hits for each filter version."""
    return get_latest_hits_per_filter(select_accepted_hits(hits), sample_size)


def sample_order() -> list[Column]:
    """Return the lexicographic sort order on site, filter id and version (`10` precedes `2`)."""
    return [F.asc_nulls_last(name) for name in VERSION_KEY]


def order_samples(samples: DataFrame) -> DataFrame:
    """Sort samples into their storage and display order."""
    return samples.orderBy(sample_order())
