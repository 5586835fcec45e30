"""Attribute moderator actions to the triggers that queued their ads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.algorithms.timeline import Timeline, aggregate_preceding
from rulegauge.functions.times import MINUTE, elapsed
from rulegauge.operators.events import (
    ended_in,
    select_filter_triggers,
    select_final_actions,
    has_ad,
    is_queued,
)
from rulegauge.operators.matches import decode_matches, explode_filters
from rulegauge.operators.waits import union_queue_events, waits
from rulegauge.vocabulary import AD_KEY, FILTER_KEY, QUEUES

# When several triggers precede an action, the one that sorts highest on these columns is selected.
TRIGGER_PRECEDENCE = ["trigger_at", "filter_decision", "matches_json"]

REVIEW_COLUMNS = [
    *AD_KEY,
    "action_at",
    "moderator_decision",
    "trigger_at",
    "filter_decision",
    "match_list",
    "latency_min",
]


def join_preceding_triggers(
    triggers: DataFrame, actions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left as-of join each action to the latest strictly earlier queued trigger for its ad.

    Actions with the same ad and timestamp are deduplicated to the minimum `moderator_decision`,
    with their count in `copies`. One trigger may match several actions. `within` lists additional
    join keys. These may be arrays on both sides, in which case the arrays must overlap.

    Both inputs are unioned into one timeline per ad and the latest trigger is forward-filled, which
    avoids materializing trigger-action pairs.
    """
    join_keys = [*AD_KEY, *within]
    trigger_events = triggers.where(is_queued()).select(
        *join_keys,
        F.col("trigger_at").alias("at"),
        F.struct(*TRIGGER_PRECEDENCE[1:]).alias("queued"),
    )
    action_events = actions.select(
        *join_keys, F.col("action_at").alias("at"), "moderator_decision"
    )
    timestamp_aggs = [
        F.max("queued").alias("queued"),
        F.min("moderator_decision").alias("moderator_decision"),
        F.count("moderator_decision").alias("copies"),
    ]
    timeline_df = Timeline(AD_KEY, ["at"], timestamp_aggs, lanes=within).scan(
        trigger_events.unionByName(action_events, allowMissingColumns=True).where(
            has_ad()
        ),
        trigger=aggregate_preceding(
            F.max, F.when(F.isnotnull("queued"), F.struct("at", "queued"))
        ),
    )
    return timeline_df.where(F.isnotnull("moderator_decision")).select(
        *join_keys,
        F.col("at").alias("action_at"),
        "moderator_decision",
        "copies",
        F.col("trigger.at").alias("trigger_at"),
        "trigger.queued.*",
    )


def attribute_actions(
    triggers: DataFrame, actions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the actions that `join_preceding_triggers` matches to a trigger."""
    joined_df = join_preceding_triggers(triggers, actions, within)
    return joined_df.where(F.isnotnull("trigger_at")).drop("copies")


def add_decision_latency(pairs: DataFrame) -> DataFrame:
    """Add `latency_min`, the elapsed time from trigger to action in whole minutes."""
    return pairs.withColumn(
        "latency_min", elapsed(F.col("trigger_at"), F.col("action_at"), MINUTE)
    )


def to_reviews(attributed_df: DataFrame) -> DataFrame:
    """Convert attributed actions to reviews with latency and the trigger's decoded match list."""
    return decode_matches(add_decision_latency(attributed_df)).select(REVIEW_COLUMNS)


def reviews(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return final actions joined to their attributed triggers, with no lookback limit."""
    return to_reviews(
        attribute_actions(
            select_filter_triggers(decisions), select_final_actions(actions)
        )
    )


def count_reviews_by_filter(reviews: DataFrame) -> DataFrame:
    """Count total, accepted, edited and rejected reviews per filter."""
    return (
        explode_filters(reviews)
        .groupBy(FILTER_KEY)
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(ended_in("accept")).alias("accepted"),
            F.count_if(ended_in("edit")).alias("edited"),
            F.count_if(ended_in("reject")).alias("rejected"),
        )
    )


def trigger_action_pairs(triggers: DataFrame, actions: DataFrame) -> DataFrame:
    """Left-join distinct triggers to the later actions for which they are attribution candidates.

    A queued trigger is a candidate until a newer trigger in the same queue supersedes it, so an
    action appears at most once per queue. Joining it to all older triggers would be quadratic in
    the events per ad, and none of those could be the nearest. Unmatched triggers, including all
    non-queued ones, are kept with null action columns.

    Counts are preserved: each trigger has `copies` and, if queued, its ad's `later_actions`,
    including duplicates. Their product is the trigger's row count in the unpruned join.
    """
    trigger_keys = [*AD_KEY, *TRIGGER_PRECEDENCE]
    pairs = attribute_actions(
        triggers.withColumn("queue", F.array("filter_decision")),
        actions.withColumn("queue", F.lit(list(QUEUES))),
        within=["queue"],
    ).drop("queue")
    distinct_triggers = triggers.groupBy(trigger_keys).agg(F.count("*").alias("copies"))
    ad_time_keys = [*AD_KEY, "trigger_at"]
    action_counts = waits(union_queue_events(triggers, actions)).select(
        *ad_time_keys, "later_actions"
    )
    return add_decision_latency(
        skew_safe_lookup(
            skew_safe_lookup(distinct_triggers, action_counts, ad_time_keys),
            pairs,
            trigger_keys,
        )
    ).select(
        *pairs.columns,
        "latency_min",
        "copies",
        F.zeroifnull(F.when(is_queued(), F.col("later_actions"))).alias(
            "later_actions"
        ),
    )


def select_nearest_trigger(pairs: DataFrame) -> DataFrame:
    """Keep the candidate trigger with the lowest latency for each action."""
    latency_window = Window.partitionBy(*AD_KEY, "action_at").orderBy(
        "latency_min", *map(F.desc_nulls_last, TRIGGER_PRECEDENCE)
    )
    ranked_df = pairs.dropna(subset="action_at").withColumn(
        "rank", F.row_number().over(latency_window)
    )
    return ranked_df.where(F.col("rank") == 1).drop("rank", "copies", "later_actions")
