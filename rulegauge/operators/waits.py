"""Compute review queue wait intervals, from each trigger to the next action or trigger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.algorithms.timeline import Timeline, aggregate_following
from rulegauge.operators.events import (
    select_filter_triggers,
    select_final_actions,
    has_ad,
    is_queued,
)
from rulegauge.vocabulary import AD_KEY, QUEUES


def union_queue_events(triggers: DataFrame, final_actions: DataFrame) -> DataFrame:
    """Union queued triggers and final actions, with the event timestamp in `at`.

    `filter_decision` is null for actions.
    """
    trigger_events = triggers.where(is_queued()).withColumnRenamed("trigger_at", "at")
    action_events = final_actions.withColumnRenamed("action_at", "at")
    combined_df = trigger_events.unionByName(action_events, allowMissingColumns=True)
    return combined_df.where(has_ad()).select(
        *AD_KEY, "at", "filter_decision", "partition_day"
    )


def build_queue_events(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Build queue events from the decision and action logs using `union_queue_events`."""
    return union_queue_events(
        select_filter_triggers(decisions), select_final_actions(actions)
    )


def waits(queue_events: DataFrame) -> DataFrame:
    """Return one row per ad and `trigger_at`, with a summary of the ad's subsequent queue events.

    The boolean columns `premoderate` and `postmoderate` indicate which queues the ad entered at
    that time. `ended_at` is the earlier of `first_action_at` and `next_trigger_at`.
    """
    decision = F.col("filter_decision")
    timestamp_aggs = [
        F.count_if(decision.isNull()).alias("actions"),
        *(F.max(decision.eqNullSafe(queue)).alias(queue) for queue in QUEUES),
    ]
    has_trigger = F.greatest(*QUEUES)
    timeline_df = Timeline(AD_KEY, ["at"], timestamp_aggs).scan(
        queue_events,
        later_actions=aggregate_following(F.sum, F.col("actions")),
        first_action_at=aggregate_following(
            F.min, F.when(F.col("actions") > 0, F.col("at"))
        ),
        next_trigger_at=aggregate_following(F.min, F.when(has_trigger, F.col("at"))),
    )
    return (
        timeline_df.where(has_trigger)
        .withColumnRenamed("at", "trigger_at")
        .withColumn("later_actions", F.zeroifnull("later_actions"))
        .withColumn("ended_at", F.least("first_action_at", "next_trigger_at"))
    )
