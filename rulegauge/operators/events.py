"""Predicates and selectors for log events: triggers, final actions, rejections and scorer flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import partition_day
from rulegauge.functions.times import parse_time
from rulegauge.operators.matches import decode_matches, explode_filters, explode_matches
from rulegauge.vocabulary import (
    AD_KEY,
    FILTERS_SOURCE,
    FINAL_ACTIONS,
    QUEUES,
    SCORER_FLAG_VERDICTS,
    SCORER_SOURCE,
)


def has_ad() -> Column:
    """Match rows where both ad key columns, `ad_id` and `site_code`, are non-null."""
    return F.col("ad_id").isNotNull() & F.col("site_code").isNotNull()


def is_from_filters() -> Column:
    """Match decisions or verdicts whose source is the filters."""
    return F.col("source") == FILTERS_SOURCE


def is_rejection() -> Column:
    """Match reject decisions from any source in the default moderation category."""
    return (F.col("decision") == "reject") & (F.col("moderation_category") == "default")


def is_scorer_flag() -> Column:
    """Match scorer verdicts that would reject or hold an ad."""
    return (F.col("source") == SCORER_SOURCE) & F.col("verdict_type").isin(
        *SCORER_FLAG_VERDICTS
    )


def is_queued() -> Column:
    """Match triggers that queue an ad for moderator review."""
    return F.col("filter_decision").isin(*QUEUES)


def is_auto_reject() -> Column:
    """Match triggers that reject an ad without moderator review."""
    return F.col("filter_decision") == "reject"


def is_final() -> Column:
    """Match moderator actions that close a review."""
    return F.col("moderator_decision").isin(*FINAL_ACTIONS)


def ended_in(action: str) -> Column:
    """Match reviews that the moderator closed with `action`."""
    return F.col("moderator_decision") == action


def select_filter_triggers(decisions: DataFrame) -> DataFrame:
    """Select the decisions made by filters, with their timestamp parsed as `trigger_at`.

    `matches_json` is left unparsed so that jobs decode only the match lists in their output.
    """
    return decisions.where(is_from_filters()).select(
        *AD_KEY,
        F.col("decision").alias("filter_decision"),
        "matches_json",
        parse_time(F.col("received")).alias("trigger_at"),
        partition_day().alias("partition_day"),
    )


def moderator_actions(actions: DataFrame) -> DataFrame:
    """Normalize moderator actions, casting `ad_id` to string to match the other logs."""
    return actions.select(
        F.col("ad_id").cast("string"),
        "site_code",
        F.col("action").alias("moderator_decision"),
        F.col("received_at").alias("action_at"),
        partition_day().alias("partition_day"),
    )


def select_final_actions(actions: DataFrame) -> DataFrame:
    """Select the accept, edit and reject actions."""
    return moderator_actions(actions).where(is_final())


def drop_null_ad_or_time(events: DataFrame, time_col: str) -> DataFrame:
    """Drop events with a null ad key or timestamp, which cannot be placed on an ad's timeline."""
    return events.where(has_ad() & F.col(time_col).isNotNull())


def firings(decisions: DataFrame) -> DataFrame:
    """Return one row per trigger and distinct matched filter, excluding null sites."""
    triggers_with_site = select_filter_triggers(decisions).where(
        F.col("site_code").isNotNull()
    )
    return explode_filters(decode_matches(triggers_with_site))


def count_match_texts(decisions: DataFrame) -> DataFrame:
    """Count the `occurrences` of each trigger match text per site."""
    matches = explode_matches(decode_matches(select_filter_triggers(decisions)))
    return matches.groupBy("site_code", "match_text").agg(
        F.count("*").alias("occurrences")
    )


def rejections(decisions: DataFrame) -> DataFrame:
    """Select the ad key and partition day of every rejection, including duplicates."""
    rejected_df = decisions.where(is_rejection() & has_ad())
    return rejected_df.select(*AD_KEY, partition_day().alias("partition_day"))


def mark_ever_rejected(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add `rejected`: whether the ad was rejected on any day. Assumes `df` has few rows per ad."""
    rejected_ads = (
        rejections(decisions).select(*AD_KEY, F.lit(True).alias("rejected")).distinct()
    )
    return df.join(rejected_ads, AD_KEY, "left").fillna(False, subset="rejected")


def select_scorer_flags(verdicts: DataFrame) -> DataFrame:
    """Select the ad key and partition day of every scorer flag, including duplicates."""
    flagged_df = verdicts.where(is_scorer_flag() & has_ad())
    return flagged_df.select(*AD_KEY, partition_day().alias("partition_day"))


def build_lifecycle_steps(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Build each ad's lifecycle steps, labelled `trigger_<decision>` or `action_<action>`.

    The `at` timestamp may be null.
    """
    trigger_steps = select_filter_triggers(decisions.dropna(subset="decision")).select(
        *AD_KEY,
        F.col("trigger_at").alias("at"),
        F.concat(F.lit("trigger_"), "filter_decision").alias("step"),
    )
    action_steps = select_final_actions(actions).select(
        *AD_KEY,
        F.col("action_at").alias("at"),
        F.concat(F.lit("action_"), "moderator_decision").alias("step"),
        "moderator_decision",
    )
    return trigger_steps.unionByName(action_steps, allowMissingColumns=True).where(
        has_ad()
    )
