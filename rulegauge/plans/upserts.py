"""Maintain current-state tables by upserting batches of events.

Events are first projected to the target schema. A single aggregation then merges incoming and
existing rows, so the result does not depend on how events are batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.times import EPOCH, timestamp_ntz_literal
from rulegauge.operators.events import select_filter_triggers, build_lifecycle_steps
from rulegauge.operators.matches import (
    decode_matches,
    explode_matches,
    parse_match_fields,
)
from rulegauge.sources.snapshots import SnapshotTable
from rulegauge.vocabulary import AD_KEY, MATCH_FIELDS, VERSION_KEY


def _combine_versions(rows: DataFrame) -> DataFrame:
    combined = rows.groupBy(VERSION_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", "match_text")).alias("latest"),
        F.sum("match_count").alias("match_count"),
    )
    return combined.select(*VERSION_KEY, "first_seen", "latest.*", "match_count")


def merge_filter_catalog(
    catalog: SnapshotTable, batch_id: str, decisions: DataFrame
) -> bool:
    """Upsert the filter versions from a batch of triggers, skipping batches already merged."""
    triggers = select_filter_triggers(decisions).dropna(
        subset=["site_code", "trigger_at"]
    )
    grouped_matches = explode_matches(decode_matches(triggers)).groupBy(
        "site_code", "match_text"
    )
    match_stats = grouped_matches.agg(
        F.min("trigger_at").alias("first_seen"),
        F.max("trigger_at").alias("last_seen"),
        F.count("*").alias("match_count"),
    )
    versions = parse_match_fields(match_stats).drop(
        "filter_body", "filter_default_decision"
    )
    return catalog.merge(
        batch_id, versions.dropna(subset=VERSION_KEY), VERSION_KEY, _combine_versions
    )


def read_filter_catalog(catalog: SnapshotTable) -> DataFrame:
    """Return one row per filter version, with the body and decision from its latest match."""
    return parse_match_fields(catalog.read()).select(
        "site_code", *MATCH_FIELDS, "first_seen", "last_seen", "match_count"
    )


def _combine_states(rows: DataFrame) -> DataFrame:
    # Taking the minimum of (age, name) selects the latest action and breaks ties alphabetically.
    age = (timestamp_ntz_literal(EPOCH) - F.col("last_action_at")).alias("age")
    action = F.when(
        F.isnotnull("last_action"), F.struct(age, "last_action", "last_action_at")
    )
    combined = rows.groupBy(AD_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max(F.struct("last_at", "last_step")).alias("latest"),
        F.min(action).alias("action"),
    )
    return combined.select(*AD_KEY, "first_at", "latest.*", "action.*").drop("age")


def merge_ad_states(
    states: SnapshotTable, batch_id: str, decisions: DataFrame, actions: DataFrame
) -> bool:
    """Upsert a batch of triggers and actions. Late-arriving steps never overwrite newer ones."""
    steps = build_lifecycle_steps(decisions, actions).dropna(subset="at")
    updates = steps.select(
        *AD_KEY,
        F.col("at").alias("first_at"),
        F.col("at").alias("last_at"),
        F.col("step").alias("last_step"),
        F.col("moderator_decision").alias("last_action"),
        F.when(F.isnotnull("moderator_decision"), F.col("at")).alias("last_action_at"),
    )
    return states.merge(batch_id, updates, AD_KEY, _combine_states)


def read_ad_states(states: SnapshotTable) -> DataFrame:
    """Return one row per ad with its first and last timestamps, latest step and latest action."""
    return states.read().drop("last_action_at")
