"""Detect bursts of ad resubmissions, which can indicate that someone is probing the filters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.functions.times import slot_index
from rulegauge.operators import events
from rulegauge.operators.matches import decode_matches
from rulegauge.sources.logs import Logs
from rulegauge.sources.schemas import LONG, TEXTS, TIME, columns
from rulegauge.sources.tables import Database
from rulegauge.streaming.job import StreamJob
from rulegauge.streaming.sinks import (
    Journal,
    ResultTable,
    ad_shard,
    day_shard,
    expand_to_adjacent_days,
)
from rulegauge.vocabulary import AD_KEY

_TIMESTAMP_ARRAY = ArrayType(TIME)
_SLOTS_SCHEMA = columns(
    *AD_KEY,
    ("at", TIME),
    ("times", _TIMESTAMP_ARRAY),
    ("rejections", _TIMESTAMP_ARRAY),
    ("filters", TEXTS),
)
_METRIC_FIELDS = (
    ("started_at", TIME),
    ("ended_at", TIME),
    ("submissions", LONG),
    ("autorejects", LONG),
)
_INTERVAL_SCHEMA = columns(*_METRIC_FIELDS, ("filters", TEXTS))
_CARRYOVER_SCHEMA = columns(
    *AD_KEY, ("day", LONG), ("stretches", ArrayType(_INTERVAL_SCHEMA))
)
_BURSTS_SCHEMA = columns(*AD_KEY, *_METRIC_FIELDS, ("filter_count", LONG))


def _collect_array_union(column_name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column_name)))


def summarize_slots(triggers_df: DataFrame, gap: timedelta) -> DataFrame:
    """Collect distinct trigger times, auto-reject times and filters per ad, day and time slot.

    Slots are `gap` wide, so all events in a slot belong to one session and no needed detail is
    lost. Timestamp arrays are bounded by the seconds in a slot, so they stay small for hot keys.
    """
    filter_id = F.explode_outer(distinct_filter_ids(F.col("match_list")))
    trigger_at = F.col("trigger_at")
    return (
        decode_matches(triggers_df)
        .withColumn("filter_id", filter_id)
        .groupBy(*AD_KEY, trigger_at.cast("date"), slot_index(trigger_at, gap))
        .agg(
            F.min(trigger_at).alias("at"),
            F.collect_set(trigger_at).alias("times"),
            F.collect_set(F.when(events.is_auto_reject(), trigger_at)).alias(
                "rejections"
            ),
            F.collect_set("filter_id").alias("filters"),
        )
    )


def _merge_slot_summaries(summaries_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge summaries across batches into one interval per ad, `day` and slot."""
    return summaries_df.groupBy(
        *AD_KEY, F.col("shard").alias("day"), slot_index(F.col("at"), gap)
    ).agg(
        F.min("at").alias("started_at"),
        F.max(F.array_max("times")).alias("ended_at"),
        F.size(_collect_array_union("times")).alias("submissions"),
        F.size(_collect_array_union("rejections")).alias("autorejects"),
        _collect_array_union("filters").alias("filters"),
    )


def sessionize(intervals_df: DataFrame, key: list[str], gap: timedelta) -> DataFrame:
    """Merge each key's disjoint intervals into sessions, splitting on gaps longer than `gap`."""
    window_spec = Window.partitionBy(key).orderBy("started_at")
    is_session_start = F.col("started_at") > F.lag("ended_at").over(
        window_spec
    ) + F.lit(gap)
    return (
        intervals_df.withColumn("opens_session", is_session_start)
        .withColumn("session", F.count_if("opens_session").over(window_spec))
        .groupBy(*key, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("submissions").alias("submissions"),
            F.sum("autorejects").alias("autorejects"),
            _collect_array_union("filters").alias("filters"),
        )
        .drop("session")
    )


class ResubmissionBursts(StreamJob):
    """Maintains the sessions in which an ad was submitted at least `min_submissions` times.

    A carryover table stores partial sessions per ad and day. Each batch recomputes these for the
    affected ads and days and merges them with those of other days. It then replaces each ad's
    sessions from the earliest one it could extend, so a late event can extend one or merge two.
    """

    name = "resubmission_bursts"

    def __init__(
        self,
        target: Database,
        gap: timedelta = timedelta(minutes=30),
        min_submissions: int = 3,
    ) -> None:
        super().__init__(target)
        self.gap = gap
        self.min_submissions = min_submissions
        name = self.name
        burst_key = [*AD_KEY, "started_at"]
        self.journal = Journal(
            target, f"{name}_journal", _SLOTS_SCHEMA, day_shard("at")
        )
        self.carried = ResultTable(
            target, f"{name}_carried", _CARRYOVER_SCHEMA, [*AD_KEY, "day"], ad_shard()
        )
        self.table = ResultTable(
            target, name, _BURSTS_SCHEMA, burst_key, day_shard("ended_at")
        )

    def writer(self, streams: Logs) -> DataStreamWriter:
        triggers_df = events.drop_null_ad_or_time(
            events.select_filter_triggers(streams.decisions), "trigger_at"
        )
        return triggers_df.writeStream.foreachBatch(self.apply)

    def apply(self, triggers_df: DataFrame, batch_id: int) -> None:
        days = self.journal.record(summarize_slots(triggers_df, self.gap), batch_id)
        if not days:
            return
        affected_ads_df = self.journal.touched(
            batch_id, AD_KEY, F.min("at").alias("since")
        )

        def join_affected_ads(df: DataFrame) -> DataFrame:
            return skew_safe_lookup(df, affected_ads_df, AD_KEY, "inner")

        slots_df = _merge_slot_summaries(
            join_affected_ads(self.journal.read(days)), self.gap
        )
        intervals = F.collect_list(F.struct(*_INTERVAL_SCHEMA.names)).alias("stretches")
        daily_df = (
            sessionize(slots_df, [*AD_KEY, "day"], self.gap)
            .groupBy(*AD_KEY, "day")
            .agg(intervals)
        )
        carryover_df = join_affected_ads(
            self.carried.read(self.carried.merge(daily_df, batch_id))
        )

        group_key = [*AD_KEY, "since"]
        bursts_df = (
            sessionize(
                carryover_df.select(*group_key, F.inline("stretches")),
                group_key,
                self.gap,
            )
            .where(F.col("submissions") >= self.min_submissions)
            .withColumn("filter_count", F.size("filters"))
        )
        first_day = min(expand_to_adjacent_days(days, -self.gap))
        candidate_days = [
            day for day in self.table.changes.shards() if day >= first_day
        ]
        existing_df = join_affected_ads(
            self.table.read(candidate_days, before=batch_id)
        )
        is_affected = F.col("ended_at") + F.lit(self.gap) >= F.col("since")
        self.table.merge(
            bursts_df.where(is_affected),
            batch_id,
            withdrawn=existing_df.where(is_affected),
        )

    def read(self) -> DataFrame:
        return self.table.read()
