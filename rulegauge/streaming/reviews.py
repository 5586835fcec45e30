"""Streaming jobs for the review queue: action attribution, review samples and overdue reviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.matches import distinct_filter_versions
from rulegauge.functions.times import HOUR
from rulegauge.operators import events
from rulegauge.operators.attribution import to_reviews, attribute_actions
from rulegauge.operators.waits import build_queue_events, waits
from rulegauge.sources.logs import Logs
from rulegauge.sources.schemas import INT, LONG, TEXTS, TIME, columns
from rulegauge.sources.tables import Database
from rulegauge.streaming.job import StreamJob
from rulegauge.streaming.sinks import (
    Journal,
    ResultTable,
    ad_shard,
    day_shard,
    collect_distinct_values,
    staged,
    expand_to_adjacent_days,
)
from rulegauge.vocabulary import AD_KEY, VERSION_KEY

_INPUT_LOGS = ("decision_events", "moderator_actions")
_TRIGGER_SCHEMA = columns(("at", TIME), "filter_decision", "matches_json")
_REVIEW_KEY = [*AD_KEY, "action_at"]
_REVIEWS_SCHEMA = columns(
    *AD_KEY,
    ("action_at", TIME),
    "moderator_decision",
    ("trigger_at", TIME),
    "filter_decision",
    ("match_list", TEXTS),
    ("latency_min", LONG),
)
_CANDIDATE_COLUMNS = [*VERSION_KEY, "ad_id", "trigger_at", "action_at"]
_SAMPLES_SCHEMA = columns(
    *VERSION_KEY, ("place", INT), "ad_id", ("trigger_at", TIME), ("action_at", TIME)
)


def _get_latest_triggers(carried: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("last_trigger", "batch_id"))
    return carried.groupBy("shard", *AD_KEY, "day").agg(*max_exprs)


class ActionAttribution(StreamJob):
    """Attributes each final action to its trigger, regardless of arrival order.

    Each batch recomputes attribution only for its own ads, starting at each ad's earliest new event.
    The `carried` state table indexes each ad's active days and the last trigger per day. It
    determines which journal days to read, and its stored triggers replace reading earlier days.
    """

    name = "reviews"
    reads = _INPUT_LOGS

    def __init__(self, target: Database) -> None:
        super().__init__(target)
        event_schema = columns(
            *AD_KEY,
            ("at", TIME),
            "filter_decision",
            "matches_json",
            "moderator_decision",
        )
        state_schema = columns(
            *AD_KEY, ("day", LONG), ("last_trigger", _TRIGGER_SCHEMA)
        )
        self.journal = Journal(
            target, f"{self.name}_journal", event_schema, day_shard("at")
        )
        self.carried = Journal(
            target,
            f"{self.name}_carried",
            state_schema,
            ad_shard(),
            _get_latest_triggers,
        )
        self.reviews = ResultTable(
            target, self.name, _REVIEWS_SCHEMA, _REVIEW_KEY, day_shard("action_at")
        )

    def writer(self, streams: Logs) -> DataStreamWriter:
        triggers = events.select_filter_triggers(streams.decisions).where(
            events.is_queued()
        )
        actions = events.select_final_actions(streams.actions)
        all_events = triggers.withColumnRenamed("trigger_at", "at").unionByName(
            actions.withColumnRenamed("action_at", "at"), allowMissingColumns=True
        )
        return (
            events.drop_null_ad_or_time(all_events, "at")
            .drop("partition_day")
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.journal.record(batch_df, batch_id):
            return
        history = staged(self._history(batch_id), self.target, self.name)
        relevant_events = (
            self.journal.news(batch_id).select(history.columns).union(history)
        )
        attributed = attribute_actions(
            relevant_events.withColumnRenamed("at", "trigger_at"),
            relevant_events.where(events.is_final()).withColumnRenamed(
                "at", "action_at"
            ),
        )
        self.on_change(self.reviews.merge(to_reviews(attributed), batch_id), batch_id)

    def _history(self, batch_id: int) -> DataFrame:
        """Return the events from earlier batches that may affect this batch's ads.

        Events are only looked up and filtered, then rebalanced by ad and time, so that no single
        task has to hold all events of a frequently resubmitted ad.
        """
        last_trigger = F.max(
            F.when(events.is_queued(), F.struct(*_TRIGGER_SCHEMA.names))
        ).alias("last_trigger")
        daily_triggers = (
            self.journal.news(batch_id)
            .groupBy(*AD_KEY, F.col("shard").alias("day"))
            .agg(last_trigger)
        )
        buckets = self.carried.record(daily_triggers, batch_id)
        affected_ads = self.journal.touched(
            batch_id, AD_KEY, F.min("at").alias("since")
        )
        state = skew_safe_lookup(
            self.carried.read(buckets, before=batch_id), affected_ads, AD_KEY, "inner"
        )
        is_earlier_day = F.col("day") < day_shard("since")
        days = collect_distinct_values(state.where(~is_earlier_day), F.col("day"))
        recent_events = skew_safe_lookup(
            self.journal.read(days, before=batch_id), affected_ads, AD_KEY, "inner"
        ).where(
            (F.col("at") >= F.col("since"))
            | (events.is_queued() & (F.col("shard") == day_shard("since")))
        )
        earlier_triggers = state.where(
            is_earlier_day & F.isnotnull("last_trigger")
        ).select(*AD_KEY, "last_trigger.*")
        return (
            recent_events.select(*earlier_triggers.columns, "moderator_decision")
            .unionByName(earlier_triggers, allowMissingColumns=True)
            .hint("rebalance", *AD_KEY, "at")
        )

    def on_change(self, days: list[int], batch_id: int) -> None:
        """Hook called within a batch, after it has updated the reviews for `days`."""

    def read(self) -> DataFrame:
        return self.reviews.read()


def _select_sample_candidates(reviews: DataFrame) -> DataFrame:
    accepted = reviews.where(events.ended_in("accept"))
    return accepted.select(
        "*", F.inline(distinct_filter_versions(F.col("match_list")))
    ).select(_CANDIDATE_COLUMNS)


def _find_invalidated_samples(
    samples: DataFrame, changed_reviews: DataFrame
) -> DataFrame:
    """Return the samples whose updated review no longer produces the same candidate."""
    updates = changed_reviews.withColumnRenamed("trigger_at", "new_trigger_at")
    version = F.struct("filter_id", "filter_version")
    is_valid = (
        events.ended_in("accept")
        & (F.col("new_trigger_at") == F.col("trigger_at"))
        & F.array_contains(distinct_filter_versions(F.col("match_list")), version)
    )
    return (
        samples.join(updates, _REVIEW_KEY)
        .where(~is_valid.eqNullSafe(True))
        .select(_CANDIDATE_COLUMNS)
    )


class ReviewSamples(ActionAttribution):
    """Maintains the latest accepted reviews for each filter version.

    A batch's reviews are ranked only against the stored top N for their day, and only those in the
    daily top N enter the overall ranking. If a late event invalidates a sample, its filter version
    is re-ranked: for that day from the day's reviews, and overall from every day's top N.
    """

    name = "sampled_reviews"

    def __init__(self, target: Database, size: int = 5) -> None:
        super().__init__(target)
        self.size, key = size, [*VERSION_KEY, "place"]
        self.daily = ResultTable(
            target, "daily_samples", _SAMPLES_SCHEMA, key, day_shard("action_at")
        )
        self.samples = ResultTable(
            target, "live_review_samples", _SAMPLES_SCHEMA, key, F.lit(0)
        )

    def on_change(self, days: list[int], batch_id: int) -> None:
        if not days:
            return
        changed_reviews = self.reviews.changes.news(batch_id)
        day = self.daily.shard
        top_samples = staged(
            self.daily.read(days, before=batch_id), self.target, "best_of_days"
        )
        invalidated = staged(
            _find_invalidated_samples(top_samples, changed_reviews),
            self.target,
            "undone_samples",
        )
        invalidated_days = collect_distinct_values(invalidated, day)
        replacements = (
            _select_sample_candidates(self.reviews.read(invalidated_days))
            if invalidated_days
            else None
        )
        self._rank(
            self.daily,
            top_samples,
            _select_sample_candidates(changed_reviews),
            invalidated,
            replacements,
            batch_id,
        )

        daily_samples = self.daily.changes.news(batch_id).where("is_present")
        top_samples = staged(
            self.samples.read(before=batch_id), self.target, "best_overall"
        )
        replacements = self.daily.read() if invalidated_days else None
        self._rank(
            self.samples,
            top_samples,
            daily_samples,
            invalidated,
            replacements,
            batch_id,
        )

    def _rank(
        self,
        table: ResultTable,
        top_samples: DataFrame,
        new_candidates: DataFrame,
        invalidated: DataFrame,
        replacements: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Rank `new_candidates` against `top_samples` and upsert the top N into `table`.

        If `replacements` is None, `invalidated` is assumed to be empty.
        """
        group_key, deletes = ["shard", *VERSION_KEY], None

        def filter_affected_groups(df: DataFrame) -> DataFrame:
            affected_groups = invalidated.withColumn("shard", table.shard)
            return df.withColumn("shard", table.shard).join(
                affected_groups, group_key, "semi"
            )

        candidates = new_candidates.select(_CANDIDATE_COLUMNS)
        if replacements is not None:
            candidates = candidates.union(
                filter_affected_groups(replacements).select(_CANDIDATE_COLUMNS)
            )
            top_samples, deletes = top_samples.join(
                invalidated, _CANDIDATE_COLUMNS, "anti"
            ), filter_affected_groups(top_samples)
        # Duplicates share a rank, so each task can drop rows outside its top N before the shuffle.
        window = Window.partitionBy(*group_key).orderBy(
            F.desc("trigger_at"), "ad_id", "action_at"
        )
        candidates = candidates.union(
            top_samples.select(_CANDIDATE_COLUMNS)
        ).withColumn("shard", table.shard)
        ranked = candidates.withColumn("place", F.dense_rank().over(window))
        table.merge(
            ranked.where(F.col("place") <= self.size).distinct(), batch_id, deletes
        )

    def read(self) -> DataFrame:
        return self.samples.read()


class OverdueReviews(StreamJob):
    """Tracks premoderated ads that received no moderator decision by their deadline.

    The `clock` watermark is the maximum event time seen, ignoring rows dated after their ingestion
    day. A row is stored once the watermark passes its deadline, and retracted if an on-time action
    arrives late. Each batch evaluates only its own ads and those with newly expired deadlines.
    """

    name = "overdue_reviews"
    reads = _INPUT_LOGS

    def __init__(self, target: Database, max_wait: timedelta = HOUR) -> None:
        super().__init__(target)
        self.allowed = max_wait
        event_schema = columns(
            *AD_KEY, ("at", TIME), "filter_decision", ("clock", TIME)
        )
        self.journal = Journal(
            target, f"{self.name}_journal", event_schema, day_shard("at")
        )
        self.clocks = Journal(
            target, f"{self.name}_clocks", columns(("clock", TIME)), F.lit(0)
        )
        result_schema = columns(*AD_KEY, ("trigger_at", TIME), ("due_at", TIME))
        key = [*AD_KEY, "trigger_at"]
        self.table = ResultTable(
            target, self.name, result_schema, key, day_shard("trigger_at")
        )

    def writer(self, streams: Logs) -> DataStreamWriter:
        queue_events = build_queue_events(streams.decisions, streams.actions).dropna(
            subset="at"
        )
        premoderation_events = queue_events.where(
            ~F.col("filter_decision").eqNullSafe("postmoderate")
        )
        valid_event_time = F.when(
            F.col("at").cast("date") <= F.col("partition_day"), F.col("at")
        )
        timed_events = premoderation_events.withColumn("clock", valid_event_time).drop(
            "partition_day"
        )
        return timed_events.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.journal.record(batch_df.distinct(), batch_id)
        if not days:
            return
        self.clocks.record(
            self.journal.news(batch_id).agg(F.max("clock").alias("clock")), batch_id
        )
        (prev_cutoff_day, was_due), (cutoff_day, is_due) = (
            self._deadline(batch_id),
            self._deadline(),
        )
        due_days = [
            day for day in self.journal.shards() if prev_cutoff_day <= day <= cutoff_day
        ]
        newly_due = self.journal.read(due_days).where(is_due & ~was_due)
        affected_ads = (
            self.journal.news(batch_id).union(newly_due).select(AD_KEY).distinct()
        )
        days = expand_to_adjacent_days(days, -self.allowed).union(due_days)
        ad_events = skew_safe_lookup(
            self.journal.read(expand_to_adjacent_days(days, self.allowed)),
            affected_ads,
            AD_KEY,
            "semi",
        )
        self._review(ad_events, days, is_due, 2 * batch_id)

    def finish(self) -> None:
        """Signal the end of the input, treating all pending deadlines as expired."""
        (last_batch_id,) = self.clocks.read().agg(F.max("batch_id")).first()
        cutoff_day, _ = self._deadline()
        if days := {day for day in self.journal.shards() if day >= cutoff_day}:
            self._review(
                self.journal.read(days), days, F.lit(True), 2 * last_batch_id + 1
            )

    def _deadline(self, before: int | None = None) -> tuple[int, Column]:
        """Return the cutoff day and a predicate that is true if the deadline for `at` has expired."""
        cutoff_df = self.clocks.read(before=before).agg(
            (F.max("clock") - F.lit(self.allowed)).alias("cutoff")
        )
        cutoff_day, cutoff = cutoff_df.select(
            day_shard("cutoff"), F.col("cutoff").cast("string")
        ).first()
        return cutoff_day, F.coalesce(
            F.col("at") < F.lit(cutoff).cast(TIME), F.lit(False)
        )

    def _review(
        self, known: DataFrame, days: set[int], is_due: Column, change_id: int
    ) -> None:
        """Update the overdue status of the triggers on `days`, based on the `known` events.

        Batches use even change IDs, and `finish` uses an odd one.
        """
        trigger_waits = waits(known).where(day_shard("trigger_at").isin(*days))
        time_columns = {
            "at": F.col("trigger_at"),
            "due_at": F.col("trigger_at") + F.lit(self.allowed),
        }
        no_timely_action = F.isnull("first_action_at") | (
            F.col("first_action_at") > F.col("due_at")
        )
        changes = trigger_waits.withColumns(time_columns).withColumn(
            "is_present", no_timely_action & is_due
        )
        self.table.merge(changes, change_id)

    def read(self) -> DataFrame:
        return self.table.read()
