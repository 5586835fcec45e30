"""Streaming jobs that monitor filters: hourly firings, runaway alerts and redundancy scores."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from rulegauge.algorithms.joins import skew_safe_lookup
from rulegauge.functions.days import to_clamped_date, day_partition_columns
from rulegauge.functions.matches import distinct_filter_ids
from rulegauge.functions.times import HOUR, slot_index, slot_start
from rulegauge.operators import events, redundancy
from rulegauge.operators.matches import decode_matches
from rulegauge.options import DEFAULT_OPTIONS, LoadOptions
from rulegauge.sources.logs import Logs
from rulegauge.sources.schemas import (
    DOUBLE,
    FILTER_REDUNDANCY_SCHEMA,
    FLAG,
    LONG,
    TEXTS,
    TIME,
    columns,
)
from rulegauge.sources.tables import Database, DayTable
from rulegauge.streaming.job import StreamJob
from rulegauge.streaming.sinks import (
    Journal,
    ResultTable,
    RunningTotals,
    day_shard,
    collect_distinct_values,
    staged,
)
from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS, FILTER_KEY

_FILTER_HOUR_KEY = [*FILTER_KEY, "hour_start"]


def _shards_to_dates(day_shards: list[int]) -> list[date]:
    return [date.fromordinal(day) for day in day_shards]


class FilterFirings(StreamJob):
    """Maintains firing counts per filter and UTC hour. Late events are counted by event time.

    Each batch adds its counts to the stored totals, so no streaming state is needed for past hours.
    """

    name = "filter_firings"

    def __init__(self, target: Database) -> None:
        super().__init__(target)
        count_fields = (("firings", LONG), ("queued", LONG), ("autorejected", LONG))
        schema = columns(*FILTER_KEY, ("hour_start", TIME), *count_fields)
        self.table = ResultTable(
            target, self.name, schema, _FILTER_HOUR_KEY, day_shard("hour_start")
        )

    def writer(self, streams: Logs) -> DataStreamWriter:
        timestamped_df = events.firings(streams.decisions).dropna(subset="trigger_at")
        hour_start = slot_start(slot_index(F.col("trigger_at"), HOUR), HOUR).alias(
            "hour_start"
        )
        firings_df = timestamped_df.select(*FILTER_KEY, hour_start, "filter_decision")
        return firings_df.writeStream.foreachBatch(self.apply)

    def apply(self, firings_df: DataFrame, batch_id: int) -> None:
        counts = {
            "firings": F.count("*"),
            "queued": F.count_if(events.is_queued()),
            "autorejected": F.count_if(events.is_auto_reject()),
        }
        delta_df = firings_df.groupBy(_FILTER_HOUR_KEY).agg(
            *(expr.alias(name) for name, expr in counts.items())
        )
        delta_df = staged(delta_df, self.target, self.name)
        existing_df = self.table.read(
            collect_distinct_values(delta_df, self.table.shard), before=batch_id
        )
        grouped = (
            existing_df.join(delta_df, _FILTER_HOUR_KEY, "semi")
            .unionByName(delta_df)
            .groupBy(_FILTER_HOUR_KEY)
        )
        self.table.merge(
            grouped.agg(*(F.sum(name).alias(name) for name in counts)), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


def find_newly_seen_ads(
    observations_df: DataFrame, hours: int, batch_id: int
) -> DataFrame:
    """Count the distinct ads that a batch adds to each filter's sliding windows.

    Windows are `hours` long and start on every full hour. `observations_df` contains the ad key, a
    `filter_id`, an `hour` index and the `batch_id` in which the row arrived.
    """

    def collect_windows(condition: Column) -> Column:
        seen_hours = F.collect_set(F.when(condition, F.col("hour")))
        return F.flatten(
            F.transform(seen_hours, lambda hour: F.sequence(hour - hours + 1, hour))
        )

    is_new = F.col("batch_id") == batch_id
    return (
        observations_df.groupBy(*FILTER_KEY, "ad_id")
        .agg(
            F.array_except(collect_windows(is_new), collect_windows(~is_new)).alias(
                "windows"
            )
        )
        .withColumn("window", F.explode("windows"))
        .groupBy(*FILTER_KEY, slot_start(F.col("window"), HOUR).alias("window_start"))
        .agg(F.count("*").alias("filter_ads"))
    )


class RunawayFilterAlerts(StreamJob):
    """Maintains alerts for windows in which a filter fired on over `max_share` of its site's ads.

    Each batch looks up its ads in the surrounding hours and increments a window's counts only for
    ads new to that window. Alerts are derived from the counts, so a late event can retract one.
    """

    name = "runaway_filter_alerts"

    def __init__(
        self, target: Database, hours: int = 6, min_ads: int = 5, max_share: float = 0.5
    ) -> None:
        super().__init__(target)
        self.hours = hours
        self.min_ads = min_ads
        self.max_share = max_share
        journal_schema = columns(*AD_KEY, "filter_id", ("hour", LONG))
        key_fields = [*FILTER_KEY, ("window_start", TIME)]
        shard_by_hours = F.floor(F.col("hour") / hours)
        shard_by_day = day_shard("window_start")
        self.journal = Journal(
            target, f"{self.name}_journal", journal_schema, shard_by_hours
        )
        self.counts = RunningTotals(
            target, self.name, columns(*key_fields), ["filter_ads"], shard_by_day
        )
        metric_fields = (("filter_ads", LONG), ("site_ads", LONG), ("ad_share", DOUBLE))
        self.table = DayTable(
            target,
            self.name,
            columns(*key_fields, *metric_fields, *DAY_PARTITION_COLUMNS),
        ).ensure()

    def writer(self, streams: Logs) -> DataStreamWriter:
        triggers_df = events.drop_null_ad_or_time(
            events.select_filter_triggers(streams.decisions), "trigger_at"
        )
        # A null filter ID represents the site-wide total, which includes every ad.
        filter_ids = F.array_append(
            distinct_filter_ids(F.col("match_list")), F.lit(None).cast("string")
        )
        hourly_df = decode_matches(triggers_df).withColumn(
            "hour", slot_index(F.col("trigger_at"), HOUR)
        )
        observations_df = hourly_df.select(
            *AD_KEY, "hour", F.explode(filter_ids).alias("filter_id")
        )
        return observations_df.writeStream.foreachBatch(self.apply)

    def apply(self, observations_df: DataFrame, batch_id: int) -> None:
        shards = self.journal.record(observations_df.distinct(), batch_id)
        journal_df = self.journal.read(
            {shard + offset for shard in shards for offset in (-1, 0, 1)}
        )
        history_df = skew_safe_lookup(
            journal_df, self.journal.touched(batch_id, AD_KEY), AD_KEY, "semi"
        )
        days = self.counts.add(
            find_newly_seen_ads(history_df, self.hours, batch_id), batch_id
        )
        site_ads = F.max("filter_ads").over(
            Window.partitionBy("site_code", "window_start")
        )
        alerts_df = (
            self.counts.read(days)
            .withColumns(
                {
                    "site_ads": site_ads,
                    **day_partition_columns(to_clamped_date(F.col("window_start"))),
                }
            )
            .withColumn("ad_share", F.col("filter_ads") / F.col("site_ads"))
            .where(
                (F.col("filter_ads") >= self.min_ads)
                & (F.col("ad_share") > self.max_share)
            )
        )
        self.table.replace_days(
            alerts_df.dropna(subset="filter_id"), _shards_to_dates(days)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*DAY_PARTITION_COLUMNS)


class FilterRedundancy(StreamJob):
    """Incrementally updates the filter redundancy scores.

    Each batch scores the affected ads with and without its own events, then adds the delta to the
    daily totals. The journal stores verdicts already decoded and deduplicated, so no JSON is
    parsed twice.
    """

    name = "live_filter_redundancy"
    reads = ("decision_events", "verdict_events")

    def __init__(
        self, target: Database, options: LoadOptions = DEFAULT_OPTIONS
    ) -> None:
        super().__init__(target)
        self.options = options
        day_field = ("partition_day", DateType())
        shard_by_day = day_shard("partition_day")
        journal_schema = columns(
            *AD_KEY, day_field, "origin", ("match_list", TEXTS), ("co_detected", FLAG)
        )
        self.journal = Journal(
            target, f"{self.name}_journal", journal_schema, shard_by_day
        )
        key_schema = columns("site_code", day_field, "match_text")
        self.totals = RunningTotals(
            target, self.name, key_schema, redundancy.COUNT_COLUMNS, shard_by_day
        )
        self.table = DayTable(target, self.name, FILTER_REDUNDANCY_SCHEMA).ensure()

    def writer(self, streams: Logs) -> DataStreamWriter:
        source_dfs = [
            redundancy.decode_verdicts(streams.verdicts, self.options),
            events.rejections(streams.decisions).withColumn(
                "origin", F.lit("rejected")
            ),
            events.select_scorer_flags(streams.verdicts).withColumn(
                "origin", F.lit("scored")
            ),
        ]
        events_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
        )
        return events_df.writeStream.foreachBatch(self.apply)

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        days = self.journal.record(redundancy.deduplicate_verdicts(events_df), batch_id)
        affected_keys_df = self.journal.touched(batch_id, redundancy.AD_DAY_KEY)
        history_df = skew_safe_lookup(
            self.journal.read(days), affected_keys_df, redundancy.AD_DAY_KEY, "semi"
        )
        history_df = staged(history_df, self.target, self.name)
        current_df = self._classified(history_df).withColumn("sign", F.lit(1))
        previous_df = self._classified(history_df.where(F.col("batch_id") < batch_id))
        delta_df = current_df.union(previous_df.withColumn("sign", F.lit(-1)))
        days = self.totals.add(
            redundancy.aggregate_match_counts(delta_df, F.col("sign")), batch_id
        )
        self.table.replace_days(
            redundancy.build_scorecard(self.totals.read(days)), _shards_to_dates(days)
        )

    def _classified(self, history_df: DataFrame) -> DataFrame:
        flagged_df = redundancy.add_ad_membership_flags(
            redundancy.deduplicate_verdicts(
                history_df.where(F.array_size("match_list") > 0)
            ),
            rejected=history_df.where(F.col("origin") == "rejected"),
            scored=history_df.where(F.col("origin") == "scored"),
        )
        return redundancy.classify_hits(flagged_df, self.options)

    def read(self) -> DataFrame:
        return self.table.read()
