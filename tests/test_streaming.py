"""Tests for streaming jobs under restarts, failures and late-arriving data."""

import dataclasses
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rulegauge import Logs
from rulegauge.sources.schemas import LOG_SCHEMAS, columns
from rulegauge.sources.tables import Database, PartitionedTable
from rulegauge.streaming import reviews, sinks
from rulegauge.streaming.appends import AutoRejects, DistinctDecisions
from rulegauge.streaming.bursts import ResubmissionBursts
from rulegauge.streaming.feeds import read_log_stream
from rulegauge.streaming.monitoring import (
    FilterFirings,
    FilterRedundancy,
    RunawayFilterAlerts,
)
from rulegauge.streaming.reviews import ActionAttribution, OverdueReviews, ReviewSamples
from tests.comparison import assert_same_rows
from tests.made_up import (
    SCAM_MATCH,
    SPAM_MATCH,
    action,
    at,
    trigger,
    verdict,
    write_log,
)


class StreamingJobHarness:
    """Manages source directories and a target database, restarting the job for each delivery."""

    def __init__(self, target: Database, source_dir: Path) -> None:
        self.target = target
        self._folder = source_dir
        self._files = count()
        for name in LOG_SCHEMAS:
            (source_dir / name).mkdir(parents=True)

    def deliver(self, make_job, decisions=(), actions=(), verdicts=()):
        for name, rows in zip(LOG_SCHEMAS, (decisions, actions, verdicts)):
            if rows:
                write_log(
                    self._folder / name / f"{next(self._files)}.parquet", name, rows
                )
        spark = self.target.spark
        job = make_job(self.target)
        feeds = {
            name: read_log_stream(spark, name, str(self._folder / name))
            for name in job.reads
        }
        job.catch_up(dataclasses.replace(Logs(spark), **feeds))
        return job.read()


@pytest.fixture
def live(warehouse, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(warehouse, tmp_path / "feeds")


@pytest.fixture
def deliver_and_crash(live, monkeypatch):
    """Deliver rows to a job and fail it after a partial write to its changes table."""
    original_replace = PartitionedTable.replace_partitions

    def deliver(make_job, *logs):
        def fail_after_partial_write(table, df, **kwargs):
            if table.name != f"{make_job.name}_changes":
                return original_replace(table, df, **kwargs)
            original_replace(table, df.limit(1).withColumn("is_present", F.lit(False)))
            raise InterruptedError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(
                PartitionedTable, "replace_partitions", fail_after_partial_write
            )
            with pytest.raises(StreamingQueryException, match="power cut"):
                live.deliver(make_job, *logs)

    return deliver


@contextmanager
def unreadable(journal: sinks.Journal, shards: list[int]) -> Iterator[None]:
    """Temporarily corrupt the given shards' files so that any batch reading them fails."""
    root = Path(journal.table.location.removeprefix("file:"))
    backups = {
        f: f.read_bytes() for n in shards for f in root.glob(f"*/*/shard={n}/*.parquet")
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_auto_rejects_are_written_once_to_local_date_partition(live):
    malformed = trigger(
        2, "04-01 10:00:00", "reject", '["f1'
    )  # Synthetic unparseable match list.
    live.deliver(AutoRejects, [trigger(1, "04-01 22:30:00", "reject"), malformed])
    late_event = trigger(3, "03-30 10:00:00", "reject", arrived="04-02")
    result = live.deliver(AutoRejects, [late_event]).select(
        "ad_id", "month", "day", "hours"
    )
    assert_same_rows(result, [("1", "04", "02", "0"), ("3", "03", "30", "11")])


def test_deduplicates_redelivered_event_after_restart(live):
    event = trigger(None, "03-25 10:00:00")
    live.deliver(DistinctDecisions, [event, event])
    result = live.deliver(
        DistinctDecisions, [{**event, "day": "31"}, {**event, "ad_id": ""}]
    )
    assert_same_rows(result.select("ad_id"), [(None,), ("",)])


def test_firing_counts_recover_from_crash_and_include_late_rows(
    live, deliver_and_crash
):
    live.deliver(
        FilterFirings, [trigger(1, "03-31 02:10:00"), trigger(2, "03-31 05:00:00")]
    )
    deliver_and_crash(
        FilterFirings, [trigger(3, "03-31 02:59:59", "reject", arrived="04-05")]
    )
    assert_same_rows(
        live.deliver(FilterFirings).select(
            "hour_start", "firings", "queued", "autorejected"
        ),
        [(at("03-31 02:00:00"), 2, 1, 1), (at("03-31 05:00:00"), 1, 1, 0)],
    )


def test_catalog_query_returns_only_latest_row_version(spark, live):
    for minute in (10, 20):
        result = live.deliver(FilterFirings, [trigger(1, f"03-31 05:{minute}:00")])
    assert_same_rows(spark.table(f"{live.target.identifier}.filter_firings"), result)
    assert_same_rows(result.select("firings"), [(2,)])


def test_late_trigger_creates_review_and_closer_trigger_updates_it(
    live, deliver_and_crash
):
    actions = [action(ad, "04-01 10:00:00") for ad in (1, 2)]
    assert live.deliver(ActionAttribution, actions=actions).count() == 0
    live.deliver(ActionAttribution, [trigger(ad, "03-31 10:00:00") for ad in (1, 2)])
    deliver_and_crash(
        ActionAttribution, [trigger(1, "04-01 09:00:00", matches=[SCAM_MATCH])]
    )
    result = live.deliver(ActionAttribution).select(
        "ad_id", "match_list", "latency_min"
    )
    assert_same_rows(result, [("1", [SCAM_MATCH], 60), ("2", [SPAM_MATCH], 1440)])


def test_sentinel_timestamps_do_not_fail_stream(live):
    sentinels = ["0000-01-01T00:00:00Z", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    triggers = [
        trigger(ad, "04-01 09:00:00", received=t) for ad, t in enumerate(sentinels)
    ]
    actions = [action(ad, "04-01 10:00:00") for ad in range(3)]
    result = live.deliver(ActionAttribution, triggers, actions)
    assert_same_rows(result.select("ad_id", F.year("trigger_at")), [("0", 0), ("1", 1)])


def test_retracted_sample_is_replaced_by_next_candidate(live):
    def make_job(target):
        return ReviewSamples(target, size=2)

    triggers = [trigger(ad, f"04-01 0{ad}:00:00") for ad in (1, 2, 3)]
    result = live.deliver(
        make_job, triggers, [action(ad, "04-01 10:00:00") for ad in (1, 2, 3)]
    )
    assert_same_rows(result.select("place", "ad_id"), [(1, "3"), (2, "2")])
    result = live.deliver(make_job, [trigger(3, "04-01 09:00:00", matches=[])])
    assert_same_rows(result.select("place", "ad_id"), [(1, "2"), (2, "1")])


def test_overall_samples_are_ranked_from_daily_top_n_only(live, monkeypatch):
    original_merge = sinks.ResultTable.merge
    input_files = {}

    def merge_spy(table, df, *args, **kwargs):
        input_files[table.changes.table.name] = " ".join(df.inputFiles())
        return original_merge(table, df, *args, **kwargs)

    def make_job(target):
        return ReviewSamples(target, size=2)

    monkeypatch.setattr(sinks.ResultTable, "merge", merge_spy)
    days = {1: "03-30", 2: "03-31", 3: "04-01"}
    events = [trigger(ad, f"{day} 08:00:00") for ad, day in days.items()]
    live.deliver(
        make_job, events, [action(ad, f"{day} 10:00:00") for ad, day in days.items()]
    )
    result = live.deliver(
        make_job, [events[1], trigger(3, "04-01 09:00:00", matches=[SCAM_MATCH])]
    )
    assert_same_rows(
        result.select("filter_id", "place", "ad_id"),
        [("f1", 1, "2"), ("f1", 2, "1"), ("f2", 1, "3")],
    )
    assert "sampled_reviews_changes" in input_files["daily_samples_changes"]
    assert "sampled_reviews_changes" not in input_files["live_review_samples_changes"]


def test_overdue_ads_are_emitted_after_deadline_and_can_be_retracted(live):
    def get_ad_ids(df):
        return sorted(row.ad_id for row in df.collect())

    assert (
        get_ad_ids(live.deliver(OverdueReviews, [trigger(1, "03-28 23:30:00")])) == []
    )
    assert get_ad_ids(live.deliver(OverdueReviews, [trigger(2, "04-02 08:00:00")])) == [
        "1"
    ]
    assert (
        get_ad_ids(live.deliver(OverdueReviews, actions=[action(1, "03-29 00:30:00")]))
        == []
    )
    job = OverdueReviews(live.target)
    job.finish()
    assert get_ad_ids(job.read()) == ["2"]


def test_late_row_merges_two_sessions_across_midnight(live, deliver_and_crash):
    before_midnight = [
        trigger(ad, f"03-31 23:{m}:00") for m in (20, 30, 40) for ad in (1, 2)
    ]
    after_midnight = [
        trigger(1, f"04-01 00:{m}:00", "reject", [SCAM_MATCH]) for m in (40, 45, 50)
    ]
    assert (
        live.deliver(ResubmissionBursts, before_midnight + after_midnight).count() == 3
    )
    deliver_and_crash(ResubmissionBursts, [trigger(1, "04-01 00:10:00")])
    assert_same_rows(
        live.deliver(ResubmissionBursts),
        [
            ("1", "pl", at("03-31 23:20:00"), at("04-01 00:50:00"), 7, 3, 2),
            ("2", "pl", at("03-31 23:20:00"), at("03-31 23:40:00"), 3, 0, 1),
        ],
    )


def test_late_unmatched_ads_retract_alerts(live):
    matched = [trigger(ad, "04-01 02:00:00") for ad in range(5)]
    assert live.deliver(RunawayFilterAlerts, matched).count() == 6
    unmatched = [trigger(ad, "04-01 01:00:00", matches=[]) for ad in range(5, 10)]
    result = live.deliver(RunawayFilterAlerts, unmatched)
    assert_same_rows(result, [("pl", "f1", at("04-01 02:00:00"), 5, 5, 1.0)])


def test_new_events_update_scores_without_rewriting_other_days(live):
    def get_april_counts(df):
        count_cols = [
            "filter_detection",
            "filter_detection_only",
            "filter_false_positive_only",
        ]
        return tuple(df.where("month = '04'").select(count_cols).first())

    hits = [verdict(1, day, matches=[SPAM_MATCH]) for day in ("03-31", "04-01")]
    result = live.deliver(FilterRedundancy, verdicts=hits)
    march_files = result.where("month = '03'").inputFiles()
    assert get_april_counts(result) == (0, 0, 1)
    rejection = trigger(1, "04-01 10:00:00", "reject", site="ro")
    assert get_april_counts(
        live.deliver(FilterRedundancy, [rejection], verdicts=hits[1:])
    ) == (1, 1, 0)
    result = live.deliver(FilterRedundancy, verdicts=[verdict(1, "04-01", "ad-scorer")])
    assert get_april_counts(result) == (1, 0, 0)
    assert result.where("month = '03'").inputFiles() == march_files


def test_attribution_reads_only_affected_days_and_carried_over_state(live):
    history = [
        trigger(ad, f"03-{day} 10:00:00") for day in range(10, 20) for ad in (1, 2)
    ]
    live.deliver(ActionAttribution, history)
    journal = ActionAttribution(live.target).journal
    with unreadable(journal, journal.shards()):
        result = live.deliver(ActionAttribution, actions=[action(1, "04-01 10:00:00")])
    assert_same_rows(
        result.select("ad_id", "trigger_at"), [("1", at("03-19 10:00:00"))]
    )


def test_large_batch_does_not_sort_ad_history(live, monkeypatch, settings, capsys):
    def explain_and_stage(df, *args):
        df.explain()
        return sinks.staged(df, *args)

    triggers = [
        trigger(1, time)
        for time in ("03-31 10:00:00", "04-01 08:00:00", "04-01 08:00:00")
    ]
    live.deliver(ActionAttribution, triggers, [action(1, "04-01 12:00:00")])
    monkeypatch.setattr("rulegauge.algorithms.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr(reviews, "staged", explain_and_stage)
    actions = [action(1, f"04-01 0{hour}:00:00") for hour in (7, 9, 9)]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = live.deliver(
            ActionAttribution, [trigger(1, "04-01 11:30:00")], actions
        )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Sort" not in plan
    assert_same_rows(result.select("latency_min"), [(1260,), (60,), (30,)])


def test_session_is_extended_without_reading_earlier_days(live):
    live.deliver(ResubmissionBursts, [trigger(1, f"03-31 23:{m}:00") for m in (40, 50)])
    journal = ResubmissionBursts(live.target).journal
    with unreadable(journal, journal.shards()):
        result = live.deliver(ResubmissionBursts, [trigger(1, "04-01 00:10:00")])
    assert_same_rows(
        result, [("1", "pl", at("03-31 23:40:00"), at("04-01 00:10:00"), 3, 0, 1)]
    )


def test_future_timestamp_does_not_mark_reviews_overdue(live):
    live.deliver(
        OverdueReviews, [trigger(1, "04-01 08:00:00", received="2099-01-01T00:00:00Z")]
    )
    assert live.deliver(OverdueReviews, [trigger(2, "04-01 08:00:00")]).count() == 0
    job = OverdueReviews(live.target)
    job.finish()
    assert_same_rows(job.read().select("ad_id"), [("1",), ("2",)])


def test_partially_written_compaction_loses_no_rows(warehouse):
    journal = sinks.Journal(warehouse, "pages", columns("page"), F.length("page"))
    batch_df = warehouse.spark.sql("VALUES ('a'), ('bb') AS visits(page)")
    for batch_id in range(2):
        journal.record(batch_df, batch_id)
    batch_range = {"first_batch": F.lit(0), "last_batch": F.lit(1)}
    journal.table.replace_partitions(journal.read([1]).withColumns(batch_range))
    journal.record(batch_df, 2)
    assert_same_rows(journal.read().select("page"), [("a",), ("bb",)] * 3)


def test_compacts_old_batches_without_double_counting_after_crash(
    warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_RUNS", 3)
    totals = sinks.RunningTotals(
        warehouse, "visits", columns("page"), ["n"], F.length("page")
    )
    batch_df = warehouse.spark.sql("VALUES ('a', 1), ('bb', 10) AS visits(page, n)")
    for batch_id in range(3):
        totals.add(batch_df, batch_id)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "clear", lambda *_: 1 / 0)
        totals.add(batch_df, 3)
    assert_same_rows(totals.read([1, 2]).select("page", "n"), [("a", 3), ("bb", 30)])

    for batch_id in range(3, 7):
        totals.add(batch_df, batch_id)
    assert_same_rows(totals.read([1, 2]).select("page", "n"), [("a", 7), ("bb", 70)])
    assert (
        len(list(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")))
        <= 3 * 2
    )
