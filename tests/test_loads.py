"""Test daily loads and backfills: reruns, failure recovery, strict mode and the sample purge."""

import dataclasses
from datetime import date

import pytest
from pyspark.sql import functions as F

from rulegauge import DateRange, LoadOptions, Warehouse
from rulegauge.operators.dashboard import count_decisions
from rulegauge.plans import backfill, daily
from rulegauge.quality.gate import MalformedInputError
from tests.comparison import assert_same_rows
from tests.made_up import action, trigger, verdict

MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)


@pytest.fixture
def other_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "other"))


def test_backfill_matches_daily_runs(unruly, warehouse, other_warehouse):
    days = DateRange(MARCH_31, APRIL_1)
    backfill.backfill_tables(unruly, warehouse, days)
    for day in days.dates():
        daily.refresh_day(unruly, other_warehouse, day)
    for table in ("hits", "redundancy", "counts"):
        assert getattr(warehouse, table).days() == days.dates()
        assert_same_rows(
            getattr(warehouse, table).read(), getattr(other_warehouse, table).read()
        )


def test_failed_run_reports_failing_table_and_recovers_on_restart(
    spark, unruly, warehouse
):
    previous_date = date(2024, 4, 2)
    run_date = date(2024, 4, 3)
    for day in (previous_date, run_date):
        daily.refresh_day(unruly, warehouse, day)
    expected_totals = daily.compute_control_totals(warehouse).collect()

    warehouse.redundancy.clear_days([run_date])
    failing_verdicts_df = unruly.verdicts.withColumn(
        "rules_json", F.raise_error("lost").cast("string")
    )
    failing_logs = dataclasses.replace(unruly, verdict_events=failing_verdicts_df)
    with pytest.raises(daily.DailyLoadError) as exc_info:
        daily.refresh_day(failing_logs, warehouse, run_date)
    assert (exc_info.value.table, exc_info.value.finished) == (
        "filter_redundancy",
        ["filter_hits"],
    )
    assert warehouse.redundancy.read([previous_date]).count() > 0

    restarted_warehouse = Warehouse(spark, warehouse.location, name="restarted")
    daily.refresh_day(unruly, restarted_warehouse, run_date)
    assert_same_rows(daily.compute_control_totals(restarted_warehouse), expected_totals)


def test_rerun_with_empty_input_clears_only_run_date_partition(logs_of, warehouse):
    rejects = [trigger(1, f"{day} 10:00:00", "reject") for day in ("03-31", "04-01")]
    backfill.backfill_tables(logs_of(rejects), warehouse)
    report_df = daily.rerun_day(logs_of(), warehouse, APRIL_1)
    assert_same_rows(
        report_df, [(MARCH_31, "pl", 1, 1, 1, 1), (APRIL_1, "pl", 1, 0, 1, 0)]
    )


# The truncated JSON arrays and the invalid timestamp are synthetic test data.
@pytest.mark.parametrize(
    ("decisions", "verdicts", "cause"),
    [
        (
            [trigger(1, "03-31 10:00:00", matches='["f1')],
            [],
            "filter_hits .* 1 unreadable match",
        ),
        (
            [trigger(1, "04-01 10:00:00", received="noon")],
            [],
            "filter_hits .* 1 unreadable times",
        ),
        (
            [],
            [verdict(1, "04-01", matches="")],
            "filter_redundancy .* 1 unreadable match",
        ),
    ],
)
def test_strict_mode_reports_cause_and_preserves_existing_data(
    logs_of, warehouse, decisions, verdicts, cause
):
    strict_options = LoadOptions(strict=True)
    daily.load_hits(
        logs_of([trigger(1, "04-01 10:00:00", "reject")]),
        warehouse,
        APRIL_1,
        strict_options,
    )
    with pytest.raises(MalformedInputError, match=cause):
        daily.refresh_day(
            logs_of(decisions, verdicts=verdicts), warehouse, APRIL_1, strict_options
        )
    assert warehouse.hits.read().count() == 1


def test_purge_compares_date_parts_unless_fix_is_enabled():
    partition_dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 2),
    ]
    run_date = date(2024, 2, 1)
    assert daily.get_days_to_purge(partition_dates, run_date, LoadOptions()) == [
        date(2024, 1, 1)
    ]
    assert (
        daily.get_days_to_purge(
            partition_dates, run_date, LoadOptions(mend_sample_purge=True)
        )
        == partition_dates[:3]
    )


@pytest.mark.parametrize(("mended", "copies"), [(False, 2), (True, 1)])
def test_samples_are_duplicated_at_month_boundary_unless_fix_is_enabled(
    logs_of, warehouse, mended, copies
):
    logs = logs_of([trigger(1, "03-31 09:00:00")], [action(1, "03-31 10:00:00")])
    daily.load_hits(logs, warehouse, MARCH_31)
    for day in (MARCH_31, APRIL_1):
        daily.load_samples(warehouse, day, LoadOptions(mend_sample_purge=mended))
    assert warehouse.samples.read().count() == copies


def test_sample_files_are_sorted_by_site_filter_and_version(spark, unruly, warehouse):
    daily.load_hits(unruly, warehouse, APRIL_1)
    daily.load_samples(warehouse, APRIL_1)
    (path,) = warehouse.samples.read().inputFiles()
    keys = (
        spark.read.parquet(path)
        .select("site_code", "filter_id", "filter_version")
        .collect()
    )
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])


def test_resumed_backfill_skips_completed_days_and_overwrites_uncheckpointed_day(
    logs_of, warehouse, monkeypatch
):
    days = DateRange(MARCH_31, date(2024, 4, 2)).dates()
    rejects = [trigger(1, f"{day:%m-%d} 10:00:00", "reject") for day in days]
    backfill.backfill_hits(logs_of(rejects), warehouse)
    original_record = backfill.BackfillCheckpoint.record

    def fail_on_april_1(checkpoint, completed_days):
        if APRIL_1 in completed_days:
            raise InterruptedError
        original_record(checkpoint, completed_days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill.BackfillCheckpoint, "record", fail_on_april_1)
        backfill.backfill_counts(warehouse, "rebuild", days_per_commit=1)
    march_files = warehouse.counts.read([MARCH_31]).inputFiles()

    assert backfill.backfill_counts(warehouse, "rebuild") == days[1:]
    assert backfill.backfill_counts(warehouse, "rebuild") == []
    assert warehouse.counts.read([MARCH_31]).inputFiles() == march_files
    assert_same_rows(warehouse.counts.read(), count_decisions(warehouse.hits.read()))
