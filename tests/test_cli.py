"""End-to-end tests for the CLI commands, from argument parsing to output tables."""

import pytest

from rulegauge.cli import main
from rulegauge.reports.stored import REPORTS
from rulegauge.sources.schemas import FLATTENED_NAMES, SchemaMismatchError
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS
from tests.comparison import assert_same_rows
from tests.made_up import (
    SPAM_MATCH,
    action,
    make_embedded_verdicts,
    trigger,
    verdict,
    write_logs,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    decisions = [trigger(1, "04-01 09:00:00"), trigger(2, "04-02 09:00:00", "reject")]
    verdicts = [
        verdict(
            1,
            "04-01",
            "ad-scorer",
            other_verdicts=make_embedded_verdicts(0, [SPAM_MATCH]),
        )
    ]
    return write_logs(
        tmp_path / "raw", decisions, [action(1, "04-01 10:00:00")], verdicts
    )


def test_land_then_refresh_backfill_and_stream(spark, folder, tmp_path):
    main(
        [
            "land",
            "--logs",
            folder,
            "--target",
            f"{tmp_path}/landed",
            "--database",
            "landed",
        ]
    )
    source_args = [
        *("--decision-events", f"{tmp_path}/landed/decision_events"),
        *("--moderator-actions", "table:landed.moderator_actions"),
        *("--verdict-events", "table:landed.verdict_events"),
    ]
    target_args = ["--target", f"{tmp_path}/out", "--database", "dashboards"]

    main(
        [
            "refresh",
            *source_args,
            *target_args,
            "--date",
            "2024-04-01",
            "--mend-first-slot",
        ]
    )
    for table in ("hits", "redundancy", "decision_counts", "review_samples"):
        assert spark.table(f"dashboards.filter_{table}").count() == 1

    main(["backfill", *source_args, *target_args, "--first", "2024-04-02"])
    hits_df = spark.table("dashboards.filter_hits").select("day", "moderator_decision")
    assert_same_rows(hits_df, [("01", "accept"), ("02", "autoreject")])

    main(["stream", "auto_rejects", *source_args, *target_args])
    assert spark.read.parquet(f"{tmp_path}/out/auto_rejects").count() == 1


def test_loads_exports_without_time_zones_and_reports_on_date_range(
    spark, folder, tmp_path
):
    for log, column_mapping in FLATTENED_NAMES.items():
        flattened_df = spark.read.parquet(f"{folder}/{log}.parquet").withColumnsRenamed(
            column_mapping
        )
        flattened_df.write.parquet(
            f"{tmp_path}/exports/{log}.parquet", partitionBy=DAY_PARTITION_COLUMNS
        )
    main(["backfill", "--logs", f"{tmp_path}/exports", "--target", f"{tmp_path}/out"])

    main(
        [
            "stream",
            "auto_rejects",
            "--logs",
            f"{tmp_path}/exports",
            "--target",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/auto_rejects").count() == 1

    report_args = ["--warehouse", f"{tmp_path}/out", "--first", "2024-04-02"]
    for name in REPORTS:
        main(["report", name, *report_args, "--output", f"{tmp_path}/{name}"])
    report_df = spark.read.parquet(f"{tmp_path}/filter_report")
    assert_same_rows(report_df, [("pl", "f1", "1", 0, 0, 0, 1, 1, 0, 0, 0, None, None)])


def test_rejects_log_with_mismatched_schema(folder, tmp_path):
    mismatched_args = [
        "--logs",
        folder,
        "--verdict-events",
        f"{folder}/decision_events.parquet",
    ]
    with pytest.raises(SchemaMismatchError, match="verdict_type is missing"):
        main(
            [
                "refresh",
                *mismatched_args,
                "--target",
                f"{tmp_path}/out",
                "--date",
                "2024-04-01",
            ]
        )


def test_query_writes_its_result(spark, folder, tmp_path):
    main(["query", "trigger_fates", "--logs", folder, "--output", f"{tmp_path}/fates"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fates").select("fate"), [("reviewed",)]
    )


def test_query_validates_and_applies_settings(spark, folder, tmp_path):
    query_args = [
        "query",
        "backfill_filter_hits",
        "--logs",
        folder,
        "--output",
        f"{tmp_path}/hits",
    ]
    with pytest.raises(SystemExit, match="it has: .'days'"):
        main([*query_args, "--set", "day=2024-04-02"])
    main([*query_args, "--set", "days=2024-04-02.."])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/hits").select("day"), [("02",)])


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "filter_hits",
        "filter_evasion",
        "stream_auto_rejects",
    } <= descriptions.keys()
