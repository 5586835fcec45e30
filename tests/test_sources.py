"""Test log reading, ingestion and table write guarantees."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from rulegauge import DateRange, Logs
from rulegauge.plans import backfill, daily
from rulegauge.plans.landing import ingest_logs
from rulegauge.quality.quarantine import quarantine_logs
from rulegauge.sources import schemas
from rulegauge.sources.snapshots import SnapshotTable
from rulegauge.sources.tables import Database, DayTable
from tests.comparison import assert_same_rows
from tests.made_up import action, at, trigger

SCHEMA = schemas.columns(("n", schemas.INT), "year", "month", "day")


@pytest.fixture
def rows(spark):
    """Return a factory for DataFrames with `SCHEMA`'s columns from (January day, n) pairs."""

    def make_df(*pairs):
        values = [("2024", "01", f"{day:02d}", n) for day, n in pairs]
        return spark.createDataFrame(
            values, "year string, month string, day string, n long"
        )

    return make_df


@pytest.fixture
def table(warehouse, rows) -> DayTable:
    day_table = DayTable(warehouse, "numbers", SCHEMA).ensure()
    day_table.append(rows((1, 10), (2, 20), (3, 30)))
    return day_table


def content(table: DayTable) -> list[tuple[int, int]]:
    return sorted((int(row.day), row.n) for row in table.read().collect())


def with_failing_column(rows):
    return rows.withColumn(
        "n", F.when(F.col("n") > 0, F.raise_error("lost")).otherwise(0)
    )


def test_append_conforms_column_order_and_types(table):
    assert table.read().schema == SCHEMA
    assert table.days() == [date(2024, 1, day) for day in (1, 2, 3)]


def test_replace_day_is_idempotent(table, rows):
    untouched_files = set(table.read([date(2024, 1, 1), date(2024, 1, 3)]).inputFiles())
    for _ in range(2):
        table.replace_day(rows((2, 21)), date(2024, 1, 2))
    assert content(table) == [(1, 10), (2, 21), (3, 30)]
    assert len(untouched_files) == 2 and untouched_files < set(
        table.read().inputFiles()
    )


def test_replace_day_with_empty_input_clears_partition(table, rows):
    table.replace_day(rows(), date(2024, 1, 2))
    assert content(table) == [(1, 10), (3, 30)]


def test_replace_days_clears_partitions_missing_from_input(table, rows):
    table.replace_days(rows((3, 31), (4, 40)), DateRange(first=date(2024, 1, 2)))
    assert content(table) == [(1, 10), (3, 31), (4, 40)]


def test_replace_days_clears_cached_partitions_missing_from_input(spark, table, rows):
    spark.sql(f"CACHE TABLE {table.identifier}")
    table.replace_days(rows((3, 31)), DateRange(first=date(2024, 1, 2)))
    assert content(table) == [(1, 10), (3, 31)]
    spark.catalog.uncacheTable(table.identifier)


def test_externally_created_table_keeps_partitions_outside_replaced_range(
    spark, warehouse, rows
):
    warehouse.ensure()
    table = DayTable(warehouse, "inherited", SCHEMA)
    existing_df = rows((1, 10), (2, 20)).to(SCHEMA)
    existing_df.write.saveAsTable(table.identifier, partitionBy=table.partition_columns)
    table.ensure().replace_days(rows((2, 21)), DateRange(first=date(2024, 1, 2)))
    assert content(table) == [(1, 10), (2, 21)]


def test_failed_replace_days_preserves_existing_rows(table, rows):
    with pytest.raises(Exception, match="lost"):
        table.replace_days(with_failing_column(rows((2, 21))))
    assert content(table) == [(1, 10), (2, 20), (3, 30)]


@pytest.mark.parametrize(
    "write",
    [
        lambda table, df: table.replace_day(df, date(2024, 1, 4)),
        lambda table, df: table.replace_days(df, [date(2024, 1, 4)]),
        DayTable.append,
    ],
)
def test_ignores_uncommitted_files_from_killed_write(table, rows, write):
    stale_task_dir = (
        "_temporary/0/task_202401040000_0001_m_000000/year=2024/month=01/day=04"
    )
    rows((4, 99)).to(SCHEMA).select("n").write.parquet(
        f"{table.location}/{stale_task_dir}"
    )
    write(table, rows((4, 40)))
    assert content(table) == [(1, 10), (2, 20), (3, 30), (4, 40)]


def test_cleared_rows_do_not_reappear_after_an_append(table, rows):
    table.clear_days([date(2024, 1, 2)])
    table.append(rows((2, 22)))
    assert content(table) == [(1, 10), (2, 22), (3, 30)]


def test_ensure_registers_existing_files_when_table_is_not_in_catalog(spark, table):
    other_db = Database(spark, table.database.location, name="adopted")
    assert content(DayTable(other_db, "numbers", SCHEMA).ensure()) == content(table)


def test_equivalent_paths_resolve_to_same_database(spark, tmp_path, rows):
    folder = tmp_path / "it's [mine]"
    relative_db = Database(spark, f"{os.path.relpath(folder)}/")
    assert relative_db == Database(spark, str(folder))
    DayTable(relative_db, "numbers", SCHEMA).ensure().append(rows((1, 10)))
    alias_table = DayTable(
        Database(spark, str(folder), name="respelt"), "numbers", SCHEMA
    ).ensure()
    assert content(alias_table) == [(1, 10)]


def test_ensure_raises_on_schema_mismatch(table):
    with pytest.raises(schemas.SchemaMismatchError, match="n is int, expected string"):
        DayTable(
            table.database, "numbers", schemas.columns("n", "year", "month", "day")
        ).ensure()


def summed(both):
    return both.groupBy("year", "month", "day").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_buckets(spark, tmp_path, rows):
    snapshots = SnapshotTable(spark, str(tmp_path))
    snapshots.merge("all", rows(*((day, 1) for day in range(1, 21))), ["day"], summed)
    snapshots.merge("one", rows((7, 1)), ["day"], summed)
    assert len(list(tmp_path.glob("*-one/rows/bucket=*"))) == 1
    assert_same_rows(
        snapshots.read(), rows(*((day, 1 + (day == 7)) for day in range(1, 21)))
    )


def test_merge_is_idempotent_and_atomic(spark, tmp_path, rows):
    snapshots = SnapshotTable(spark, str(tmp_path / "totals"))
    assert snapshots.merge("monday", rows((1, 1)), ["day"], summed)
    with pytest.raises(Exception, match="lost"):
        snapshots.merge(
            "tuesday",
            rows((1, 2)),
            ["day"],
            lambda both: with_failing_column(summed(both)),
        )
    assert_same_rows(snapshots.read(), rows((1, 1)))

    assert snapshots.merge("tuesday", rows((1, 2), (2, 5)), ["day"], summed)
    assert not snapshots.merge("monday", rows((1, 1)), ["day"], summed)
    assert_same_rows(snapshots.read(), rows((1, 3), (2, 5)))
    assert snapshots.batches() == ["monday", "tuesday"]


def test_normalizes_flattened_columns_and_timezone_aware_timestamps(spark, logs_of):
    base_logs = logs_of(
        [trigger(1, "03-31 02:00:00")], [action(1, "03-31 02:30:00.000007")]
    )
    flat_df = base_logs.decisions.withColumnsRenamed(
        schemas.FLATTENED_NAMES["decision_events"]
    )
    tz_aware_df = base_logs.actions.withColumnRenamed(
        "action", "event_type"
    ).withColumn(
        "meta_received_timestamp",
        F.lit("2024-03-31 02:30:00.000007Z").cast("timestamp"),
    )
    logs = Logs(spark, flat_df, tz_aware_df.drop("received_at"))
    assert_same_rows(logs.decisions, base_logs.decisions)
    assert logs.actions.first().received_at == at("03-31 02:30:00.000007")
    assert logs.zones == base_logs.zones


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("action"), "action is missing"),
        (lambda df: df.drop("day"), "day is missing"),
        (lambda df: df.withColumn("month", F.lit(1)), "month is int"),
        (
            lambda df: df.withColumn("ad_id", F.lit("1")),
            "ad_id is string, expected bigint",
        ),
    ],
)
def test_ingest_rejects_missing_or_mistyped_column(
    logs_of, warehouse, tmp_path, spoil, complaint
):
    path = str(tmp_path / "spoilt")
    spoil(logs_of(actions=[action(1, "01-15 10:00:00")]).actions).write.parquet(path)
    with pytest.raises(schemas.SchemaMismatchError, match=complaint):
        ingest_logs(
            Logs(warehouse.spark, moderator_actions=path),
            warehouse,
            ["moderator_actions"],
        )


def test_reingesting_a_day_overwrites_its_partition(
    spark, logs_of, warehouse, tmp_path
):
    def ingest(logs, target=warehouse):
        return ingest_logs(logs, target, ["moderator_actions"])[0]

    ingest(logs_of(actions=[action(1, "01-01 10:00:00"), action(2, "01-02 10:00:00")]))
    ingested = ingest(logs_of(actions=[action(3, "01-02 10:00:00")]))
    copy = ingest(
        Logs(spark, moderator_actions=ingested.location),
        Database(spark, f"{tmp_path}/copy"),
    )
    assert_same_rows(copy.read().select("ad_id", "day"), [(1, "01"), (3, "02")])


@pytest.mark.parametrize(
    "named_as", ["path", "catalog table", "store that only Spark reads"]
)
def test_file_with_missing_column_fails_only_loads_that_read_it(
    spark, logs_of, warehouse, tmp_path, named_as
):
    triggers = [trigger(1, f"04-0{day} 09:00:00", "reject") for day in (1, 5)]
    raw_logs = logs_of(triggers, [action(1, "04-01 10:00:00")])
    decisions, actions, _ = ingest_logs(raw_logs, Database(spark, f"{tmp_path}/landed"))
    daily.load_hits(raw_logs, warehouse, date(2024, 4, 1))
    invalid_df = raw_logs.decisions.drop("matches_json", "year", "month", "day").limit(
        0
    )
    invalid_df.write.parquet(
        f"{decisions.location}/year=2024/month=04/day=01", mode="append"
    )
    mount_key = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '')}.link./logs"
    spark._jsc.hadoopConfiguration().set(mount_key, decisions.database.location)
    sources = {
        "path": decisions.location,
        "catalog table": decisions.read(),
        "store that only Spark reads": f"viewfs://{mount_key.split('.')[3]}/logs/decision_events",
    }
    logs = Logs(spark, sources[named_as], actions.location)

    for failing_load in (
        lambda: daily.load_hits(logs, warehouse, date(2024, 4, 2)),
        lambda: backfill.backfill_hits(logs, warehouse),
        lambda: ingest_logs(logs, warehouse, ["decision_events"]),
    ):
        error_pattern = "decision_events, file .*day=01/part.*: matches_json is missing"
        with pytest.raises(schemas.SchemaMismatchError, match=error_pattern):
            failing_load()
    daily.load_hits(logs, warehouse, date(2024, 4, 5))
    assert_same_rows(warehouse.hits.read().select("day"), [("01",), ("05",)])


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, unruly, warehouse, monkeypatch
):
    monkeypatch.setattr(type(unruly.actions), "persist", None)
    quarantine_logs(unruly, warehouse)
    for name in schemas.LOG_SCHEMAS:
        clean_df, quarantined_df = (
            Logs(spark, **{name: f"{warehouse.location}/{name}/status={status}"}).log(
                name
            )
            for status in ("clean", "quarantined")
        )
        assert_same_rows(clean_df.unionByName(quarantined_df), unruly.log(name))
