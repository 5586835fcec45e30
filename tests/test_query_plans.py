"""Test the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge import DateRange, Logs
from rulegauge.algorithms.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    skew_safe_lookup,
)
from rulegauge.functions.times import SECOND, timestamp_ntz_literal
from rulegauge.operators.attribution import attribute_actions
from rulegauge.operators.dashboard import review_samples
from rulegauge.operators.hits import filter_hits
from rulegauge.operators.redundancy import filter_redundancy
from rulegauge.plans.landing import ingest_logs
from rulegauge.quality.losses import redundancy_mend_impact
from tests.made_up import at

DAY = DateRange.of(date(2024, 4, 1))
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_loads_prune_partitions_outside_their_window(spark, unruly, warehouse):
    logs = Logs(spark, *(table.read() for table in ingest_logs(unruly, warehouse)))

    def get_partitions(df: DataFrame) -> set[tuple[str, str]]:
        return set(re.findall(r"month=(\d+)/day=(\d+)", " ".join(df.inputFiles())))

    hits_df = filter_hits(logs.decisions, logs.actions, logs.zones, DAY)
    assert get_partitions(hits_df) == {("03", "31"), ("04", "01")}
    assert get_partitions(filter_redundancy(logs.verdicts, logs.decisions, DAY)) == {
        ("04", "01")
    }


def test_hits_use_one_shuffle_no_join_and_one_json_parse_per_outcome_type(unruly, plan):
    plan_text = plan(filter_hits(unruly.decisions, unruly.actions, unruly.zones))
    assert plan_text.count("Exchange") == 1
    assert plan_text.count("from_json") == 2
    assert not re.search("Join|Cartesian|Python", plan_text)


def test_triggers_are_exploded_by_run_date_only_after_shuffle(unruly, plan):
    plan_text = plan(filter_hits(unruly.decisions, unruly.actions, unruly.zones))
    post_shuffle, _, pre_shuffle = plan_text.partition("Exchange")
    assert "explode(run_date" in post_shuffle and "explode(filter(" not in pre_shuffle


def test_redundancy_parses_each_payload_once_and_joins_once(unruly, plan):
    plan_text = plan(filter_redundancy(unruly.verdicts, unruly.decisions))
    assert (
        plan_text.count("$[1].extra"),
        plan_text.count("from_json"),
        plan_text.count("Join "),
    ) == (1, 3, 1)
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


def test_fix_impact_needs_no_more_scans_or_shuffles_than_redundancy(unruly, plan):
    jobs = redundancy_mend_impact, filter_redundancy
    impact_plan, redundancy_plan = (
        plan(job(unruly.verdicts, unruly.decisions)) for job in jobs
    )
    for operator in ("FileScan", "Exchange"):
        assert 0 < impact_plan.count(operator) <= redundancy_plan.count(operator)


def test_sample_limit_is_applied_before_shuffle(warehouse, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(review_samples(warehouse.hits.read()))
    )


@pytest.mark.parametrize("tick", [SECOND, SECOND / 100_000])
def test_skewed_ad_is_spread_across_partitions(spark, settings, tick):
    ad_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    ts = timestamp_ntz_literal(at("03-25 00:00:00")) + F.lit(tick) * F.col("id") * 10
    base_df = spark.range(90_000).withColumns(
        {"ad_id": ad_id, "site_code": F.lit("pl")}
    )
    triggers_df = base_df.withColumns(
        {
            "trigger_at": ts,
            "filter_decision": F.lit("premoderate"),
            "matches_json": F.lit("[]"),
        }
    )
    actions_df = base_df.withColumns(
        {"action_at": ts + F.lit(tick), "moderator_decision": F.lit("edit")}
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        attributed_df = attribute_actions(triggers_df, actions_df)
        sizes = [
            row[1]
            for row in attributed_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 90_000
    assert max(sizes) < 90_000 / 8


def test_lookup_splits_skewed_join_key(spark, settings, plan):
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(40_000, numPartitions=8).withColumn("key", join_key)
    joined_df = skew_safe_lookup(
        df.withColumn("load", F.rand(1)), df.groupBy("key").count(), ["key"]
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings({**NO_BROADCAST_CONF, **skew_join_conf}):
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan(joined_df)


def test_broadcasts_only_within_row_threshold(spark, settings, plan):
    def explain_join(row_count: int) -> str:
        return plan(
            skew_safe_lookup(
                spark.range(9), broadcast_if_small(spark.range(3), row_count), ["id"]
            )
        )

    with settings(NO_BROADCAST_CONF):
        assert "Broadcast" in explain_join(BROADCAST_ROWS)
        assert "Broadcast" not in explain_join(BROADCAST_ROWS + 1)
