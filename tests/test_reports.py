"""Test reports and audits on one synthetic scenario with hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rulegauge.cli import discover_queries
from tests.comparison import query_shared_relations, assert_same_rows
from tests.made_up import action, at, trigger, verdict, write_logs

QUERIES = discover_queries()
A = "a|1|x|premoderate"
A2 = "a|2|x|premoderate"
B = "b|1|y|reject"
MONDAY, TUESDAY, THURSDAY = (date(2024, 4, day) for day in (1, 2, 4))

DECISIONS = [
    # Premoderated, accepted after ten minutes, and edited later.
    trigger(1, "04-01 10:00:00", "premoderate", [A]),
    # Postmoderated, rejected after half an hour, and accepted later.
    trigger(2, "04-01 10:00:00", "postmoderate", [A, B]),
    trigger(2, "04-01 10:30:00", "reject", None, source="moderator"),
    # Auto-rejected, accepted on appeal, and resubmitted without a match.
    trigger(3, "04-01 09:00:00", "reject", [B]),
    trigger(
        3,
        "04-02 09:00:00",
        "accept",
        None,
        source="moderator",
        moderation_category="appeal",
    ),
    trigger(3, "04-02 10:00:00", "accept", []),
    # Accepted under a filter version that is then rolled back, queued twice more, and rejected.
    trigger(4, "04-02 08:00:00", "premoderate", [A2]),
    trigger(4, "04-04 08:00:00", "premoderate", [A]),
    trigger(4, "04-04 09:00:00", "premoderate", [A]),
    # Rejected with no filter ID in the matches.
    trigger(5, "04-04 10:00:00", "premoderate", [None]),
    trigger(5, "04-04 11:00:00", "reject", None, source=None),
    trigger(6, "04-04 12:00:00", "reject", []),
]
ACTIONS = [
    action(1, "04-01 10:05:00", "skip"),
    action(1, "04-01 10:10:00", "accept"),
    action(1, "04-01 12:00:00", "edit"),
    action(2, "04-01 10:30:00", "reject"),
    action(2, "04-01 11:00:00", "accept"),
    action(4, "04-02 08:20:00", "accept"),
    action(4, "04-04 09:40:00", "reject"),
    action(9, "04-04 09:40:00", "accept"),
]
VERDICTS = [
    *(verdict(ad, "04-01", site="pl", matches=[A]) for ad in (1, 4, 5)),
    verdict(2, "04-01", site="pl", matches=[A, B], rules=["ad-scorer", "ad-filters"]),
    *(verdict(ad, "04-01", "ad-scorer", site="pl") for ad in (2, 7)),
    verdict(8, "04-01", "image-check", "accept", site="pl"),
]

# Expected column types and rows for each query, excluding site_code.
EXPECTED = {
    "filter_queue_costs": (
        "string bigint bigint bigint bigint bigint",
        [("a", 6, 2, 30, 1, 30), ("b", 2, 0, 0, 1, 30)],
    ),
    "filter_blind_spots": (
        "string string bigint bigint double",
        [
            ("moderator", "default", 1, 0, 0.0),
            ("ad-filters", "default", 2, 1, 0.5),
            (None, "default", 1, 1, 1.0),
        ],
    ),
    "false_positive_audit": (
        "string bigint bigint bigint bigint bigint bigint",
        [("a", 3, 1, 0, 1, 1, 0)],
    ),
    "filter_outcome_rates": (
        "string string bigint bigint bigint bigint double double double double",
        [
            ("a", "1", 2, 1, 2, 0, 0.4, 0.2, 0.4, 52.0),
            ("a", "2", 1, 0, 0, 0, 1.0, 0.0, 0.0, 20.0),
            ("b", "1", 1, 0, 1, 1, 0.5, 0.0, 0.5, 45.0),
        ],
    ),
    "warehouse_filter_report": (
        "string string bigint bigint bigint bigint bigint bigint bigint bigint double double",
        [
            ("a", "1", 2, 1, 1, 0, 2, 1, 0, 3, 25.0, 100.0),
            ("a", "2", 1, 0, 0, 0, 1, 0, 0, 0, None, None),
            ("b", "1", 1, 0, 1, 1, 2, 1, 0, 0, 100.0, 100.0),
        ],
    ),
    "trigger_fates": (
        "string timestamp_ntz bigint timestamp_ntz timestamp_ntz string",
        [
            ("1", at("04-01 10:00"), 2, at("04-01 10:10"), None, "reviewed"),
            ("2", at("04-01 10:00"), 2, at("04-01 10:30"), None, "reviewed"),
            (
                "4",
                at("04-02 08:00"),
                2,
                at("04-02 08:20"),
                at("04-04 08:00"),
                "reviewed",
            ),
            (
                "4",
                at("04-04 08:00"),
                1,
                at("04-04 09:40"),
                at("04-04 09:00"),
                "superseded",
            ),
            ("4", at("04-04 09:00"), 1, at("04-04 09:40"), None, "reviewed"),
            ("5", at("04-04 10:00"), 0, None, None, "unanswered"),
        ],
    ),
    "noisiest_filters": (
        "string int bigint bigint double double",
        [("a", 1, 6, 3, 2.5, 5 / 6), ("b", 2, 2, 1, 0.5, 1 / 6)],
    ),
    "filter_overlap_pairs": (
        "string string bigint bigint bigint bigint double",
        [("a", "b", 3, 2, 1, 1, 0.25)],
    ),
    "filter_unique_catches": (
        "string bigint bigint bigint bigint double",
        [("a", 3, 1, 0, 0, 0.25), ("b", 2, 2, 1, 1, 0.5)],
    ),
    "scorer_agreement": (
        "date bigint bigint bigint bigint double",
        [(MONDAY, 1, 3, 1, 1, -0.2)],
    ),
    "detector_combinations": (
        "string bigint bigint double",
        [("ad-filters+ad-scorer", 1, 1, 1.0), ("", 5, 1, 0.2)],
    ),
    "match_format_audit": (
        "string string string string string string bigint",
        [(None, "null", None, None, None, None, 1)],
    ),
    "filter_activity_streaks": (
        "string date date bigint int boolean",
        [
            ("a", MONDAY, TUESDAY, 3, 1, False),
            ("a", THURSDAY, THURSDAY, 2, 0, True),
            ("b", MONDAY, MONDAY, 2, 3, True),
        ],
    ),
    "filter_version_history": (
        "string int string timestamp_ntz timestamp_ntz bigint boolean",
        [
            ("a", 1, "1", at("04-01 10:00"), at("04-02 08:00"), 1, False),
            ("a", 2, "2", at("04-02 08:00"), at("04-04 08:00"), 1, False),
            ("a", 3, "1", at("04-04 08:00"), None, 2, True),
            ("b", 1, "1", at("04-01 09:00"), None, 2, False),
        ],
    ),
    "overturned_autorejects": (
        "string bigint bigint bigint double",
        [("b", 1, 1, 1, 1.0)],
    ),
    "filter_evasion": ("string bigint bigint bigint double", [("b", 1, 1, 1, 1.0)]),
    "repeat_reviews": (
        "string bigint bigint bigint double",
        [("a", 6, 1, 1, 1 / 6), ("b", 2, 0, 0, 0.0)],
    ),
    "decision_latency_percentiles": (
        "string date bigint double bigint bigint bigint bigint",
        [
            ("premoderate", MONDAY, 2, 65.0, 10, 120, 120, 120),
            ("postmoderate", MONDAY, 2, 45.0, 30, 60, 60, 60),
            ("premoderate", TUESDAY, 1, 20.0, 20, 20, 20, 20),
            ("premoderate", THURSDAY, 1, 40.0, 40, 40, 40, 40),
        ],
    ),
    "reconcile_triggers_verdicts": (
        "date string bigint bigint bigint",
        [
            (MONDAY, "a", 2, 0, 2),
            (MONDAY, "b", 1, 1, 0),
            (TUESDAY, "a", 0, 1, 0),
            (THURSDAY, "a", 0, 1, 0),
        ],
    ),
    "filter_retirement_impact": (
        "string string string bigint bigint",
        [
            ("a", "premoderate", "accept", 4, 0),
            ("a", "reject", "reject", 1, 1),
            ("b", "reject", "premoderate", 1, 1),
            ("b", "reject", "accept", 1, 1),
        ],
    ),
    "attribution_loss_funnel": (
        "string bigint double",
        [("counted", 6, 0.75), ("not_final", 1, 0.125), ("no_trigger", 1, 0.125)],
    ),
}


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("story"), DECISIONS, ACTIONS, VERDICTS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_types_and_rows(spark, story, name):
    expected_types, expected_rows = EXPECTED[name]
    result_df = QUERIES[name](spark, story).drop("site_code")
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert_same_rows(result_df, expected_rows)


def test_pair_counts_sum_to_expanded_join_row_count(spark, unruly_folder):
    pairs_df = QUERIES["trigger_action_pairs"](spark, unruly_folder)
    triggers_df = pairs_df.drop(
        "action_at", "moderator_decision", "latency_min"
    ).distinct()
    row_count_df = triggers_df.agg(
        F.sum(F.col("copies") * F.greatest("later_actions", F.lit(1)))
    )
    join_count_sql = """SELECT count(*) FROM triggers t LEFT JOIN final_actions a
        ON a.ad_id = t.ad_id AND a.site_code = t.site_code AND a.action_at > t.trigger_at
        AND t.decision IN ('premoderate', 'postmoderate')"""
    assert_same_rows(
        row_count_df, query_shared_relations(join_count_sql, unruly_folder)
    )


def test_false_positive_audit_reconciles_with_scorecard(spark, unruly_folder):
    audit = QUERIES["false_positive_audit"](spark, unruly_folder).collect()
    scores = QUERIES["filter_scorecard"](spark, unruly_folder).collect()
    assert all(row.false_positives == sum(row[3:]) for row in audit)
    assert sum(row[2] for row in audit) == sum(
        row.filter_false_positive_only for row in scores
    )
