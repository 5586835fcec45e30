"""Test the hits table and its derived tables against hand-computed results."""

from datetime import date

import pytest

from rulegauge import DateRange, LoadOptions
from rulegauge.operators import dashboard
from rulegauge.operators.hits import filter_hits
from tests.comparison import assert_same_rows
from tests.made_up import SCAM_MATCH, TRUNCATED_MATCH, SPAM_MATCH, action, at, trigger

DAY = DateRange.of(date(2024, 1, 15))


@pytest.fixture
def hits_of(logs_of):
    def build_hits(decisions, actions=(), days=DAY, options=LoadOptions()):
        logs = logs_of(decisions, actions)
        return filter_hits(logs.decisions, logs.actions, logs.zones, days, options)

    return build_hits


def test_computes_daily_hits_counts_and_samples(hits_of):
    decisions = [
        trigger(1, "01-15 08:00:00"),
        trigger(1, "01-15 09:10:50.900", matches=[SPAM_MATCH, TRUNCATED_MATCH]),
        trigger(2, "01-14 17:30:00", "postmoderate", site="kz"),
        trigger(3, "01-15 08:00:00", "reject", [SCAM_MATCH], site="ro"),
        trigger(4, "01-15 22:30:00", "reject", [SCAM_MATCH], site="ro"),
        trigger(5, "01-15 12:00:00"),
        trigger(6, "01-15 12:00:00", "reject", [SCAM_MATCH], site="xx"),
    ]
    actions = [
        action(1, "01-15 09:12:10", "edit"),
        action(1, "01-15 11:00:00"),
        action(1, "01-15 11:30:00", "skip"),
        action(2, "01-14 18:30:00", site="kz"),
        action(5, "01-15 12:00:00", "reject"),
    ]
    hits_df = hits_of(decisions, actions)

    queued_at = at("01-15 10:10:50")
    edited_at = at("01-15 10:12:10")
    accepted_at = at("01-15 12:00:00")
    columns = ["ad_id", "filter_id", "moderator_decision", "date_diff_min", "hours"]
    assert_same_rows(
        hits_df.select(*columns, "trigger_timestamp", "moderator_decision_timestamp"),
        [
            ("1", "f1", "edit", "1", "10", queued_at, edited_at),
            ("1", "f6", "edit", "1", "10", queued_at, edited_at),
            ("1", "f1", "accept", "109", "12", queued_at, accepted_at),
            ("1", "f6", "accept", "109", "12", queued_at, accepted_at),
            (
                "2",
                "f1",
                "accept",
                "60",
                "0",
                at("01-14 23:30:00"),
                at("01-15 00:30:00"),
            ),
            ("3", "f2", "autoreject", None, "10", at("01-15 10:00:00"), None),
        ],
    )
    counts_df = dashboard.count_decisions(hits_df).select(
        "total_decisions", "year", "month", "day"
    )
    assert_same_rows(counts_df, [(1, "2024", "01", "15")] * 6)
    samples_df = dashboard.review_samples(hits_df).select("ad_id", "filter_id")
    assert_same_rows(samples_df, [("1", "f1"), ("1", "f6"), ("2", "f1")])


@pytest.mark.parametrize(
    ("rival", "winner"),
    [
        pytest.param(
            trigger(1, "01-15 09:00:30", matches=[SCAM_MATCH]), "f2", id="later-wins"
        ),
        pytest.param(
            trigger(1, "01-15 09:30:00", matches=[]), None, id="empty-list-still-wins"
        ),
        pytest.param(
            trigger(1, "01-15 09:30:00", "accept", [SCAM_MATCH]), "f1", id="not-queued"
        ),
        pytest.param(
            trigger(1, "01-15 10:00:00", matches=[SCAM_MATCH]), "f1", id="same-instant"
        ),
        pytest.param(
            trigger(1, "01-15 09:00:00", "postmoderate", [SCAM_MATCH]),
            "f1",
            id="tie-decision",
        ),
        pytest.param(
            trigger(1, "01-15 09:00:00", matches=[SCAM_MATCH]), "f2", id="tie-text"
        ),
        pytest.param(
            trigger(1, "01-15 09:00:00", matches=None), "f1", id="tie-null-is-least"
        ),
        pytest.param(
            trigger("001", "01-15 09:30:00", matches=[SCAM_MATCH]), "f1", id="padded-id"
        ),
        pytest.param(
            trigger(1, "01-15 09:30:00", matches=[], site="ro"), "f1", id="other-site"
        ),
        pytest.param(
            trigger(1, "01-15 09:30:00", matches=[], arrived="01-16"), "f1", id="late"
        ),
    ],
)
def test_attributes_action_to_latest_eligible_trigger(hits_of, rival, winner):
    hits_df = hits_of(
        [trigger(1, "01-15 09:00:00"), rival], [action(1, "01-15 10:00:00")]
    )
    assert [hit.filter_id for hit in hits_df.collect()] == ([winner] if winner else [])


def test_deduplicates_simultaneous_actions_to_min_action_name(hits_of):
    actions = [
        action(1, "01-15 10:00:00", name) for name in ("edit", "accept", "accept")
    ]
    hits_df = hits_of([trigger(1, "01-15 09:00:00")], actions)
    assert [hit.moderator_decision for hit in hits_df.collect()] == ["accept"]


def test_latency_is_elapsed_time_across_dst_transition(hits_of):
    day = DateRange.of(date(2024, 3, 31))
    (hit,) = hits_of(
        [trigger(1, "03-31 00:50:00")], [action(1, "03-31 01:10:00")], day
    ).collect()
    assert (hit.date_diff_min, hit.moderator_decision_timestamp) == (
        "20",
        at("03-31 03:10:00"),
    )


def test_longer_lookback_finds_older_trigger(hits_of):
    events = [trigger(1, "01-13 09:00:00")], [action(1, "01-15 10:00:00")]
    assert hits_of(*events).count() == 0
    assert hits_of(*events, options=LoadOptions(lookback_days=2)).count() == 1


def test_auto_reject_counts_include_duplicates_and_exclude_null_ad_ids(hits_of):
    duplicates = [trigger(1, "01-15 09:00:00", "reject")] * 2
    hits_df = hits_of(
        [*duplicates, trigger(None, "01-15 09:00:00", "reject", [SCAM_MATCH])]
    )
    counts_df = dashboard.count_decisions(hits_df).select(
        "filter_id", "total_decisions"
    )
    assert_same_rows(counts_df, [("f1", 2), ("f2", 0)])


def test_samples_keep_latest_five_per_filter_and_sort_lexicographically(hits_of):
    matches = ["2|1", "10|1"]
    decisions = [
        trigger(ad, f"01-15 0{ad}:00:00", matches=matches) for ad in range(1, 8)
    ]
    hits_df = hits_of(decisions, [action(ad, "01-15 12:00:00") for ad in range(1, 8)])
    samples = dashboard.order_samples(dashboard.review_samples(hits_df)).collect()
    assert [sample.filter_id for sample in samples] == ["10"] * 5 + ["2"] * 5
    assert {sample.ad_id for sample in samples} == set("34567")
