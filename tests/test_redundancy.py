"""Test the redundancy scores against hand-calculated values."""

import pytest

from rulegauge import LoadOptions
from rulegauge.operators import redundancy
from tests.comparison import assert_same_rows
from tests.made_up import (
    SCAM_MATCH,
    SPAM_MATCH,
    make_embedded_verdicts,
    trigger,
    verdict,
)

METRIC_COLUMNS = [
    "filter_detection",
    "filter_detection_only",
    "avg_filter_false_positive",
    "filter_false_positive_only",
]
REJECTIONS = [trigger(ad, "01-15 08:00:00", "reject", site="ro") for ad in (3, 4)]
VERDICTS = [
    verdict(3, "01-15", matches=[SCAM_MATCH], rules='["ad-filters"]'),
    verdict(3, "01-15", matches=[SCAM_MATCH], rules="[]"),
    verdict(4, "01-15", matches=[SCAM_MATCH]),
    verdict(
        4, "01-15", "ad-scorer", other_verdicts=make_embedded_verdicts(1, [SCAM_MATCH])
    ),
    verdict(
        7,
        "01-15",
        "ad-scorer",
        "premoderate",
        other_verdicts=make_embedded_verdicts(1, [SCAM_MATCH]),
    ),
    verdict(
        8,
        "01-15",
        "image-check",
        "accept",
        other_verdicts=make_embedded_verdicts(0, [SCAM_MATCH]),
    ),
]


@pytest.fixture
def scores_of(logs_of):
    def compute_scores(verdicts, options=LoadOptions()):
        logs = logs_of(REJECTIONS, verdicts=verdicts)
        return redundancy.filter_redundancy(
            logs.verdicts, logs.decisions, options=options
        )

    return compute_scores


@pytest.mark.parametrize(
    ("first_slot", "shared", "expected"),
    [
        (False, False, (3, 1, 0.25, 1)),
        (True, False, (3, 1, 0.4, 2)),
        (False, True, (3, 1, 0.25, 0)),
        (True, True, (3, 1, 0.4, 1)),
    ],
)
def test_scores_with_and_without_each_fix(scores_of, first_slot, shared, expected):
    options = LoadOptions(
        mend_first_slot=first_slot, mend_shared_false_positives=shared
    )
    assert_same_rows(scores_of(VERDICTS, options).select(METRIC_COLUMNS), [expected])


def test_coverage_and_precision(scores_of):
    scores_df = redundancy.add_filter_precision(
        redundancy.add_filter_coverage(scores_of(VERDICTS))
    )
    assert_same_rows(scores_df.select("coverage", "precision_pct"), [(200 / 3, 75.0)])


def test_hit_with_null_ad_id_only_lowers_false_positive_mean(scores_of):
    verdicts = [verdict(ad, "01-15", matches=[SCAM_MATCH]) for ad in (None, 9)]
    assert_same_rows(scores_of(verdicts).select(METRIC_COLUMNS), [(0, 0, 0.5, 1)])


def test_deduplicates_match_lists_by_parsed_content_and_order(scores_of):
    variants = [
        [SCAM_MATCH, SPAM_MATCH],
        f'["{SCAM_MATCH}"   ,"{SPAM_MATCH}"]',
        [SPAM_MATCH, SCAM_MATCH],
    ]
    scores_df = scores_of(
        [verdict(3, "01-15", matches=variant) for variant in variants]
    )
    assert_same_rows(
        scores_df.select("filter_id", "filter_detection"), [("f1", 2), ("f2", 2)]
    )


def test_rejection_counts_only_for_same_day_verdicts(scores_of):
    verdicts = [
        verdict(3, day, matches=[SCAM_MATCH], rules="[ ]") for day in ("01-15", "01-16")
    ]
    expected = [("15", 1, 0, 0.0, 0), ("16", 0, 0, 1.0, 1)]
    assert_same_rows(scores_of(verdicts).select("day", *METRIC_COLUMNS), expected)
