"""Tests for upserts with out-of-order batches."""

from rulegauge.plans import upserts
from rulegauge.sources.snapshots import SnapshotTable
from tests.comparison import assert_same_rows
from tests.made_up import action, at, trigger


def test_older_match_is_counted_without_overwriting_catalog_attributes(
    spark, logs_of, tmp_path
):
    catalog = SnapshotTable(spark, str(tmp_path))
    batches = {
        "newer": [trigger(1, "04-02 10:00:00", matches=["f|1|new"])],
        "older": [
            trigger(
                2, "04-01 10:00:00", matches=["f|1|old|reject", "g|2", "no version"]
            )
        ],
    }
    for batch_id in ("newer", "older", "older"):
        upserts.merge_filter_catalog(
            catalog, batch_id, logs_of(batches[batch_id]).decisions
        )
    first = at("04-01 10:00:00")
    last = at("04-02 10:00:00")
    assert_same_rows(
        upserts.read_filter_catalog(catalog).drop("site_code"),
        [
            ("f", "1", "new", None, first, last, 2),
            ("g", "2", None, None, first, first, 1),
        ],
    )


def test_ties_across_batches_resolve_to_max_step_and_min_action(
    spark, logs_of, tmp_path
):
    ad_states = SnapshotTable(spark, str(tmp_path))
    batches = {
        "one": logs_of(actions=[action(1, "04-02 10:00:00", "edit")]),
        "two": logs_of(
            [trigger(1, "04-01 09:00:00")], [action(1, "04-02 10:00:00", "reject")]
        ),
        "three": logs_of(actions=[action(1, "04-01 10:00:00", "accept")]),
    }
    for batch_id, logs in batches.items():
        upserts.merge_ad_states(ad_states, batch_id, logs.decisions, logs.actions)
    expected = (
        "1",
        "pl",
        at("04-01 09:00:00"),
        at("04-02 10:00:00"),
        "action_reject",
        "edit",
    )
    assert_same_rows(upserts.read_ad_states(ad_states), [expected])
