"""Test the models against simple baselines on holdout data, and on messy or empty logs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rulegauge.algorithms.kmeans import fit_best_centres
from rulegauge.models import filters, queries, rejection, routing, workload
from rulegauge.operators.attribution import reviews
from rulegauge.sources.schemas import TIMED_VERDICTS_SCHEMA
from tests.comparison import query_shared_relations, assert_same_rows
from tests.made_up import (
    SCAM_MATCH,
    SPAM_MATCH,
    action,
    at,
    trigger,
    verdict,
    write_logs,
)

HOLDOUT_CONDITION = "action_at >= TIMESTAMP '2024-04-04'"


def reviewed(
    first_ad_id: int, day: str, match: str, outcomes: list[str]
) -> tuple[list, list]:
    """Build one trigger and one moderator action per outcome, all for the same filter."""
    ad_ids = range(first_ad_id, first_ad_id + len(outcomes))
    triggers = [trigger(ad, f"{day} 09:00:00", matches=[match]) for ad in ad_ids]
    return triggers, [
        action(ad, f"{day} 10:00:00", name) for ad, name in zip(ad_ids, outcomes)
    ]


def concat_logs(*parts: tuple[list, list]) -> list[list]:
    return [sum(logs, []) for logs in zip(*parts)]


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: np.ndarray, scores: np.ndarray) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def collect_labels_and_predictions(
    result_df, baseline_sql: str, folder: str
) -> list[np.ndarray]:
    """Return labels, model predictions and baseline predictions (each result's last column)."""
    model_rows = sorted(result_df.collect())
    baseline_rows = sorted(query_shared_relations(baseline_sql, folder))
    assert [row[:-1] for row in model_rows] == [row[:-1] for row in baseline_rows]
    selections = ((model_rows, -2), (model_rows, -1), (baseline_rows, -1))
    return [np.array([row[index] for row in rows]) for rows, index in selections]


def test_rejection_model_matches_mean_filter_rate_baseline(spark, sample_folder):
    labels, predictions, baseline = collect_labels_and_predictions(
        queries.rejection_model(spark, sample_folder),
        f"""SELECT ad_id, site_code, action_at, r.moderator_decision = 'reject',
            avg(coalesce(rate, 0.5))
        FROM review_rows r LEFT JOIN filter_reviews USING (ad_id, site_code, action_at)
        LEFT JOIN (
            SELECT site_code, filter_id,
                (count(*) FILTER (moderator_decision = 'reject') + 1) / (count(*) + 2) AS rate
            FROM filter_reviews WHERE NOT {HOLDOUT_CONDITION} GROUP BY ALL
        ) USING (site_code, filter_id)
        WHERE {HOLDOUT_CONDITION} GROUP BY ALL""",
        sample_folder,
    )
    assert roc_auc(labels, predictions) >= roc_auc(labels, baseline) - 0.03
    assert log_loss(labels, predictions) <= 1.1 * log_loss(labels, baseline)


def test_saved_model_scores_unseen_filters_and_null_match_lists(
    spark, logs_of, tmp_path
):
    accepted = reviewed(0, "04-01", SPAM_MATCH, ["accept"] * 20)
    logs = logs_of(
        *concat_logs(accepted, reviewed(20, "04-01", SCAM_MATCH, ["reject"] * 20))
    )
    rejection.train_rejection_model(
        reviews(logs.decisions, logs.actions), f"{tmp_path}/model"
    )
    match_lists = [SPAM_MATCH], [SCAM_MATCH], ["new", None], [], None
    triggers_df = spark.createDataFrame(
        [
            (n, "zz", "premoderate", match_list)
            for n, match_list in enumerate(match_lists)
        ],
        "n long, site_code string, filter_decision string, match_list array<string>",
    )
    scored = rejection.score_triggers(triggers_df, f"{tmp_path}/model").collect()
    accepted_score, rejected_score, *unseen_scores = (
        row.reject_probability for row in sorted(scored)
    )
    assert (
        0
        < accepted_score
        < min(unseen_scores)
        <= max(unseen_scores)
        < rejected_score
        < 1
    )


def test_rare_features_affect_scores_at_high_cardinality(spark, tmp_path):
    first_filter_id = F.col("id") * 100
    matches = F.sequence(first_filter_id, first_filter_id + 99).cast("array<string>")
    outcome = F.when(F.col("id") % 2 == 0, "reject").otherwise("accept")
    triggers_df = spark.range(1400).withColumns(
        {
            "site_code": F.lit("pl"),
            "filter_decision": F.lit("premoderate"),
            "match_list": matches,
        }
    )
    train_df = triggers_df.union(triggers_df).withColumn("moderator_decision", outcome)
    rejection.train_rejection_model(train_df, f"{tmp_path}/model")
    assert spark.read.parquet(f"{tmp_path}/model/signals").count() == 280_002
    scored = (
        rejection.score_triggers(triggers_df, f"{tmp_path}/model")
        .drop("match_list")
        .collect()
    )
    assert all((row.reject_probability > 0.5) == (row.id % 2 == 0) for row in scored)


def test_forecast_preserves_volume_of_sparse_spikes(logs_of):
    logs = logs_of([trigger(1, f"04-0{day} 10:00:00") for day in (1, 3)] * 1100)
    forecast_df = workload.queue_volume_forecast(
        logs.decisions, logs.zones, date(2024, 4, 5)
    )
    assert max(row.forecast for row in forecast_df.collect()) == pytest.approx(
        2200 / 11, rel=0.02
    )


def test_latency_model_beats_queue_mean_baseline(spark, sample_folder):
    labels, predictions, baseline = collect_labels_and_predictions(
        queries.review_latency_model(spark, sample_folder),
        f"""SELECT ad_id, site_code, action_at, latency_min,
            avg(ln(1 + latency_min)) FILTER (NOT {HOLDOUT_CONDITION}) OVER (PARTITION BY filter_decision)
        FROM review_rows QUALIFY {HOLDOUT_CONDITION}""",
        sample_folder,
    )
    assert (
        abs(np.log1p(predictions) - np.log1p(labels)).mean()
        <= abs(baseline - np.log1p(labels)).mean()
    )


def test_forecast_beats_hour_of_day_mean_baseline(spark, sample_folder):
    labels, predictions, baseline = collect_labels_and_predictions(
        queries.queue_volume_forecast(spark, sample_folder),
        """SELECT g.site_code, hour_start,
            count(*) FILTER (date_trunc('hour', trigger_at) = hour_start),
            count(*) FILTER (partition_day < DATE '2024-04-05'
                AND trigger_at::DATE BETWEEN DATE '2024-03-25' AND DATE '2024-04-04') / 11
        FROM (
            SELECT site_code, TIMESTAMP '2024-04-05' + to_hours(unnest(range(72))) AS hour_start
            FROM site_zones
        ) g
        LEFT JOIN (FROM triggers WHERE decision IN ('premoderate', 'postmoderate')) t
            ON t.site_code = g.site_code AND hour(trigger_at) = hour(hour_start)
        GROUP BY ALL""",
        sample_folder,
    )
    assert ((predictions - labels) ** 2).sum() <= ((baseline - labels) ** 2).sum()


def test_forecast_ignores_future_and_late_arriving_events(logs_of):
    def run_forecast(decisions):
        logs = logs_of(decisions)
        return workload.queue_volume_forecast(
            logs.decisions, logs.zones, date(2024, 4, 5)
        )

    history = [trigger(1, "04-03 10:00:00")]
    after_cutoff = [
        trigger(2, "04-04 10:00:00", arrived="04-05"),
        trigger(3, "04-05 10:00:00", arrived="04-04"),
    ]
    assert_same_rows(
        run_forecast(history + after_cutoff).drop("actual"),
        run_forecast(history).drop("actual"),
    )


@pytest.mark.parametrize("logs", ["unruly_folder", "empty_folder"])
def test_predictions_stay_in_range_on_messy_or_empty_logs(spark, request, logs):
    folder = request.getfixturevalue(logs)
    ((holdout_count,),) = query_shared_relations(
        f"SELECT count(*) FROM review_rows WHERE {HOLDOUT_CONDITION}", folder
    )
    probs = [row[-1] for row in queries.rejection_model(spark, folder).collect()]
    latencies = [
        row[-1] for row in queries.review_latency_model(spark, folder).collect()
    ]
    volumes = [
        row[-1] for row in queries.queue_volume_forecast(spark, folder).collect()
    ]
    assert (len(probs), len(latencies), len(volumes)) == (
        holdout_count,
        holdout_count,
        7 * 72,
    )
    assert all(0 < prob < 1 for prob in probs)
    assert all(0 <= prediction < np.inf for prediction in latencies + volumes)


def test_clusters_are_tighter_than_reject_share_bins(spark, sample_folder):
    clusters_df = queries.filter_behaviour_clusters(spark, sample_folder)
    expected_sql = """SELECT site_code, filter_id, avg((moderator_decision = 'accept')::INT),
        avg((moderator_decision = 'edit')::INT), avg((moderator_decision = 'reject')::INT)
        FROM filter_reviews GROUP BY ALL HAVING count(*) >= 10"""
    assert_same_rows(
        clusters_df.drop("cluster_id"),
        query_shared_relations(expected_sql, sample_folder),
    )

    pdf = clusters_df.toPandas()
    points = pdf[["accept_share", "edit_share", "reject_share"]]
    cluster_ids = pdf["cluster_id"]

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert sorted(set(cluster_ids)) == [0, 1, 2, 3]
    assert compute_inertia(cluster_ids) <= compute_inertia(
        np.minimum(pdf["reject_share"].to_numpy() // 0.25, 3)
    )
    centroids = points.groupby(cluster_ids).mean().to_numpy()
    nearest_ids = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_ids == cluster_ids).mean() >= 0.98


def test_kmeans_raises_if_every_initialization_leaves_an_empty_cluster(spark):
    points_df = spark.createDataFrame([([0.0],), ([1.0],)], "point array<double>")
    with pytest.raises(RuntimeError, match="left a cluster empty"):
        fit_best_centres(points_df, [[[0.0], [9.0]]])


def test_each_distinct_point_gets_a_cluster_when_fewer_than_k(logs_of):
    outcomes = {"a|1": "accept", "b|1": "accept", "c|1": "reject"}
    parts = (
        reviewed(10 * n, "04-01", m, [outcomes[m]] * 10) for n, m in enumerate(outcomes)
    )
    logs = logs_of(*concat_logs(*parts))
    clusters_df = filters.filter_behaviour_clusters(
        reviews(logs.decisions, logs.actions)
    )
    assert_same_rows(
        clusters_df.select("filter_id", "cluster_id"), [("a", 1), ("b", 1), ("c", 0)]
    )


def test_routing_policy_recovers_known_rules_and_counts_holdout_errors(spark, tmp_path):
    decisions, actions = concat_logs(
        reviewed(0, "04-01", SCAM_MATCH, ["reject"] * 40),
        reviewed(100, "04-01", SPAM_MATCH, ["accept"] * 60),
        reviewed(200, "04-01", "f3|1", ["accept", "reject"] * 20),
        reviewed(300, "04-01", "f3|1", ["reject"] * 30),
        reviewed(400, "04-05", SPAM_MATCH, ["accept", "edit", "reject"]),
        reviewed(500, "04-05", "f3|1", ["accept"]),
    )
    flags = [verdict(ad, "03-31", "ad-scorer", site="pl") for ad in range(300, 330)]
    flags += [verdict(ad, "04-01", "ad-scorer", site="pl") for ad in range(201, 240, 2)]
    policy_df = queries.learn_routing_policy(
        spark, write_logs(tmp_path, decisions, actions, flags)
    )
    assert_same_rows(
        policy_df.drop("site_code"),
        [
            (1, "filter f2 fires", "reject", 40, 0, 0, 0, 0.0),
            (
                2,
                "filter f3 fires and the scorer has flagged the ad",
                "reject",
                30,
                0,
                0,
                0,
                0.0,
            ),
            (3, "filter f1 fires", "accept", 60, 0, 3, 1, 0.75),
            (4, "otherwise", "review", 40, 0, 1, 0, 0.25),
        ],
    )


def test_ignores_flags_raised_after_trigger(spark, logs_of):
    logs = logs_of(*reviewed(1, "04-01", SPAM_MATCH, ["accept", "reject"]))
    times = {1: at("04-01 08:59:59"), 2: at("04-01 09:00:01")}
    rows = [
        (ad, "pl", "ad-scorer", "ad.verdict.reject", times[ad], "", "", "")
        for ad in times
    ]
    flags_df = routing.get_flags_by_event_time(
        spark.createDataFrame(rows, TIMED_VERDICTS_SCHEMA)
    )
    cases_df = routing.aggregate_review_cases(
        reviews(logs.decisions, logs.actions), flags_df, F.lit(False)
    )
    assert_same_rows(cases_df.select("scored", "rejected"), [(True, 0), (False, 1)])


@pytest.mark.parametrize(
    "learn", [queries.learn_routing_policy, queries.timed_routing_policy]
)
def test_routing_policy_automates_holdout_reviews_with_low_error_rate(
    spark, sample_folder, learn
):
    policy_pdf = learn(spark, sample_folder).toPandas()
    ((holdout_count,),) = query_shared_relations(
        f"SELECT count(*) FROM review_rows WHERE {HOLDOUT_CONDITION}", sample_folder
    )
    automated_count = policy_pdf.loc[
        policy_pdf["route"] != "review", "holdout_reviews"
    ].sum()
    assert policy_pdf["holdout_reviews"].sum() == holdout_count
    assert automated_count >= 0.05 * holdout_count
    assert policy_pdf["holdout_errors"].sum() <= 0.15 * automated_count
