"""Query entry points that run the models on a folder of logs.

Predictive models use a time-based split: they train on earlier logs and predict on later ones.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegauge.functions.times import timestamp_ntz_literal
from rulegauge.models import filters, rejection, routing, workload
from rulegauge.operators.attribution import reviews
from rulegauge.operators.events import ended_in
from rulegauge.session import make_unique_location, materialize
from rulegauge.sources.logs import Logs
from rulegauge.vocabulary import AD_KEY

HOLDOUT_FROM = datetime(2024, 4, 4)
FORECAST_FROM = date(2024, 4, 5)


def _load_reviews(logs: Logs) -> DataFrame:
    return reviews(logs.decisions, logs.actions)


def _split_train_holdout(
    logs: Logs, holdout_from: datetime
) -> tuple[DataFrame, DataFrame]:
    all_reviews = materialize(_load_reviews(logs))
    is_holdout = F.col("action_at") >= timestamp_ntz_literal(holdout_from)
    return all_reviews.where(~is_holdout), all_reviews.where(is_holdout)


def smoothed_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed reject rates that are stable for filters with few reviews."""
    return filters.smoothed_reject_rates(_load_reviews(Logs.in_folder(spark, folder)))


def filter_rejection_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate filter strength by attributing rejections among filters that fire together."""
    return filters.filter_rejection_strength(
        _load_reviews(Logs.in_folder(spark, folder))
    )


def filter_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group filters into four clusters by their review outcomes."""
    return filters.filter_behaviour_clusters(
        _load_reviews(Logs.in_folder(spark, folder))
    )


def rejection_model(
    spark: SparkSession, folder: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted rejection probability and actual outcome of each holdout review."""
    training, holdout = _split_train_holdout(
        Logs.in_folder(spark, folder), holdout_from
    )
    model_path = make_unique_location(spark, "rejection-model")
    rejection.train_rejection_model(training, model_path)
    return rejection.score_triggers(holdout, model_path).select(
        *AD_KEY, "action_at", ended_in("reject").alias("rejected"), "reject_probability"
    )


def review_latency_model(
    spark: SparkSession, folder: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted and actual latency of each holdout review."""
    logs = Logs.in_folder(spark, folder)
    training, holdout = _split_train_holdout(logs, holdout_from)
    model = workload.train_latency_model(training, logs.zones)
    predictions = workload.predict_latency(holdout, logs.zones, model)
    return predictions.select(*AD_KEY, "action_at", "latency_min", "predicted_min")


def queue_volume_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return a three-day forecast of queued ads per site and hour, with the actual counts."""
    logs = Logs.in_folder(spark, folder)
    return workload.queue_volume_forecast(logs.decisions, logs.zones, start)


def _evaluate_routing_policy(
    logs: Logs, flags: DataFrame, holdout_from: datetime
) -> DataFrame:
    is_holdout = F.col("action_at") >= timestamp_ntz_literal(holdout_from)
    cases = routing.aggregate_review_cases(_load_reviews(logs), flags, is_holdout)
    return routing.evaluate_rules(cases, materialize(routing.learn_rules(cases)))


def learn_routing_policy(
    spark: SparkSession, folder: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Learn each site's auto-moderation rules and report their saved reviews and errors."""
    logs = Logs.in_folder(spark, folder)
    return _evaluate_routing_policy(
        logs, routing.get_flags_by_arrival_day(logs.verdicts), holdout_from
    )


def timed_routing_policy(
    spark: SparkSession, folder: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Learn and evaluate routing rules using scorer flags with second-precision timestamps."""
    logs = Logs.in_folder(spark, folder)
    return _evaluate_routing_policy(
        logs, routing.get_flags_by_event_time(logs.timed), holdout_from
    )
