"""Convenience functions that run the streaming jobs over a folder of logs.

Each replays the logs in several micro-batches, writes to a new location in the cluster's shared
folder, and returns the output table once all input has been processed.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rulegauge.session import make_unique_location
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import Database
from rulegauge.streaming.appends import AutoRejects, DistinctDecisions
from rulegauge.streaming.bursts import ResubmissionBursts
from rulegauge.streaming.feeds import replay_logs
from rulegauge.streaming.job import StreamJob
from rulegauge.streaming.monitoring import (
    FilterFirings,
    FilterRedundancy,
    RunawayFilterAlerts,
)
from rulegauge.streaming.reviews import ActionAttribution, OverdueReviews, ReviewSamples

Job = TypeVar("Job", bound=StreamJob)

CATCH_UP_BATCHES = 3


def _run_catch_up_job(job_class: type[Job], spark: SparkSession, folder: str) -> Job:
    location = make_unique_location(spark, job_class.name)
    streams = replay_logs(
        Logs.in_folder(spark, folder),
        job_class.reads,
        CATCH_UP_BATCHES,
        f"{location}/feeds",
    )
    job = job_class(Database(spark, location))
    job.catch_up(streams)
    return job


def stream_auto_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return automatic rejections, appended on arrival with one row per match."""
    return _run_catch_up_job(AutoRejects, spark, folder).read()


def stream_distinct_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated decision events from a source with at-least-once delivery."""
    return _run_catch_up_job(DistinctDecisions, spark, folder).read()


def stream_filter_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly firing counts per filter for a live dashboard."""
    return _run_catch_up_job(FilterFirings, spark, folder).read()


def stream_runaway_filter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six-hour windows in which a filter fired on more than half of a site's ads."""
    return _run_catch_up_job(RunawayFilterAlerts, spark, folder).read()


def stream_filter_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return redundancy scores, updated incrementally as verdicts and rejections arrive."""
    return _run_catch_up_job(FilterRedundancy, spark, folder).read()


def stream_action_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return moderator actions attributed to their triggers across two out-of-order streams."""
    return _run_catch_up_job(ActionAttribution, spark, folder).read()


def stream_review_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest incorrectly queued ads per filter version, updated incrementally."""
    return _run_catch_up_job(ReviewSamples, spark, folder).read()


def stream_overdue_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the premoderated ads that received no moderator decision within an hour."""
    job = _run_catch_up_job(OverdueReviews, spark, folder)
    job.finish()
    return job.read()


def stream_resubmission_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions in which an ad was submitted repeatedly in quick succession."""
    return _run_catch_up_job(ResubmissionBursts, spark, folder).read()
