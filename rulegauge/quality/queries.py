"""Query entry points that run the data quality checks on a folder of logs."""

from pyspark.sql import DataFrame, SparkSession

from rulegauge.quality import false_positives, gate, losses, payloads, quarantine
from rulegauge.session import make_unique_location
from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import Database


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run date's loads would pass strict validation."""
    return gate.evaluate_strict_load_gate(Logs.in_folder(spark, folder))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid log rows and return them with their failure reasons."""
    target = Database(spark, make_unique_location(spark, "validation"))
    return quarantine.quarantine_logs(Logs.in_folder(spark, folder), target)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of days from local event date to arrival."""
    logs = Logs.in_folder(spark, folder)
    return losses.profile_late_arrivals(logs.decisions, logs.actions, logs.zones)


def attribution_loss_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the moderator actions that reach the hits table or are dropped at each stage."""
    logs = Logs.in_folder(spark, folder)
    return losses.attribution_loss_funnel(logs.decisions, logs.actions, logs.zones)


def redundancy_mend_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each filter's redundancy totals with and without fixes for the known bugs."""
    logs = Logs.in_folder(spark, folder)
    return losses.redundancy_mend_impact(logs.verdicts, logs.decisions)


def match_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the match texts that do not split into exactly four fields."""
    return payloads.match_format_audit(Logs.in_folder(spark, folder).decisions)


def embedded_slot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many embedded matches the redundancy load reads, by slot and key spelling."""
    return payloads.audit_embedded_slots(Logs.in_folder(spark, folder).verdicts)


def reconcile_triggers_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the filter matches per ad between the decision and verdict logs."""
    logs = Logs.in_folder(spark, folder)
    return payloads.reconcile_triggers_verdicts(logs.decisions, logs.verdicts)


def false_positive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each filter's false positives by outcome: cleared, rejected or never reviewed."""
    logs = Logs.in_folder(spark, folder)
    return false_positives.false_positive_audit(
        logs.verdicts, logs.decisions, logs.actions
    )
