"""Schemas of the logs and the four dashboard tables, with columns in storage order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rulegauge.vocabulary import AD_KEY, DAY_PARTITION_COLUMNS, MATCH_FIELDS

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIME = TimestampNTZType()
TEXTS = ArrayType(StringType())


class SchemaMismatchError(ValueError):
    """Raised when expected columns are missing or have the wrong type. `columns` lists them."""

    def __init__(self, message: str, columns: list[str]) -> None:
        super().__init__(message)
        self.columns = columns


def columns(*specs: str | tuple[str, DataType]) -> StructType:
    """Build a schema from (name, type) pairs. A bare name defines a string column."""
    pairs = ((spec, StringType()) if isinstance(spec, str) else spec for spec in specs)
    return StructType([StructField(name, dtype) for name, dtype in pairs])


def require_columns(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise `SchemaMismatchError` if an expected column is missing or has the wrong type."""
    require_types(
        {field.name: field.dataType.simpleString() for field in actual_schema},
        expected_schema,
        table_name,
    )


def require_types(
    actual_types: dict[str, str], expected_schema: StructType, table_name: str
) -> None:
    """Like `require_columns`, but takes a mapping of column names to type strings."""
    mismatches = {
        field.name: f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    }
    if mismatches:
        raise SchemaMismatchError(
            f"{table_name}: {'; '.join(mismatches.values())}", list(mismatches)
        )


DECISION_EVENTS_SCHEMA = columns(
    *AD_KEY,
    "source",
    "decision",
    "moderation_category",
    "matches_json",
    "received",
    *DAY_PARTITION_COLUMNS,
)
MODERATOR_ACTIONS_SCHEMA = columns(
    ("ad_id", LONG),
    "site_code",
    "action",
    ("received_at", TIME),
    *DAY_PARTITION_COLUMNS,
)
VERDICT_EVENTS_SCHEMA = columns(
    *AD_KEY,
    "source",
    "verdict_type",
    "matches_json",
    "rules_json",
    "other_verdicts_json",
    *DAY_PARTITION_COLUMNS,
)
TIMED_VERDICTS_SCHEMA = columns(
    ("ad_id", LONG),
    "site_code",
    "source",
    "verdict_type",
    ("received_at", TIME),
    *DAY_PARTITION_COLUMNS,
)
SITE_ZONES_SCHEMA = columns("site_code", "time_zone")

LOG_SCHEMAS = {
    "decision_events": DECISION_EVENTS_SCHEMA,
    "moderator_actions": MODERATOR_ACTIONS_SCHEMA,
    "verdict_events": VERDICT_EVENTS_SCHEMA,
}

# Per-log mapping from canonical column names to their names in flattened event exports.
_FLATTENED_EVENT_NAMES = {
    "ad_id": "params_content_event_adid",
    "site_code": "params_content_event_sitecode",
    "source": "params_content_event_source",
}
FLATTENED_NAMES = {
    "decision_events": {
        **_FLATTENED_EVENT_NAMES,
        "decision": "params_content_event_type",
        "moderation_category": "params_content_event_moderationcategory",
        "matches_json": "params_content_event_extras_matchescompressed",
        "received": "params_content_meta_received",
    },
    "moderator_actions": {
        "action": "event_type",
        "received_at": "meta_received_timestamp",
    },
    "verdict_events": {
        **_FLATTENED_EVENT_NAMES,
        "verdict_type": "params_content_meta_type",
        "matches_json": "params_content_event_extra_matchescompressed",
        "rules_json": "params_content_event_extra_verdictsrules",
        "other_verdicts_json": "params_content_event_extra_otherverdicts",
    },
}

FILTER_HITS_SCHEMA = columns(
    *AD_KEY,
    *MATCH_FIELDS,
    ("filter_legacy", TEXTS),
    "moderator_decision",
    "filter_decision",
    "date_diff_min",
    ("trigger_timestamp", TIME),
    ("moderator_decision_timestamp", TIME),
    "hours",
    *DAY_PARTITION_COLUMNS,
)
FILTER_REDUNDANCY_SCHEMA = columns(
    "site_code",
    *MATCH_FIELDS,
    ("filter_detection", INT),
    ("filter_detection_only", INT),
    ("avg_filter_false_positive", DOUBLE),
    ("filter_false_positive_only", INT),
    *DAY_PARTITION_COLUMNS,
)
FILTER_DECISION_COUNTS_SCHEMA = columns(
    "site_code",
    *MATCH_FIELDS,
    "moderator_decision",
    "filter_decision",
    ("trigger_timestamp", TIME),
    "hours",
    ("total_decisions", INT),
    *DAY_PARTITION_COLUMNS,
)
FILTER_REVIEW_SAMPLES_SCHEMA = columns(
    "site_code",
    *MATCH_FIELDS,
    "moderator_decision",
    "filter_decision",
    ("trigger_timestamp", TIME),
    "ad_id",
    "hours",
    *DAY_PARTITION_COLUMNS,
)
