"""Event timestamp helpers.

All timestamps are `timestamp_ntz`: instants are in UTC, local times in the site's wall-clock time.
`timestampdiff`, `date_trunc` and `date_format` convert these values through the session time zone,
which shifts them around DST transitions, so this module uses interval arithmetic instead.
"""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

_WHOLE_SECONDS_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a timestamp literal without a time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as UTC, ignoring fractional seconds and offset; null if invalid."""
    return F.when(
        text.rlike(_WHOLE_SECONDS_PATTERN), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def has_zone(site_timezones: Mapping[str, str]) -> Column:
    """Check whether the row's site has a configured time zone."""
    return F.col("site_code").isin(list(site_timezones))


def local_time(utc_ts: Column, site_timezones: Mapping[str, str]) -> Column:
    """Convert a UTC timestamp to the site's local time, or null if the site has no time zone."""
    timezone_map = F.from_json(
        F.lit(json.dumps(dict(site_timezones))), "map<string,string>"
    )
    return F.convert_timezone(
        F.lit("Z"), F.try_element_at(timezone_map, "site_code"), utc_ts
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the whole seconds from `start` to `end`, floor-divided by `unit`."""
    return F.floor((end - start).cast("long") / unit.total_seconds())


def slot_index(ts: Column, slot_duration: timedelta) -> Column:
    """Return the index of the fixed-width time slot containing `ts`, counted from the epoch."""
    return elapsed(timestamp_ntz_literal(EPOCH), ts, slot_duration)


def slot_start(slot: Column, slot_duration: timedelta) -> Column:
    """Return the start timestamp of a slot, given its index from `slot_index`."""
    return timestamp_ntz_literal(EPOCH) + F.lit(slot_duration) * slot
