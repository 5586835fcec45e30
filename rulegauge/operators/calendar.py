"""Date filters and conversion from UTC to site-local time."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.functions.days import DateRange, day_partition_columns
from rulegauge.functions.times import local_time


def filter_by_partition_day(df: DataFrame, day: date) -> DataFrame:
    """Return the rows in the partition for `day`."""
    return df.where(DateRange.of(day).partitions())


def filter_by_trailing_days(
    df: DataFrame, days: DateRange, lookback_days: int
) -> DataFrame:
    """Return the rows in the partitions for `days` and the preceding `lookback_days` days."""
    return df.where(days.reaching_back(lookback_days).partitions())


def add_site_local_time(
    df: DataFrame, timezones: Mapping[str, str], **utc_columns: str
) -> DataFrame:
    """Add site-local timestamps for the given UTC columns, e.g. `trigger_local="trigger_at"`."""
    local_columns = {
        name: local_time(F.col(utc_col), timezones)
        for name, utc_col in utc_columns.items()
    }
    return df.withColumns(local_columns)


def filter_by_local_day(
    df: DataFrame, local_time_col: str, day: date | Column
) -> DataFrame:
    """Return the rows whose local timestamp falls on `day`."""
    return df.where(F.col(local_time_col).cast("date") == day)


def add_calendar_columns(df: DataFrame, local_time_col: str) -> DataFrame:
    """Add the unpadded `hours` and the date partition columns derived from a local timestamp."""
    return df.withColumns(
        {
            "hours": F.hour(local_time_col).cast("string"),
            **day_partition_columns(F.col(local_time_col)),
        }
    )
