"""Date helpers for the zero-padded `year`, `month` and `day` partition columns of every table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAME_DAY = "year = '{0}' AND month = '{1}' AND day = '{2}'"
_FROM_DAY = "(year > '{0}' OR year = '{0}' AND (month > '{1}' OR month = '{1}' AND day >= '{2}'))"
_UNTIL_DAY = "(year < '{0}' OR year = '{0}' AND (month < '{1}' OR month = '{1}' AND day <= '{2}'))"


def partition_day() -> Column:
    """Build a date from the `year`, `month` and `day` partition columns."""
    return F.expr("make_date(int(year), int(month), int(day))")


def day_partition_columns(date_col: Column) -> dict[str, Column]:
    """Derive the partition columns from a date or timestamp column."""
    return {
        "year": F.lpad(F.year(date_col).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date_col).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(date_col).cast("string"), 2, "0"),
    }


def day_literal(day: date) -> Column:
    """Build a date literal. `F.lit` fails for years before 1000, used by placeholder timestamps."""
    return F.expr(f"DATE '{day.isoformat()}'")


def to_clamped_date(ts: Column) -> Column:
    """Cast a timestamp to a date, clamped to the range supported by Python's `date`."""
    return F.least(
        F.greatest(ts.cast("date"), day_literal(date.min)), day_literal(date.max)
    )


def is_in_days(day: Column, days: Iterable[date]) -> Column:
    return day.isin([day_literal(d) for d in days])


def day_texts(day: date) -> list[str]:
    """Return the `year`, `month` and `day` partition values for a date."""
    return day.isoformat().split("-")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def of(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a `FIRST..LAST` range of ISO dates. Either bound may be omitted."""
        first, last = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return cls(first, last)

    def reaching_back(self, lookback_days: int) -> DateRange:
        """Return a copy of the range that starts `lookback_days` earlier."""
        return DateRange(
            self.first and self.first - timedelta(lookback_days), self.last
        )

    def dates(self) -> list[date]:
        """List every date in the range. Both bounds must be set."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def holds(self, day: Column) -> Column:
        """Return a predicate that checks whether a date column is within the range."""
        in_range = day.isNotNull()
        if self.first:
            in_range &= day >= day_literal(self.first)
        if self.last:
            in_range &= day <= day_literal(self.last)
        return in_range

    def partitions(self) -> Column:
        """Return a partition filter for the range.

        Compares the partition strings directly to allow metastore partition pruning and Parquet
        row group skipping. Neither works on a date derived from those columns.
        """
        if self.first and self.first == self.last:
            return F.expr(_SAME_DAY.format(*day_texts(self.first)))
        bounds = ((_FROM_DAY, self.first), (_UNTIL_DAY, self.last))
        predicates = [
            template.format(*day_texts(day)) for template, day in bounds if day
        ]
        return F.expr(" AND ".join(predicates) or "true")


ALL_DAYS = DateRange()
