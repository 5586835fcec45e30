"""Configuration for the daily loads."""

from dataclasses import dataclass
from datetime import date

# Default run date for the predefined queries.
DEFAULT_RUN_DATE = date(2024, 4, 1)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how the four dashboard tables are computed.

    The defaults reproduce the metrics on existing dashboards, including known bugs, so that
    historical results stay comparable. Each fix is enabled by a separate flag.

    Attributes:
        strict: Fail the load for a day whose input contains malformed match lists or timestamps.
            Otherwise such rows are ignored.
        lookback_days: Number of partitions before the run date that the hits load reads.
        sample_size: Number of review samples per filter version.
        sample_days_back: Number of days before the run date to draw samples from.
        mend_first_slot: Read the first embedded verdict under both spellings of its key, instead
            of only the misspelt one.
        mend_shared_false_positives: Exclude false positives that the scorer also flagged from
            `filter_false_positive_only`.
        mend_sample_purge: Purge samples by full date, instead of comparing year, month and day
            separately, which fails to purge the end of the previous month.
    """

    strict: bool = False
    lookback_days: int = 1
    sample_size: int = 5
    sample_days_back: int = 2
    mend_first_slot: bool = False
    mend_shared_false_positives: bool = False
    mend_sample_purge: bool = False


DEFAULT_OPTIONS = LoadOptions()
