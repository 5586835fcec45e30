"""Date-range reports that read only the warehouse partitions for those days, not the raw logs."""

from pyspark.sql import DataFrame

from rulegauge.functions.days import DateRange
from rulegauge.reports import outcomes
from rulegauge.sources.warehouse import Warehouse


def filter_report(target: Warehouse, days: DateRange) -> DataFrame:
    return outcomes.filter_report(target.hits.read(days), target.redundancy.read(days))


def filter_outcome_rates(target: Warehouse, days: DateRange) -> DataFrame:
    return outcomes.filter_outcome_rates(target.hits.read(days))


def decision_rollup(target: Warehouse, days: DateRange) -> DataFrame:
    return outcomes.decision_rollup(target.hits.read(days))


def hourly_outcome_series(target: Warehouse, days: DateRange) -> DataFrame:
    """Return the hourly series for sites with hits in `days`. Sites with no time zone have none."""
    hits = target.hits.read(days)
    sites = [site for (site,) in hits.select("site_code").distinct().collect()]
    return outcomes.hourly_outcome_series(hits, sites)


def rolling_filter_precision(target: Warehouse, days: DateRange) -> DataFrame:
    return outcomes.rolling_filter_precision(target.redundancy.read(days))


REPORTS = {
    report.__name__: report
    for report in (
        filter_report,
        filter_outcome_rates,
        decision_rollup,
        hourly_outcome_series,
        rolling_filter_precision,
    )
}
