"""Measure and tune rule-based ad screening filters with Spark."""

from rulegauge.functions.days import ALL_DAYS, DateRange
from rulegauge.options import LoadOptions
from rulegauge.sources.logs import Logs
from rulegauge.sources.warehouse import Warehouse

__all__ = ["ALL_DAYS", "DateRange", "LoadOptions", "Logs", "Warehouse"]
