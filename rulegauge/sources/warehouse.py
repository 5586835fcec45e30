"""The four warehouse tables that back the dashboards."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from rulegauge.session import make_unique_location
from rulegauge.sources import schemas
from rulegauge.sources.tables import Database, DayTable


class Warehouse(Database):
    """The dashboard tables under one location. Missing tables are created on first access."""

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse at a unique location in the cluster's shared folder."""
        return cls(spark, make_unique_location(spark, "warehouse"))

    @cached_property
    def hits(self) -> DayTable:
        return DayTable(self, "filter_hits", schemas.FILTER_HITS_SCHEMA).ensure()

    @cached_property
    def redundancy(self) -> DayTable:
        return DayTable(
            self, "filter_redundancy", schemas.FILTER_REDUNDANCY_SCHEMA
        ).ensure()

    @cached_property
    def counts(self) -> DayTable:
        return DayTable(
            self, "filter_decision_counts", schemas.FILTER_DECISION_COUNTS_SCHEMA
        ).ensure()

    @cached_property
    def samples(self) -> DayTable:
        return DayTable(
            self, "filter_review_samples", schemas.FILTER_REVIEW_SAMPLES_SCHEMA
        ).ensure()
