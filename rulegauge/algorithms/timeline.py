"""Skew-safe running aggregates over each key's events in time order.

As-of joins, `lag`, `lead` and running counts are all special cases.

Regular keys use one shuffle and a plain window. That would send a hot key, such as a resubmitted
ad making up a third of a log, to a single task, so hot keys are range-partitioned by time into
slices instead. Each slice is aggregated to one row, a window over those rows computes each slice's
carry-over from the other slices, and the carry-over is added back to the slice as a seed row. No
task then processes more of the key than a few slices, or one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rulegauge.algorithms.skew import build_hot_key_predicate
from rulegauge.session import materialize, get_shuffle_partitions

# An aggregate that can be applied to its own partial results: `F.max`, `F.min` or `F.sum`.
AggregateFunction = Callable[[Column | str], Column]

_SLICE = "_slice"
_SEED = "_seed"
_TIMED = "_timed"
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the points preceding or following each point. Null values are ignored."""

    combine: AggregateFunction
    value: Column
    looks_ahead: bool

    def frame(
        self,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        *leading_order: Column
    ) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *leading_order, *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def aggregate_preceding(combine: AggregateFunction, value: Column) -> RunningAggregate:
    """Aggregate `value` over the key's strictly earlier points."""
    return RunningAggregate(combine, value, looks_ahead=False)


def aggregate_following(combine: AggregateFunction, value: Column) -> RunningAggregate:
    """Aggregate `value` over the key's strictly later points."""
    return RunningAggregate(combine, value, looks_ahead=True)


@dataclass(frozen=True)
class Timeline:
    """Event partitioning and ordering. Events with equal `key`, `lanes` and `order` form one point.

    Attributes:
        key: The partition columns. Each key value has its own timeline and may be hot.
        order: A time column, followed by any tie-breaker columns.
        per_point: Named aggregates over the events of a point.
        lanes: Additional columns that split a key's timeline into independent ones. Array values
            are exploded so that the event is in each lane, though it is shuffled only once.
    """

    key: Sequence[str]
    order: Sequence[str]
    per_point: Sequence[Column] = ()
    lanes: Sequence[str] = ()

    def scan(self, events: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Group `events` into points and add a column per measure. Drops events with a null time."""
        is_hot = build_hot_key_predicate(events, self.key)
        if is_hot is None:
            return self._scan_whole(events, measures)
        regular_points = self._scan_whole(events.where(~is_hot), measures)
        return regular_points.unionByName(
            self.scan_in_slices(events.where(is_hot), **measures)
        )

    def scan_in_slices(
        self, events: DataFrame, **measures: RunningAggregate
    ) -> DataFrame:
        """Like `scan`, but skip hot key detection and treat every key as hot."""
        return self._scan_sliced(self._points(events), measures)

    @property
    def _line(self) -> list[str]:
        return [*self.key, *self.lanes]

    def _points(self, events: DataFrame) -> DataFrame:
        for lane in self.lanes:
            if isinstance(events.schema[lane].dataType, ArrayType):
                events = events.withColumn(lane, F.explode(lane))
        # A filter on the time column would be pushed down to the scan and parse the time twice.
        grouped = events.groupBy(*self._line, *self.order)
        points = grouped.agg(F.count(self.order[0]).alias(_TIMED), *self.per_point)
        return points.where(F.col(_TIMED) > 0).drop(_TIMED)

    def _scan_whole(
        self, events: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        running_aggs = {
            name: measure.combine(measure.value).over(
                measure.frame(self._line, self.order)
            )
            for name, measure in measures.items()
        }
        return self._points(events.repartition(*self.key)).withColumns(running_aggs)

    def _scan_sliced(
        self, points: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        slice_key = [*self._line, _SLICE]
        seed_first = F.asc_nulls_last(_SEED)
        values = {}
        slice_aggs = []
        carry_over = {}
        running_aggs = {}
        for name, measure in measures.items():
            aggregate = measure.combine(name)
            values[name] = measure.value
            slice_aggs.append(aggregate.alias(name))
            carry_over[name] = aggregate.over(measure.frame(self._line, [_SLICE]))
            running_aggs[name] = aggregate.over(
                measure.frame(slice_key, self.order, seed_first)
            )

        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(points.sparkSession)
        partitioned = points.repartitionByRange(num_slices, *self._line, *self.order)
        sliced = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id())
        ).withColumns(values)
        seeds = (
            sliced.groupBy(*slice_key)
            .agg(*slice_aggs)
            .withColumns({**carry_over, _SEED: F.lit(True)})
        )
        seeded = sliced.unionByName(seeds, allowMissingColumns=True)
        return (
            seeded.withColumns(running_aggs).where(F.isnull(_SEED)).drop(_SLICE, _SEED)
        )
