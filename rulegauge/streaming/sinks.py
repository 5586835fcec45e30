"""Idempotent sink tables: each micro-batch writes only its own rows and can be safely replayed."""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulegauge.algorithms.joins import hint_hash_join
from rulegauge.functions.days import day_literal, to_clamped_date
from rulegauge.sources.schemas import FLAG, LONG, columns
from rulegauge.sources.tables import Database, PartitionedTable
from rulegauge.vocabulary import AD_KEY

AD_BUCKETS = 16

# A journal with this many batch ranges compacts some of them before writing the next batch.
MAX_RUNS = 8

# The first and last IDs (inclusive) of consecutive batches that are stored together.
BatchRange = tuple[int, int]

_PARTITION_COLUMNS = ["first_batch", "last_batch", "shard"]


def day_shard(time_column: str) -> Column:
    """Return the day of a timestamp column as an ordinal, matching `date.toordinal`."""
    return F.datediff(to_clamped_date(F.col(time_column)), day_literal(date.min)) + 1


def ad_shard() -> Column:
    return F.pmod(F.xxhash64(*AD_KEY), F.lit(AD_BUCKETS))


def expand_to_adjacent_days(days: Iterable[int], offset: timedelta) -> set[int]:
    """Return `days` plus the days reached by shifting their times by up to the signed `offset`."""
    step = 1 if offset > timedelta(0) else -1
    offset_days = math.ceil(abs(offset) / timedelta(days=1))
    return {day + step * n for day in days for n in range(offset_days + 1)}


def collect_distinct_values(rows: DataFrame, column: Column) -> list:
    """Collect the distinct values of a low-cardinality column, such as a day, to the driver."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def staged(rows: DataFrame, target: Database, name: str) -> DataFrame:
    """Materialize `rows` in a staging directory under `target` that the next batch overwrites."""
    staging_path = f"{target.location}/stream_work/{name}"
    rows.write.parquet(staging_path, mode="overwrite")
    return target.spark.read.schema(rows.schema).parquet(staging_path)


def _get_active_ranges(
    shards_by_range: Mapping[BatchRange, set[int]],
) -> list[BatchRange]:
    """Return the active batch ranges in order.

    A compacted range supersedes its source ranges only once it contains all of their shards.
    """
    nested_pairs = [
        (a, b)
        for a, b in permutations(shards_by_range, 2)
        if b[0] <= a[0] <= a[1] <= b[1]
    ]
    incomplete = {
        outer
        for inner, outer in nested_pairs
        if not shards_by_range[inner] <= shards_by_range[outer]
    }
    superseded = {inner for inner, outer in nested_pairs if outer not in incomplete}
    return sorted(shards_by_range.keys() - incomplete - superseded)


def _select_ranges_to_compact(ranges: list[BatchRange]) -> list[BatchRange]:
    """Select the newest ranges, stopping at one that is longer than all later ranges combined.

    This limits write amplification, since old rows are rarely rewritten.
    """
    if len(ranges) < MAX_RUNS:
        return []
    start = len(ranges) - 2
    while (
        start
        and ranges[start - 1][1] - ranges[start - 1][0]
        <= ranges[-1][1] - ranges[start][0]
    ):
        start -= 1
    return ranges[start:]


class Journal:
    """A log of the rows written by a stream's batches, each tagged with its `batch_id` and `shard`.

    It holds the state of jobs whose results depend on an ad's full history. A state store would
    keep that history in a single row, which grows without bound as the ad is resubmitted; a table
    can be read with the same skew-safe operators that the batch jobs use. A shard is a day, an hour
    or a hash bucket of ads, and each batch reads only the shards it needs.

    Completed batches are compacted as they accumulate, and `compact_fn` may then merge their rows.
    """

    def __init__(
        self,
        target: Database,
        name: str,
        data_schema: StructType,
        shard: Column,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        schema = StructType(
            [
                *data_schema,
                *columns(
                    *((column, LONG) for column in ("batch_id", *_PARTITION_COLUMNS))
                ),
            ]
        )
        self.table = PartitionedTable(target, name, schema, _PARTITION_COLUMNS).ensure()
        self._shard, self._condense = shard, compact_fn

    def record(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Write a batch, overwriting any earlier attempt, and return its shards."""
        self._fold(before=batch_id)
        batch_columns = dict.fromkeys(
            ["batch_id", "first_batch", "last_batch"], F.lit(batch_id)
        )
        self.table.replace_partitions(
            batch_df.withColumns({**batch_columns, "shard": self._shard})
        )
        return sorted(
            shard for first, _, shard in self._partitions() if first == batch_id
        )

    def shards(self) -> list[int]:
        return sorted({shard for _, _, shard in self._partitions()})

    def read(
        self, shards: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the journal, optionally limited to `shards` and to batch IDs below `before`."""
        rows = self._read_runs(_get_active_ranges(self._runs(before)))
        return rows if shards is None else rows.where(F.col("shard").isin(*shards))

    def news(self, batch_id: int) -> DataFrame:
        """Return the rows written by the current batch."""
        return self._read_runs([(batch_id, batch_id)])

    def touched(self, batch_id: int, key: Sequence[str], *figures: Column) -> DataFrame:
        """Return a batch's distinct keys and the aggregates in `figures`, with a join hint applied."""
        batch_df = self.news(batch_id)
        keys = (
            batch_df.groupBy(*key).agg(*figures)
            if figures
            else batch_df.select(*key).distinct()
        )
        return hint_hash_join(keys, batch_df.count())

    def _partitions(self) -> list[tuple[int, ...]]:
        return [tuple(map(int, values)) for values in self.table.partitions()]

    def _runs(self, before: int | None) -> dict[BatchRange, set[int]]:
        shards_by_range = {}
        for first, last, shard in self._partitions():
            if before is None or last < before:
                shards_by_range.setdefault((first, last), set()).add(shard)
        return shards_by_range

    def _read_runs(self, ranges: Iterable[BatchRange]) -> DataFrame:
        predicates = (
            f"first_batch = {first} AND last_batch = {last}" for first, last in ranges
        )
        rows = self.table.read_where(F.expr(" OR ".join(predicates) or "false"))
        return rows.drop("first_batch", "last_batch")

    def _fold(self, before: int) -> None:
        shards_by_range = self._runs(before)
        if to_compact := _select_ranges_to_compact(_get_active_ranges(shards_by_range)):
            range_columns = {
                "first_batch": F.lit(to_compact[0][0]),
                "last_batch": F.lit(to_compact[-1][1]),
            }
            self.table.replace_partitions(
                self._condense(self._read_runs(to_compact)).withColumns(range_columns)
            )
            shards_by_range = self._runs(before)
        self.table.clear(shards_by_range.keys() - _get_active_ranges(shards_by_range))


def _get_latest_changes(key: Sequence[str], changes: DataFrame) -> DataFrame:
    """Return the latest change per shard and key. Within a batch, an upsert overrides a delete."""
    sort_key = F.struct("batch_id", "is_present")
    latest = changes.groupBy("shard", *key).agg(
        F.max_by(F.struct("*"), sort_key).alias("change")
    )
    return latest.select("change.*")


class ResultTable:
    """A result table stored as a changelog, with a `key` that is unique within each shard."""

    def __init__(
        self,
        target: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
        shard: Column,
    ) -> None:
        self.shard = shard
        self._columns = schema.names
        self._latest = partial(_get_latest_changes, key)
        change_schema = StructType([*schema, *columns(("is_present", FLAG))])
        self.changes = Journal(
            target, f"{name}_changes", change_schema, shard, self._latest
        )
        target.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {target.identifier}.{name} AS"
            f" SELECT {', '.join(f'change.{column}' for column in schema.names)} FROM ("
            "  SELECT max_by(struct(*), struct(batch_id, is_present)) AS change"
            f" FROM {self.changes.table.identifier} GROUP BY shard, {', '.join(key)}"
            ") WHERE change.is_present"
        )

    def read(
        self, shards: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or a snapshot from just before batch `before`.

        Dashboards read the current rows through the view `name`.
        """
        latest = self._latest(self.changes.read(shards, before))
        return latest.where("is_present").select(self._columns)

    def merge(
        self, rows: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> list[int]:
        """Delete `withdrawn`, then upsert `rows`, and return the affected shards.

        A row with `is_present` set to false is also treated as a delete.
        """
        if "is_present" not in rows.columns:
            rows = rows.withColumn("is_present", F.lit(True))
        changes = rows.select(*self._columns, "is_present")
        if withdrawn is not None:
            changes = changes.union(withdrawn.select(*self._columns, F.lit(False)))
        return self.changes.record(changes, batch_id)


def _summed(key: Sequence[str], figures: Sequence[str], deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in figures)
    return deltas.groupBy("shard", *key).agg(
        *sum_exprs, F.max("batch_id").alias("batch_id")
    )


class RunningTotals:
    """Running counts per key, to which each batch writes only its own deltas."""

    def __init__(
        self,
        target: Database,
        name: str,
        key: StructType,
        figures: Sequence[str],
        shard: Column,
    ) -> None:
        self._summed = partial(_summed, key.names, figures)
        delta_schema = StructType(
            [*key, *columns(*((metric, LONG) for metric in figures))]
        )
        self._deltas = Journal(
            target, f"{name}_totals", delta_schema, shard, self._summed
        )

    def add(self, deltas: DataFrame, batch_id: int) -> list[int]:
        return self._deltas.record(deltas, batch_id)

    def read(self, shards: Collection[int]) -> DataFrame:
        return self._summed(self._deltas.read(shards))
