"""Pack document pieces into training sequences by solving a cutting-stock problem.

Only the length histogram is collected to the driver. A linear program turns it into length patterns
and a sequence count for each. Pieces are then ranked within their length, and the rank alone
determines a piece's pattern and sequence. The token data is shuffled only once.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegauge.algorithms.joins import broadcast_if_small
from rulegauge.llm.cutting_stock import Pattern, plan_bins
from rulegauge.llm.tokenizing import pack_ids
from rulegauge.session import materialize, get_shuffle_partitions

_PLACEMENT_COLUMNS = [
    "place_size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
]


def _iter_placements(plan: dict[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """For each size in each pattern, yield the rank range assigned to the pattern's sequences."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            first_rank = next_rank[size]
            next_rank[size] += per_sequence * num_sequences
            yield size, first_rank, next_rank[size], per_sequence, first_sequence
        first_sequence += num_sequences


def _rank_within_size(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Assign 0-based ranks within each size, salting by `lane` to parallelize the sort."""
    size_window = Window.partitionBy("size").orderBy("lane")
    lane_offsets = counts.withColumn(
        "before", F.sum("count").over(size_window) - F.col("count")
    )
    lane_window = Window.partitionBy("size", "lane").orderBy("draw", "item")
    rank = (F.col("before") + F.row_number().over(lane_window) - 1).alias("rank")
    return items.join(lane_offsets, ["size", "lane"]).select(
        "item", "length", "size", rank
    )


def pack_pieces(pieces: DataFrame, capacity: int, grain: int = 8) -> DataFrame:
    """Pack pieces by `length` into as few sequences of `capacity` tokens as possible.

    Returns all input columns plus a 0-based `sequence_id` and the piece's `offset` in that
    sequence, with no gaps between pieces. Existing columns with those two names are replaced.

    Planning rounds lengths up to a multiple of `grain`. This limits the linear program to
    `capacity / grain` rows, at an average cost of about `grain / 2` padding tokens per piece.

    Pieces of equal length are ranked by row hash, so the result is deterministic. Duplicate rows
    are each packed separately, and empty input gives an empty result. Raises `ValueError` if a
    length is null or outside the range 1 to `capacity`.
    """
    if capacity % grain:
        raise ValueError("The capacity must be a multiple of the grain.")
    spark = pieces.sparkSession
    items = materialize(
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("piece"), "length")
        .withColumn("item", F.monotonically_increasing_id())
        .withColumns(
            {"size": F.ceil(F.col("length") / grain), "draw": F.xxhash64("piece")}
        )
        .withColumn("lane", F.pmod("draw", F.lit(get_shuffle_partitions(spark))))
    )
    counts = materialize(items.groupBy("size", "lane").count())
    histogram = dict(counts.groupBy("size").sum("count").collect())
    if not histogram.keys() <= set(range(1, capacity // grain + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    placements = np.array(
        list(_iter_placements(plan_bins(histogram, capacity // grain))), np.int64
    )
    placements = pa.table(
        list(placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
    )
    rank = F.col("rank")
    join_condition = (F.col("size") == F.col("place_size")) & (
        rank >= F.col("first_rank")
    )
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), rank)
    offset = F.sum("length").over(sequence_window) - F.col("length")
    plan = broadcast_if_small(spark.createDataFrame(placements), len(placements))
    assignments = (
        _rank_within_size(items, counts)
        .join(plan, join_condition & (rank < F.col("end_rank")))
        .withColumn("sequence_id", sequence_id)
        .select("item", "sequence_id", offset.alias("offset"))
    )
    return items.join(assignments, "item").select("piece.*", "sequence_id", "offset")


def build_sequences(
    packed: DataFrame, capacity: int, pad_id: int, id_bytes: int = 4
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per training sequence.

    Returns `sequence_id`, `ids`, and the piece `lengths` needed to mask attention between pieces.
    A sequence is padded to `capacity` unless its length is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    num_tokens = F.col("tokens")
    empty_bytes = F.lit(b"")
    ids = F.aggregate("pieces.ids", empty_bytes, lambda acc, x: F.concat(acc, x))
    padded_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity) * id_bytes
    )
    padding = F.lit(pack_ids([pad_id], id_bytes))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.rpad(ids, padded_bytes.cast("int"), padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
