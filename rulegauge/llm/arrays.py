"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process text in chunks of about this size so the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def unmix64(values: np.ndarray) -> np.ndarray:
    """Invert `mix64`."""
    values = (values ^ (values >> 31) ^ (values >> 62)) * 0x319642B2D24D8EC3
    values = (values ^ (values >> 27) ^ (values >> 54)) * 0x96DE1B173F119089
    return values ^ (values >> 30) ^ (values >> 60)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def argsort_and_count(
    group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort and per-group counts for ids in `[0, num_groups)`."""
    order = np.argsort(group_ids.astype(np.min_scalar_type(num_groups)), kind="stable")
    return order, np.bincount(group_ids, minlength=num_groups)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds `budget` by at most one item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // budget
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def to_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the size of each list. The input must not contain nulls."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_binaries(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive segments into binary values, which Spark transfers faster than lists."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binaries(
    data: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `to_binaries` into the original values and segment sizes."""
    data = (data.combine_chunks() if isinstance(data, pa.ChunkedArray) else data).cast(
        pa.binary()
    )
    (joined,) = pc.binary_join(to_lists(data, [len(data)]), b"")
    values = np.frombuffer(joined.as_buffer(), dtype)
    return values, pc.binary_length(data).to_numpy() // values.itemsize


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of `text` each, never splitting a document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_budget(sizes, chunk_bytes):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    convert: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow`, setting the session's Arrow batch size to `BATCH_BYTES` if unset.

    With Spark's default, each task would hold several copies of 64 MB of text off-heap.
    """

    def convert_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from convert(batches)
        # Workers are reused across tasks and would otherwise retain freed memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(convert_and_release, schema)


def map_texts(
    docs: DataFrame,
    convert: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `convert` to each chunk of documents. It must return the columns in `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def convert_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(convert(chunk), arrow_schema)

    return map_batches(docs, convert_chunks, spark_schema)
