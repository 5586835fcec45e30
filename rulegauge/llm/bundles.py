"""Checkpoint large tables of narrow rows that are read multiple times.

Checkpointing serializes each row individually, which costs more than most operations on a narrow
row. To reduce this overhead, rows are bundled into arrays for storage and exploded on read.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.arrays import to_lists
from rulegauge.session import materialize_and_release

_BUNDLE_ROWS = 512


def bundle_rows(table: pa.Table) -> pa.Table:
    """Pack each column into arrays of up to `_BUNDLE_ROWS` consecutive values."""
    sizes = np.diff(np.arange(0, len(table), _BUNDLE_ROWS), append=len(table))
    return pa.table(
        {c: to_lists(table[c].combine_chunks(), sizes) for c in table.column_names}
    )


def materialize_bundles(bundled_df: DataFrame) -> DataFrame:
    """Materialize the output of `bundle_rows` and explode it back into individual rows."""
    return materialize_and_release(bundled_df).select(
        F.inline(F.arrays_zip(*bundled_df.columns))
    )
