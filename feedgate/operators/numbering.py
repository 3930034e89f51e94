"""Consecutive row numbers for a table of any size."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import constant, named
from feedgate.storage import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the high bits.
ROW_BITS = 33


def add_row_index(
    df: DataFrame, index_col: str, *order_by: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``index_col`` ordered by ``order_by`` (nulls first), and its row count.

    Ties are ordered arbitrarily, and tied rows are distributed across tasks like any others.
    The driver collects only one count per partition.
    """
    sort_keys = [*map(named, order_by), named(index_col)]
    sorted_df = (
        df.withColumn(index_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    materialized = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(named(index_col), ROW_BITS).cast("int")
    local_index = named(index_col).bitwiseAND((1 << ROW_BITS) - 1)
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *itertools.accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    return (
        materialized.withColumn(
            index_col,
            F.get(constant(offsets, "array<long>"), partition_id) + local_index,
        ),
        offsets[-1],
    )
