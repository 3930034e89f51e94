"""Running totals within groups that may be too large for a single window partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offset(
    df: DataFrame, group_col: str, order_col: str, amount: Column, n_buckets: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` per ``group_col``, in a deterministic pseudorandom order.

    Each group is split into ``n_buckets`` by a hash of ``order_col``. One window runs within each bucket, and
    another over the bucket totals. With about sqrt(n) buckets for n rows, each window partition has about sqrt(n)
    rows. Rows that tie on ``order_col`` must be interchangeable. ``df`` is read twice.
    """
    bucketed_df = df.withColumns(
        {"_bucket": F.pmod(F.xxhash64(order_col), n_buckets), "_amount": amount}
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_over(window) -> Column:
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    totals_df = bucketed_df.groupBy(group_col, "_bucket").agg(
        F.sum("_amount").alias("_amount")
    )
    base_offsets_df = totals_df.select(
        group_col,
        "_bucket",
        sum_over(preceding.partitionBy(group_col).orderBy("_bucket")).alias("_base"),
    )
    local_offset = sum_over(
        preceding.partitionBy(group_col, "_bucket").orderBy(order_col)
    )
    result_df = bucketed_df.join(
        base_offsets_df.hint("merge"), [group_col, "_bucket"]
    ).withColumn("offset", F.col("_base") + local_offset)
    return result_df.drop("_bucket", "_amount", "_base")
