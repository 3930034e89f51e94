"""Ordered window functions for skewed keys that may have too many rows for one task.

Each key's rows are split into chunks, such as days, that increase with the sort order. Windows run
within each chunk, and a second window over per-chunk aggregates propagates values across chunks.
A key whose chunk is always null is neither split nor aggregated, so only hot keys incur the overhead.
Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], chunk: Column, **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values`` with its last non-null value in the key's preceding rows."""
    chunked_df = df.withColumns({_CHUNK: chunk, **values})
    row_window = (
        Window.partitionBy(key, _CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy(key)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(name)
        for name in values
    ]
    agg_df = _aggregate_chunks(chunked_df, key, *last_values)
    fill_df = agg_df.select(
        key,
        _CHUNK,
        *(F.last(name, True).over(chunk_window).alias(f"_{name}") for name in values),
    )
    previous_values = {
        name: F.coalesce(F.last(name, True).over(row_window), f"_{name}")
        for name in values
    }
    return (
        chunked_df.join(fill_df, [key, _CHUNK], "left")
        .withColumns(previous_values)
        .drop(*fill_df.columns[1:])
    )


def with_position_and_next(
    df: DataFrame, key: str, order_by: str, chunk: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``next`` value of ``order_by``."""
    chunked_df = df.withColumn(_CHUNK, chunk)
    row_window = Window.partitionBy(key, _CHUNK).orderBy(order_by)
    chunk_window = Window.partitionBy(key).orderBy(_CHUNK)

    bounds_df = _aggregate_chunks(
        chunked_df, key, F.count("*").alias("_rows"), F.min(order_by).alias("_first")
    ).select(
        key,
        _CHUNK,
        (F.sum("_rows").over(chunk_window) - F.col("_rows")).alias("_rows_before"),
        F.lead("_first").over(chunk_window).alias("_next_first"),
    )
    new_columns = {
        "position": F.coalesce("_rows_before", F.lit(0))
        + F.row_number().over(row_window),
        "next": F.coalesce(F.lead(order_by).over(row_window), "_next_first"),
    }
    return (
        chunked_df.join(bounds_df, [key, _CHUNK], "left")
        .withColumns(new_columns)
        .drop(*bounds_df.columns[1:])
    )


def _aggregate_chunks(
    chunked_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    return (
        chunked_df.filter(F.col(_CHUNK).isNotNull())
        .groupBy(key, _CHUNK)
        .agg(*aggregates)
    )
