"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.skew import skew_aware_join
from feedgate.storage import materialize

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``keys`` and the exact ``median`` for each group with a non-null value. Keys must not be null.

    A quantile sketch first finds bounds that are guaranteed to contain the median. Clamping all values
    to these bounds preserves the median and leaves fewer than 0.1% of them distinct, which is
    all that the exact aggregate has to hold in memory. ``df`` is scanned twice.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(*keys, value_col)
    margin = 3 / SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    )
    group_bounds = materialize(
        values.groupBy(*keys).agg(bounds.alias("_bounds")), "median-bounds"
    )
    clamped = F.least(F.greatest(value_col, F.col("_bounds")[0]), F.col("_bounds")[1])
    return (
        skew_aware_join(values, group_bounds, keys)
        .groupBy(*keys)
        .agg(F.median(clamped).alias("median"))
    )
