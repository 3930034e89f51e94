"""Bounded-size sampling for model fitting."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pre-filter oversamples by this many standard deviations.
MARGIN = 4


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def bounded_sample(
    df: DataFrame, n_rows: int, sample_size: int, *key_cols: str
) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` rows, taking the lowest key hashes. Keys should be unique.

    Rows are pre-filtered by a hash threshold before sorting. Otherwise, every partition would send
    ``sample_size`` rows to a single task.
    """
    fraction = (sample_size + MARGIN * math.sqrt(sample_size)) / max(n_rows, 1)
    return (
        df.filter(uniform(*key_cols) <= fraction)
        .orderBy(uniform(*key_cols), *key_cols)
        .limit(sample_size)
    )
