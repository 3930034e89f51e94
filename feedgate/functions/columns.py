"""Helpers for column names and small array columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrays up to this length are unrolled into per-element expressions, which support codegen.
# Higher-order functions are interpreted and take about twice as long.
MAX_UNROLLED = 24


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return F.col(quoted(name))


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in (column.lower() for column in df.columns)


def optional_column(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the column if it exists in ``df``, otherwise a null literal of ``data_type``."""
    return named(name) if has_column(df, name) else F.lit(None).cast(data_type)


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal. It is sent to the JVM in one Py4J call, whereas ``lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_elements(
    items: Column, function: Callable[[Column], Column], max_length: int | None
) -> Column:
    """Map over an array like ``transform``, unrolling it for codegen when it is known to be short."""
    if max_length is None or max_length > MAX_UNROLLED:
        return F.transform(items, function)
    mapped = [function(F.get(items, index)) for index in range(max(max_length, 1))]
    return F.slice(F.array(*mapped), 1, F.size(items))


def find_positions(names: Column, target_names: Column) -> Column:
    """Return the zero-based index of each target name in ``names``, or -1 if it is missing."""
    return F.transform(
        target_names, lambda name: (F.array_position(names, name) - 1).cast("int")
    )


def matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    label_arrays = [
        F.when(condition, F.array(F.lit(label))).otherwise(F.array())
        for label, condition in conditions
    ]
    return F.concat(F.array().cast("array<string>"), *label_arrays)


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines the expression into every pushed filter, but Catalyst never pushes
    a filter on a generator's output below the generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
