"""The employee master table: one current row per employee, upserted from the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.employees import (
    ARRIVAL_ORDER,
    RECORD_VALUES,
    get_records_with_landing_time,
    latest_by_arrival,
)
from feedgate.sinks.versioned import VersionedTable


def merge_into_master(
    master: VersionedTable, rows: DataFrame, files: DataFrame, processed_on: date
) -> DataFrame:
    """Upsert employees into the master table; no rows are deleted.

    Returns the new table with a ``change`` column. The old version stays readable until the new one is
    complete, and the merge is idempotent.
    """
    before = master.read()
    master.replace(
        apply_updates(
            before,
            get_latest_values(get_records_with_landing_time(rows, files)),
            processed_on,
        )
    )
    return label_changes(before, master.read())


def get_latest_values(records: DataFrame) -> DataFrame:
    """Return each employee's latest name and birth date, and latest non-null salary."""
    salary_order = F.when(F.col("salary").isNotNull(), F.struct(*ARRIVAL_ORDER))
    latest = records.groupBy("employee_id").agg(
        latest_by_arrival("employee_name", "date_of_birth").alias("last"),
        F.max_by("salary", salary_order).alias("salary"),
    )
    return latest.select(
        "employee_id", "last.employee_name", "last.date_of_birth", "salary"
    )


def apply_updates(
    master: DataFrame, updates: DataFrame, processed_on: date
) -> DataFrame:
    """Merge non-null values from ``updates`` into ``master``, setting ``processed_date`` only if a value changes."""
    joined = master.alias("old").join(updates.alias("new"), "employee_id", "full")
    merged_columns = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in RECORD_VALUES
    ]
    is_unchanged = F.struct(*merged_columns) == _values_struct("old")
    processed_date = F.when(is_unchanged, F.col("processed_date")).otherwise(
        F.lit(processed_on)
    )
    return joined.select(
        "employee_id", *merged_columns, processed_date.alias("processed_date")
    )


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    previous = before.alias("old").select(
        "employee_id", _values_struct("old").alias("old_values")
    )
    change_type = (
        F.when(F.col("old_values").isNull(), "inserted")
        .when(F.col("old_values") == _values_struct("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        after.alias("new")
        .join(previous, "employee_id", "left")
        .select(*after.columns, change_type.alias("change"))
    )


def _values_struct(table_alias: str) -> Column:
    """Pack the value columns into a struct for null-safe, field-by-field comparison."""
    return F.struct(*(f"{table_alias}.{name}" for name in RECORD_VALUES))
