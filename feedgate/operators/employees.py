"""Transformations shared by the employee jobs and reports.

``rows`` are archived feed rows with ``file_path`` and ``line_no``. ``files`` has one row per
``file_path``, with its ``site`` and ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.feeds import BIRTH_DATE_ISO, EMPLOYEE_FEED, NAME_LETTERS, NAME_PRESENT
from feedgate.operators.conform import conform_columns
from feedgate.operators.skew import skew_aware_join

ARRIVAL_ORDER = ("landed_at", "file_path", "line_no")
RECORD_VALUES = ("employee_name", "date_of_birth", "salary")


def is_name_blank() -> Column:
    return ~NAME_PRESENT.passes()


def has_invalid_name_characters() -> Column:
    """Return whether the name has invalid characters. False for empty names, which count as blank instead."""
    return NAME_PRESENT.passes() & ~NAME_LETTERS.passes()


def is_name_invalid() -> Column:
    return ~(NAME_PRESENT.passes() & NAME_LETTERS.passes())


def is_birth_date_invalid() -> Column:
    return ~BIRTH_DATE_ISO.passes()


def counts_by_file(rows: DataFrame) -> DataFrame:
    """Count rows and failures for each file that has rows. Reports join these counts to files instead of raw rows."""
    flagged = rows.select(
        "file_path",
        is_name_blank().alias("blank"),
        has_invalid_name_characters().alias("name"),
        is_birth_date_invalid().alias("date"),
    )
    return flagged.groupBy("file_path").agg(
        F.count("*").alias("row_count"),
        F.count_if("blank").alias("blank_names"),
        F.count_if("name").alias("bad_names"),
        F.count_if("date").alias("bad_dates"),
        F.count_if(~(F.col("blank") | F.col("name") | F.col("date"))).alias(
            "valid_rows"
        ),
    )


def filter_rows_with_id(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("emp_id") != "")


def with_file_columns(rows: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``files`` onto each row, handling skew from large files."""
    return skew_aware_join(
        rows,
        files.select("file_path", *columns),
        "file_path",
        spread_by=F.col("line_no"),
    )


def get_valid_records(rows: DataFrame) -> DataFrame:
    """Return the valid rows in the curated schema, with their ``file_path`` and ``line_no``."""
    return conform_columns(
        rows.filter(EMPLOYEE_FEED.is_valid()),
        EMPLOYEE_FEED.fields,
        keep=["file_path", "line_no"],
    )


def get_records_with_landing_time(
    rows: DataFrame, files: DataFrame, *columns: str
) -> DataFrame:
    """Return the valid records that have an id, with ``landed_at`` and any extra ``columns`` from ``files``."""
    rows_with_id = with_file_columns(
        filter_rows_with_id(rows), files, "landed_at", *columns
    )
    passthrough_columns = [*ARRIVAL_ORDER, *columns]
    return conform_columns(
        rows_with_id.filter(EMPLOYEE_FEED.is_valid()),
        EMPLOYEE_FEED.fields,
        passthrough_columns,
    )


def latest_by_arrival(*columns: str) -> Column:
    """Aggregate each group to its latest row, as a struct of the arrival order and ``columns``.

    Unlike a window, this is partially aggregated before the shuffle, so a placeholder id does not cause skew.
    """
    return F.max(F.struct(*ARRIVAL_ORDER, *columns))
