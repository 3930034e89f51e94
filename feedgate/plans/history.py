"""SCD Type 2 history of each employee's name, birth date and salary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.employees import RECORD_VALUES, get_records_with_landing_time
from feedgate.operators.sequences import with_position_and_next, with_previous
from feedgate.operators.skew import is_hot_key
from feedgate.sinks.versioned import VersionedTable
from feedgate.storage import materialize, scratch_scope


def build_employee_history(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per employee version, valid from its landing time until that of the next version.

    Null salaries are forward-filled. A placeholder id can have too many rows for a single
    task, so the rows of hot keys are also partitioned by day.
    """
    latest_record = F.max(F.struct("file_path", "line_no", *RECORD_VALUES)).alias(
        "last"
    )
    records = (
        get_records_with_landing_time(rows, files)
        .groupBy("employee_id", "landed_at")
        .agg(latest_record)
    )
    records = records.select(
        "employee_id", "landed_at", *(f"last.{name}" for name in RECORD_VALUES)
    )
    records = materialize(records, "landings")

    day_bucket = F.when(is_hot_key(records, "employee_id"), F.to_date("landed_at"))
    person = F.struct("employee_name", "date_of_birth")
    lagged = with_previous(
        records,
        "employee_id",
        ["landed_at"],
        day_bucket,
        old_person=person,
        old_salary=F.col("salary"),
    )
    filled = lagged.withColumn("salary", F.coalesce("salary", "old_salary"))
    is_unchanged = person.eqNullSafe(F.col("old_person")) & F.col("salary").eqNullSafe(
        F.col("old_salary")
    )

    changes = materialize(
        filled.filter(~is_unchanged).select(records.columns), "versions"
    )
    return with_position_and_next(
        changes, "employee_id", "landed_at", day_bucket
    ).select(
        "employee_id",
        F.col("position").cast("int").alias("version_no"),
        *RECORD_VALUES,
        F.col("landed_at").alias("valid_from"),
        F.col("next").alias("valid_to"),
    )


@scratch_scope()
def rebuild_history(
    history: VersionedTable, rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Atomically replace the history table and return its contents."""
    history.replace(build_employee_history(rows, files))
    return history.read()
