"""Reconcile vendor rosters against employee records as of each roster's landing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import ascii_folded, to_number
from feedgate.operators.employees import RECORD_VALUES, get_records_with_landing_time
from feedgate.operators.sequences import with_previous
from feedgate.operators.skew import is_hot_key, skew_aware_join
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import LINEAGE_COLUMNS, read_columns_case_sensitive
from feedgate.storage import materialize

ROSTER_COLUMNS = ("emp_id", "emp_name", "dob")
LINES_PER_CHUNK = 100_000


def reconcile_rosters(
    deliveries: Deliveries, rows: DataFrame, files: DataFrame, master: DataFrame
) -> DataFrame:
    """Compare each row of the deliveries that have the ``ROSTER_COLUMNS`` with its employee record.

    The record is the latest valid feed row for that id when the roster landed, falling back to the row in
    ``master``; ``source`` indicates which was used. Names are compared ignoring surrounding spaces and ASCII
    case. A comparison is null if either value is missing.

    The as-of join is a single ordered pass over the union of records and roster rows, with hot keys
    (such as placeholder ids) split into chunks.
    """
    is_roster = F.size(F.array_except(F.lit(list(ROSTER_COLUMNS)), "header")) == 0
    rosters = read_columns_case_sensitive(
        deliveries,
        deliveries.files.filter(is_roster),
        [*ROSTER_COLUMNS, "salary"],
        [*LINEAGE_COLUMNS, "landed_at"],
    )
    rosters = materialize(rosters, "roster-rows")
    feed_records = get_records_with_landing_time(rows, files).select(
        F.col("employee_id").alias("emp_id"),
        "landed_at",
        *LINEAGE_COLUMNS,
        F.struct(*RECORD_VALUES).alias("record"),
    )
    events = feed_records.unionByName(
        rosters.dropna(subset="emp_id"), allowMissingColumns=True
    )
    events = materialize(
        events.withColumn("is_roster", F.col("record").isNull()), "roster-events"
    )

    arrival_order = ["landed_at", "is_roster", "file_path"]
    chunk = F.when(
        is_hot_key(events, "emp_id"),
        F.struct(*arrival_order, F.floor(F.col("line_no") / LINES_PER_CHUNK)),
    )
    enriched = with_previous(
        events, "emp_id", [*arrival_order, "line_no"], chunk, feed=F.col("record")
    ).filter("is_roster")
    enriched = enriched.unionByName(
        rosters.filter("emp_id IS NULL"), allowMissingColumns=True
    )
    master_records = master.select(
        F.col("employee_id").alias("emp_id"), F.struct(*RECORD_VALUES).alias("master")
    )
    joined = skew_aware_join(
        materialize(enriched, "roster-records"),
        master_records,
        "emp_id",
        "left",
        F.col("line_no"),
    )

    record = F.coalesce("feed", "master")
    return joined.select(
        *LINEAGE_COLUMNS,
        "emp_id",
        F.when(F.isnotnull("feed"), "feed")
        .when(F.isnotnull("master"), "master")
        .otherwise("none")
        .alias("source"),
        record["employee_name"].alias("record_name"),
        record["date_of_birth"].alias("record_birth"),
        (
            ascii_folded(F.col("emp_name")) == ascii_folded(record["employee_name"])
        ).alias("name_agrees"),
        (F.col("dob") == record["date_of_birth"].cast("string")).alias("birth_agrees"),
        (to_number(F.col("salary")) - record["salary"]).alias("salary_gap"),
    )
