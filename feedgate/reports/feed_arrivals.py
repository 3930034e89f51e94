"""Reports on employee file arrivals: late files, schema drift, and rows processed per run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.dates import parse_date
from feedgate.functions.text import first_folder
from feedgate.operators.employees import counts_by_file
from feedgate.operators.sequences import with_previous
from feedgate.operators.skew import skew_aware_join

SUCCEEDED = "SUCCEEDED"
BACKDATED_AFTER = timedelta(hours=168)


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return files that add, remove or reorder columns relative to their site's previous file."""
    files_with_header = files.filter(F.size("header_names") > 0).select(
        "file_path", "site", "landed_at", "header_names"
    )
    landing_hour = F.struct(F.to_date("landed_at"), F.hour("landed_at"))
    files_with_previous = with_previous(
        files_with_header,
        "site",
        ["landed_at", "file_path"],
        landing_hour,
        previous=F.struct("file_path", "header_names"),
    )
    new_header = F.col("header_names")
    old_header = F.col("previous.header_names")
    return files_with_previous.filter(new_header != old_header).select(
        "file_path",
        "site",
        "landed_at",
        F.col("previous.file_path").alias("previous_file_path"),
        F.array_except(new_header, old_header).alias("added"),
        F.array_except(old_header, new_header).alias("removed"),
        (
            F.array_intersect(new_header, old_header)
            != F.array_intersect(old_header, new_header)
        ).alias("reordered"),
    )


def find_late_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return files that landed after the day following their feed date, or have a backdated modification time.

    ``behind_newer`` flags out-of-order arrivals: the site had already sent a file with a later feed date.
    """
    feed_date = parse_date(first_folder(F.col("file_path")), "yyyyMMdd")
    dated_files = files.withColumn("feed_date", feed_date).dropna(subset="feed_date")
    later_dates_window = (
        Window.partitionBy("site")
        .orderBy(F.desc("feed_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_arrivals = dated_files.groupBy("site", "feed_date").agg(
        F.min(F.min("landed_at")).over(later_dates_window).alias("newer_at")
    )

    days_late = F.greatest(
        F.datediff(F.to_date("landed_at"), "feed_date") - 1, F.lit(0)
    )
    is_backdated = F.col("landed_at") - F.col("modified_at") > F.lit(BACKDATED_AFTER)
    flagged_files = dated_files.withColumns(
        {"days_late": days_late, "backdated": is_backdated}
    ).filter("days_late > 0 OR backdated")
    return (
        skew_aware_join(
            flagged_files,
            newer_arrivals,
            ["site", "feed_date"],
            spread_by=F.col("file_path"),
        )
        .join(rows.groupBy("file_path").count(), "file_path", "left")
        .select(
            "file_path",
            "site",
            "feed_date",
            "days_late",
            F.coalesce(F.col("newer_at") < F.col("landed_at"), F.lit(False)).alias(
                "behind_newer"
            ),
            "backdated",
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def build_run_ledger(rows: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return input and output row counts for every validate and curate run, including stopped and idle runs."""
    file_counts = counts_by_file(rows).join(files, "file_path")
    validated = _aggregate_by_next_run(
        file_counts, F.col("landed_at"), runs, "validate"
    )
    curate_ready_at = F.col("started_at") + F.lit(timedelta(microseconds=1))
    curated = _aggregate_by_next_run(validated, curate_ready_at, runs, "curate")

    run_counts = validated.select(
        "run_id",
        F.col("row_count").alias("rows_in"),
        F.col("row_count").alias("rows_out"),
    ).union(curated.select("run_id", "row_count", "valid_rows"))
    outcome = (
        F.when(F.col("run_state") != SUCCEEDED, "stopped")
        .when(F.col("rows_in") == 0, "idle")
        .otherwise("processed")
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .fillna(0, ["rows_in", "rows_out"])
        .select(
            "run_id",
            "job_name",
            "rows_in",
            "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
            outcome.alias("outcome"),
        )
    )


def _aggregate_by_next_run(
    inputs: DataFrame, ready_at: Column, runs: DataFrame, job_name: str
) -> DataFrame:
    """Sum input row counts by the job's first successful run that starts at or after ``ready_at``.

    Each run covers the interval since the previous run. Exploding the intervals into days turns the
    range join into an equi-join on the day, which matches only a few runs per input.
    """
    successful_runs = runs.filter(
        (F.col("job_name") == job_name) & (F.col("run_state") == SUCCEEDED)
    )
    previous_start = F.lag("started_at").over(
        Window.partitionBy("job_name").orderBy("started_at")
    )
    intervals = successful_runs.select(
        "run_id", "started_at", previous_start.alias("previous_at")
    )
    days = F.sequence(
        F.to_date(F.coalesce("previous_at", "started_at")), F.to_date("started_at")
    )

    first_start = successful_runs.agg(F.min("started_at")).scalar()
    ready_inputs = inputs.select(
        F.greatest(ready_at, first_start).alias("ready_at"), "row_count", "valid_rows"
    )
    joined = skew_aware_join(
        ready_inputs.withColumn("day", F.to_date("ready_at")),
        intervals.withColumn("day", F.explode(days)),
        "day",
    )
    return (
        joined.filter(
            "ready_at <= started_at AND (previous_at IS NULL OR previous_at < ready_at)"
        )
        .groupBy("run_id", "started_at")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
        )
    )
