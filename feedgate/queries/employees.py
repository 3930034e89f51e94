"""Jobs and reports on the employee feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.plans.backfill import backfill
from feedgate.plans.history import rebuild_history
from feedgate.plans.master import merge_into_master
from feedgate.plans.quarantine import quarantine_employee_rows
from feedgate.queries import PROCESSING_DATE, create_workspace
from feedgate.reports import feed_arrivals, feed_profile, feed_quality, identities
from feedgate.sinks.versioned import VersionedTable
from feedgate.sources.archive import Archive
from feedgate.storage import scratch_folder


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows rejected during curation to a quarantine table, with their rejection reasons."""
    return quarantine_employee_rows(
        Archive(spark, data_dir).emp_rows, scratch_folder(spark, "quarantine")
    )


def backfill_curated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and publish the curated table, partitioned by each file's landing date."""
    folder, database = create_workspace(spark)
    return backfill(
        *_load_rows_and_files(spark, data_dir),
        folder / "curated",
        f"{database}.curated",
    )


def upsert_employee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the employee master table, upsert the feed into it, and report the changes."""
    master = VersionedTable(scratch_folder(spark, "master"))
    master.replace(Archive(spark, data_dir).table("employee_master"))
    return merge_into_master(
        master, *_load_rows_and_files(spark, data_dir), PROCESSING_DATE
    )


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the change history of each employee's name, birth date and salary."""
    return rebuild_history(
        VersionedTable(scratch_folder(spark, "history")),
        *_load_rows_and_files(spark, data_dir),
    )


def feed_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, output and dropped row counts for each validate and curate run."""
    return feed_arrivals.build_run_ledger(
        *_load_rows_and_files(spark, data_dir),
        Archive(spark, data_dir).table("job_runs"),
    )


def schema_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each site added, dropped or reordered columns."""
    return feed_arrivals.detect_schema_drift(Archive(spark, data_dir).emp_files)


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that arrived late or with a stale timestamp."""
    return feed_arrivals.find_late_files(*_load_rows_and_files(spark, data_dir))


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each check, per file."""
    return feed_quality.summarize_quality_by_file(
        *_load_rows_and_files(spark, data_dir)
    )


def feed_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily reject rate with its rate over the previous week."""
    return feed_quality.compute_reject_rate_trend(
        *_load_rows_and_files(spark, data_dir)
    )


def rejected_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the character patterns of rejected names and birth dates."""
    return feed_quality.summarize_rejected_patterns(Archive(spark, data_dir).emp_rows)


def curated_silent_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that pass validation but contain corrupt or implausible values."""
    return feed_quality.find_silent_defects(
        Archive(spark, data_dir).emp_rows, PROCESSING_DATE
    )


def repair_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover birth dates that were rejected only because of their format."""
    return feed_quality.repair_birth_dates(Archive(spark, data_dir).emp_rows)


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each employee's first rejected row to their next valid row."""
    return feed_quality.analyze_reject_recovery(*_load_rows_and_files(spark, data_dir))


def sample_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of rejected rows per site and rejection reason for manual review."""
    return feed_quality.sample_rejected(*_load_rows_and_files(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, lengths and the most frequent value per site and column."""
    return feed_profile.profile_columns(
        *_load_rows_and_files(spark, data_dir), EMPLOYEE_FEED.columns
    )


def frequent_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values in each column."""
    return feed_profile.find_frequent_values(
        Archive(spark, data_dir).emp_rows, EMPLOYEE_FEED.columns
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per site as a baseline for range checks."""
    return feed_profile.compute_salary_quantiles(*_load_rows_and_files(spark, data_dir))


def curated_age_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headcount and salaries by site and age band."""
    return feed_profile.build_age_salary_report(
        *_load_rows_and_files(spark, data_dir), PROCESSING_DATE
    )


def conflicting_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee IDs with conflicting names or birth dates."""
    return identities.find_conflicting_records(Archive(spark, data_dir).emp_rows)


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple employee IDs."""
    return identities.find_shared_emails(Archive(spark, data_dir).emp_rows)


def link_employee_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee IDs into connected components linked by shared email addresses."""
    return identities.link_identities(Archive(spark, data_dir).emp_rows)


def near_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of employee IDs that likely refer to the same person."""
    return identities.find_near_duplicate_employees(Archive(spark, data_dir).emp_rows)


def _load_rows_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.emp_rows, archive.emp_files
