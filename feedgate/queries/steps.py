"""Standalone entry points for individual steps of the validate, curate and intake jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from feedgate.contracts import Contracts
from feedgate.feeds import BIRTH_DATE_ISO, EMPLOYEE_FEED, NAME_LETTERS
from feedgate.operators import conform, flags, gate
from feedgate.operators.employees import get_valid_records
from feedgate.operators.row_checks import RowChecks, exception_text
from feedgate.plans.intake import Annotation
from feedgate.queries import PROCESSING_DATE, RUN_TIME
from feedgate.reports.vendor_files import get_request_outcomes
from feedgate.sinks import vendor_output
from feedgate.sinks.zones import append_by_day, write_run_folder
from feedgate.sources.archive import Archive
from feedgate.sources.csv_files import CsvTree
from feedgate.sources.rows import LINEAGE_COLUMNS, read_rows_by_contract
from feedgate.storage import scratch_folder

EXAMPLE_RULES = (
    ("emp_id", "null"),
    ("email", "null"),
    ("emp_id", "char", "^[0-9]+$"),
    ("email", "char", r"^[^@ ]+@[^@ ]+\.[^@ ]+$"),
    ("salary", "char", "[0-9]"),
    ("dob", "date", "dd-MM-yyyy"),
)


def flag_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that are null or empty."""
    return flags.flag_not_blank(
        Archive(spark, data_dir).emp_rows.select(*LINEAGE_COLUMNS, "emp_name"),
        "emp_name",
    )


def flag_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that do not consist solely of ASCII letters and spaces."""
    names = Archive(spark, data_dir).emp_rows.select(*LINEAGE_COLUMNS, "emp_name")
    return flags.flag_pattern(names, "emp_name", NAME_LETTERS.pattern)


def flag_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag birth dates that are not ISO dates."""
    birth_dates = Archive(spark, data_dir).emp_rows.select(*LINEAGE_COLUMNS, "dob")
    return flags.flag_date_format(birth_dates, "dob", BIRTH_DATE_ISO.date_format)


def flag_feed_by_rules(
    spark: SparkSession, data_dir: str, rules: Iterable[tuple] = EXAMPLE_RULES
) -> DataFrame:
    """Flag employee rows using custom ``(column, check, argument)`` rules."""
    parsed_rules = [flags.make_rule(*rule) for rule in rules]
    return flags.flag_rows(Archive(spark, data_dir).emp_rows, parsed_rules).select(
        *LINEAGE_COLUMNS, *(rule.flag for rule in parsed_rules)
    )


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee rows that pass all validation rules."""
    return flags.filter_valid(
        _load_processed_rows(spark, data_dir), EMPLOYEE_FEED.rules
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all employee rows to the curated column names and types. Failed casts produce null."""
    return conform.conform_columns(
        Archive(spark, data_dir).emp_rows, EMPLOYEE_FEED.fields, keep=LINEAGE_COLUMNS
    )


def optional_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform two optional numeric columns: ``salary`` (present in the feed) and ``bonus`` (absent)."""
    fields = [
        conform.Field(name, name, "double", optional=True)
        for name in ("salary", "bonus")
    ]
    return conform.conform_columns(
        Archive(spark, data_dir).emp_rows, fields, keep=LINEAGE_COLUMNS
    )


def stamp_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing date and its date parts to each employee row."""
    return conform.add_processing_date(
        Archive(spark, data_dir).emp_rows.select(*LINEAGE_COLUMNS), PROCESSING_DATE
    )


def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age as of the processing date for each valid employee row."""
    birth_dates = get_valid_records(Archive(spark, data_dir).emp_rows).select(
        *LINEAGE_COLUMNS, "date_of_birth"
    )
    return conform.derive_age(birth_dates, "date_of_birth", PROCESSING_DATE)


def curated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid employee records with their ages, without writing to the processed or curated zone."""
    return EMPLOYEE_FEED.curate(_load_processed_rows(spark, data_dir), PROCESSING_DATE)


def write_run_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows with their validation flags to a run folder and read them back."""
    run_folder = write_run_folder(
        _load_processed_rows(spark, data_dir),
        scratch_folder(spark, "processed"),
        RUN_TIME,
    )
    return spark.read.parquet(run_folder.pattern)


def write_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the curated rows, partitioned by processing date, and read them back."""
    root = scratch_folder(spark, "curated")
    curated = curated_employees(spark, data_dir)
    append_by_day(curated, root)
    return spark.read.schema(curated.schema).parquet(root.pattern)


def check_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries, with an error for zero-byte files."""
    return Archive(spark, data_dir).manifest.select(
        "file_path", gate.check_size().alias("error")
    )


def check_listing_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries, with an error for files that were unreadable when archived."""
    return Archive(spark, data_dir).manifest.select(
        "file_path", gate.check_readable().alias("error")
    )


def check_missing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readable deliveries routed to a contract, with an error listing any missing headers."""
    archive = Archive(spark, data_dir)
    contracts = archive.contracts
    return _with_error(
        gate.get_routed_readable_files(archive.manifest, contracts),
        gate.check_missing_headers(contracts),
    )


def check_unexpected_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readable deliveries routed to a contract, with an error listing any unexpected headers."""
    archive = Archive(spark, data_dir)
    contracts = archive.contracts
    return _with_error(
        gate.get_routed_readable_files(archive.manifest, contracts),
        gate.check_unexpected_headers(contracts),
    )


def check_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries, with an error where the file extension does not match the contract's compression."""
    archive = Archive(spark, data_dir)
    contracts = archive.contracts
    return _with_error(
        gate.route_files(archive.manifest, contracts), gate.check_compression(contracts)
    )


def gate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery and return its outcome and first error, if any."""
    archive = Archive(spark, data_dir)
    return gate.validate_files(archive.manifest, archive.contracts).select(
        "file_path", "contract_id", "outcome", "error"
    )


def append_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one log line per request and read the log back."""
    archive = Archive(spark, data_dir)
    log_folder = scratch_folder(spark, "error-log")
    vendor_output.append_error_log(
        get_request_outcomes(archive.manifest, archive.requests, archive.contracts),
        log_folder,
    )
    return vendor_output.read_error_log(log_folder)


def check_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from accepted deliveries with any date validation errors."""
    rows, checks = _load_accepted_rows(spark, data_dir)
    return rows.select(
        *LINEAGE_COLUMNS, exception_text(checks.date_messages()).alias("exception")
    )


def check_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from accepted deliveries with any mandatory field errors."""
    rows, checks = _load_accepted_rows(spark, data_dir)
    return rows.select(
        *LINEAGE_COLUMNS, exception_text(checks.mandatory_messages()).alias("exception")
    )


def annotate_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each row from accepted deliveries with all of its validation errors."""
    archive = Archive(spark, data_dir)
    return (
        _build_annotation(archive, archive.contracts)
        .rows(LINEAGE_COLUMNS)
        .select(*LINEAGE_COLUMNS, "exception")
    )


def write_annotated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annotated rows per contract as CSV with a header and read them back, with ``exception`` last."""
    archive = Archive(spark, data_dir)
    output_folder = scratch_folder(spark, "vendor-output")
    output_folder.create()
    _build_annotation(archive, archive.contracts).append_to(output_folder)
    return vendor_output.read_annotated_csv(CsvTree(output_folder))


def _load_processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Archive(spark, data_dir).emp_rows.select(*EMPLOYEE_FEED.columns)
    return EMPLOYEE_FEED.flag(EMPLOYEE_FEED.without_empty_values(rows))


def _with_error(files: DataFrame, error: Column) -> DataFrame:
    return files.select("file_path", "contract_id", error.alias("error"))


def _load_accepted_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RowChecks]:
    archive = Archive(spark, data_dir)
    deliveries = archive.deliveries
    contracts = archive.contracts
    accepted_files = gate.get_accepted_files(deliveries.files, contracts)
    return read_rows_by_contract(
        deliveries, accepted_files, contracts, LINEAGE_COLUMNS
    ), RowChecks(contracts)


def _build_annotation(archive: Archive, contracts: Contracts) -> Annotation:
    deliveries = archive.deliveries
    return Annotation.of(
        deliveries,
        gate.get_accepted_files(deliveries.files, contracts),
        RowChecks(contracts),
    )
