"""Jobs and reports on vendor deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import Contracts
from feedgate.operators.row_checks import check_table
from feedgate.plans import typed_tables
from feedgate.plans.quarantine import split_vendor_rows
from feedgate.plans.vendor_records import merge_deliveries
from feedgate.queries import create_workspace
from feedgate.reports import (
    candidate_keys,
    column_naming,
    contract_review,
    rejections,
    resends,
    rosters,
    unusual_rows,
    value_drift,
    vendor_activity,
    vendor_files,
    vendor_rows,
)
from feedgate.sources.archive import Archive
from feedgate.sources.deliveries import Deliveries
from feedgate.storage import scratch_folder

TRAIN_BEFORE = date(2025, 5, 12)


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each delivery to its contract, reporting an error if none matches."""
    archive = Archive(spark, data_dir)
    return vendor_files.describe_routing(archive.table("deliveries"), archive.contracts)


def check_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested file name against the contract specified in the request."""
    archive = Archive(spark, data_dir)
    return vendor_files.check_requested_names(archive.requests, archive.contracts)


def check_files_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intake requests with deliveries to identify missing and unrequested files."""
    archive = Archive(spark, data_dir)
    return vendor_files.reconcile_requests(
        archive.table("deliveries"), archive.table("intake_requests")
    )


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing and unexpected columns for each delivery."""
    archive = Archive(spark, data_dir)
    return vendor_files.find_header_differences(archive.manifest, archive.contracts)


def intake_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intake requests by day and outcome, counting retries separately."""
    archive = Archive(spark, data_dir)
    return vendor_files.summarize_intake_outcomes(
        archive.manifest, archive.requests, archive.contracts
    )


def diagnose_rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required vendor fix and the number of blocked rows for each rejected file."""
    return rejections.diagnose_rejections(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def check_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date values that are not valid timestamps or do not match the contract's format."""
    return vendor_rows.find_invalid_dates(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def check_mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with missing mandatory values and list the affected fields."""
    return vendor_rows.find_incomplete_rows(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def detect_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows within each delivery."""
    return vendor_rows.duplicate_rows(Archive(spark, data_dir).deliveries)


def detect_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each delivery and report whether their rows conflict."""
    return vendor_rows.duplicate_keys(*_load_deliveries_and_contracts(spark, data_dir))


def find_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with too few or too many fields."""
    return vendor_rows.ragged_lines(Archive(spark, data_dir).deliveries)


def orphan_employee_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee IDs in vendor data that are missing from both the employee feed and the master table."""
    archive = Archive(spark, data_dir)
    known_ids = archive.emp_rows.select("emp_id").union(
        archive.table("employee_master").select("employee_id")
    )
    return vendor_rows.find_unknown_ids(
        archive.deliveries, archive.contracts, "emp_id", known_ids
    )


def check_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate and mandatory field checks on the typed ``lineitem`` table."""
    key_columns = ["l_orderkey", "l_linenumber"]
    mandatory_columns = ["l_partkey", "l_quantity", "l_shipdate"]
    line_items = Archive(spark, data_dir).table("lineitem")
    checked = check_table(
        line_items,
        key_columns,
        mandatory_columns,
        spread_by=line_items.metadataColumn("_metadata").row_index,
    )
    return checked.select(*key_columns, "duplicate_row", "duplicate_key", "null_fields")


def split_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean rows of accepted deliveries and quarantine the rest."""
    return split_vendor_rows(
        *_load_deliveries_and_contracts(spark, data_dir), scratch_folder(spark, "split")
    )


def upsert_vendor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a table with one current record per contract and key."""
    records = merge_deliveries(
        scratch_folder(spark, "vendor-records"),
        *_load_deliveries_and_contracts(spark, data_dir),
    )
    return records.select(
        "file_path", "line_no", "contract_id", "key_values", "fields", "versions"
    )


def publish_vendor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed table for each contract, and describe its columns."""
    folder, database = create_workspace(spark)
    published = typed_tables.publish_vendor_tables(
        *_load_deliveries_and_contracts(spark, data_dir), folder / "tables", database
    )
    return typed_tables.describe_vendor_tables(published, folder / "tables", database)


def reconcile_vendor_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each roster row and the employee's point-in-time record."""
    archive = Archive(spark, data_dir)
    return rosters.reconcile_rosters(
        archive.deliveries,
        archive.emp_rows,
        archive.emp_files,
        archive.table("employee_master"),
    )


def vendor_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in each column's value distribution relative to all prior weeks."""
    return value_drift.compute_value_drift(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file acceptance, duplicates and incomplete rows per contract."""
    return vendor_activity.build_scorecard(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regular delivery days on which a vendor sent no files."""
    archive = Archive(spark, data_dir)
    return vendor_activity.find_missing_delivery_days(
        archive.table("deliveries"), archive.contracts
    )


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a vendor's row count was abnormally high or low."""
    return vendor_activity.detect_volume_anomalies(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery under a different name."""
    return resends.find_resent_files(Archive(spark, data_dir).deliveries)


def near_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of deliveries that share most of their lines."""
    return resends.find_similar_files(Archive(spark, data_dir).deliveries)


def contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which contracts are unused or shadowed by an earlier file pattern."""
    archive = Archive(spark, data_dir)
    return contract_review.summarize_contract_coverage(
        archive.table("deliveries"), archive.contracts
    )


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose acceptance status would change under each draft configuration."""
    drafts = contract_review.parse_valid_drafts(
        Archive(spark, data_dir).table("config_drafts")
    )
    return contract_review.analyze_change_impact(
        *_load_deliveries_and_contracts(spark, data_dir), drafts
    )


def infer_contract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer mandatory fields, keys and date formats from the data for each file layout."""
    return contract_review.infer_rules(Archive(spark, data_dir).deliveries)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per contract and column."""
    return contract_review.estimate_column_cardinality(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that could serve as each contract's primary key."""
    return candidate_keys.find_candidate_keys(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def learn_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict column names from the values in recent deliveries, using a model trained on earlier ones."""
    return column_naming.predict_column_names(
        *_load_deliveries_and_contracts(spark, data_dir), TRAIN_BEFORE
    )


def score_anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among each contract's clean rows, ranked from most to least anomalous."""
    return unusual_rows.find_anomalous_rows(
        *_load_deliveries_and_contracts(spark, data_dir)
    )


def _load_deliveries_and_contracts(
    spark: SparkSession, data_dir: str
) -> tuple[Deliveries, Contracts]:
    archive = Archive(spark, data_dir)
    return archive.deliveries, archive.contracts
