"""Run the streaming jobs until they have processed all available data in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.queries import PROCESSING_DATE
from feedgate.sources.archive import Archive
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.manifest import manifest_from_listing
from feedgate.storage import scratch_folder
from feedgate.streaming.employees import DistinctRecords, LatestRecords, QualityWindows
from feedgate.streaming.vendors import ContinuousIntake, PickupMonitor
from feedgate.streaming.zones import start_curation, start_validation


def stream_validate_and_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream employee rows into the processed zone, then into the curated table."""
    root = scratch_folder(spark, "zones")
    processed = root / "processed"
    curated = root / "curated"
    checkpoints = root / "checkpoints"
    start_validation(
        Archive(spark, data_dir).stream("emp_rows"), processed, checkpoints / "validate"
    ).awaitTermination()
    start_curation(
        processed, curated, checkpoints / "curate", PROCESSING_DATE
    ).awaitTermination()
    return spark.read.schema(EMPLOYEE_FEED.curated_schema(spark)).parquet(curated.path)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed checks per site in six-hour windows."""
    archive = Archive(spark, data_dir)
    job = QualityWindows(scratch_folder(spark, "quality-windows"))
    job.start(archive.stream("emp_rows"), lambda: archive.emp_files).awaitTermination()
    return job.read()


def stream_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed rows and return the latest valid record for each employee."""
    archive = Archive(spark, data_dir)
    job = LatestRecords(scratch_folder(spark, "latest-records"))
    job.start(archive.stream("emp_rows"), lambda: archive.emp_files).awaitTermination()
    return job.read()


def stream_drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of employee records."""
    job = DistinctRecords(
        scratch_folder(spark, "distinct-records"), EMPLOYEE_FEED.columns
    )
    job.start(Archive(spark, data_dir).stream("emp_rows")).awaitTermination()
    return job.read()


def stream_vendor_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries as they arrive and return a per-file summary."""
    archive = Archive(spark, data_dir)
    job = ContinuousIntake(scratch_folder(spark, "intake"), archive.contracts)

    def load_batch(listing: DataFrame) -> Deliveries:
        return Deliveries(
            manifest_from_listing(listing),
            archive.table("delivery_lines", complete=True),
        )

    job.start(
        archive.stream("deliveries", complete=True), load_batch
    ).awaitTermination()
    return job.read()


def stream_unrequested_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries, with an alert for those that had no intake request within a day."""
    archive = Archive(spark, data_dir)
    job = PickupMonitor(scratch_folder(spark, "pickups"))
    job.start(
        archive.stream("deliveries"), archive.stream("intake_requests")
    ).awaitTermination()
    return job.read()
