"""Read the archive, which stores the raw data of both feeds as Parquet tables in one folder.

See the README for the contents of each table. Schemas are declared explicitly to avoid schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import Contracts
from feedgate.sources.deliveries import LANDED_ON, Deliveries
from feedgate.sources.manifest import manifest_from_listing
from feedgate.sources.zones import stream_parquet
from feedgate.storage import Folder, Location

SCHEMAS = {
    "emp_files": "file_path string, site string, landed_at timestamp_ntz, modified_at timestamp_ntz, "
    "header_names array<string>, crlf boolean",
    "emp_rows": "file_path string, line_no bigint, emp_id string, emp_name string, dob string, email string, "
    "salary string",
    "employee_master": "employee_id string, employee_name string, date_of_birth date, salary double, "
    "processed_date date",
    "job_runs": "run_id bigint, job_name string, started_at timestamp_ntz, run_state string",
    "vendor_contracts": "contract_id bigint, feed_name string, file_name_pattern string, "
    "expected_headers array<string>, compression string, primary_key array<string>, "
    "mandatory_fields array<string>, date_columns array<struct<column_name:string,date_format:string>>",
    "config_drafts": "config_path string, json_text string",
    "deliveries": "file_path string, landed_at timestamp_ntz, codec string, header_line string, crlf boolean",
    "delivery_lines": "file_path string, line_no bigint, line_text string",
    "intake_requests": "request_id bigint, file_path string, requested_at timestamp_ntz, contract_id bigint",
}
# Additional columns written by the archiving jobs. They are null in tables created by other means.
EXTRA_COLUMNS = {
    "emp_rows": {"other_values": "array<string>", LANDED_ON: "date"},
    "deliveries": {"read_error": "string"},
    "delivery_lines": {LANDED_ON: "date"},
}


class Archive:
    """Reader for the archive tables, each stored as a file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = Folder.at(spark, root)

    def table(self, name: str, complete: bool = False) -> DataFrame:
        """Read a table, including its ``EXTRA_COLUMNS`` if ``complete`` is true."""
        reader = (
            self.spark.read.schema(_complete_schema(name))
            if name in SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(f"{self.root.pattern}/{name}.parquet")
        return (
            df
            if complete or name not in EXTRA_COLUMNS
            else df.drop(*EXTRA_COLUMNS[name])
        )

    def stream(self, name: str, complete: bool = False) -> DataFrame:
        """Read a table as a stream that picks up files as they are added."""
        # The streaming source treats a plain path as a folder, whereas a glob can also match a single file.
        pattern = f"{self.root.pattern}/{{{name}.parquet}}"
        return stream_parquet(
            self.spark, pattern, _complete_schema(name) if complete else SCHEMAS[name]
        )

    @property
    def emp_files(self) -> DataFrame:
        return self.table("emp_files")

    @property
    def emp_rows(self) -> DataFrame:
        return self.table("emp_rows")

    @property
    def requests(self) -> DataFrame:
        """Intake requests, deduplicated because a request may arrive more than once."""
        return self.table("intake_requests").distinct()

    @property
    def contracts(self) -> Contracts:
        return Contracts.from_table(self.table("vendor_contracts"))

    @property
    def manifest(self) -> DataFrame:
        return manifest_from_listing(self.table("deliveries", complete=True))

    @property
    def deliveries(self) -> Deliveries:
        return Deliveries(self.manifest, self.table("delivery_lines"))


def _complete_schema(name: str) -> str:
    return ", ".join(
        [
            SCHEMAS[name],
            *(
                f"{column} {dtype}"
                for column, dtype in EXTRA_COLUMNS.get(name, {}).items()
            ),
        ]
    )
