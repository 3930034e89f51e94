"""Maintain one current record per contract and key, with later deliveries superseding earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.operators.employees import ARRIVAL_ORDER, latest_by_arrival
from feedgate.operators.gate import get_accepted_files
from feedgate.operators.row_checks import RowChecks
from feedgate.sinks.versioned import VersionedTable
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import read_rows_by_contract
from feedgate.storage import Folder, materialize, scratch_scope


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest record by arrival order and the sum of ``versions`` for each contract and key."""
    latest = records.groupBy("contract_id", "key_values").agg(
        latest_by_arrival("fields").alias("last"), F.sum("versions").alias("versions")
    )
    return latest.select("contract_id", "key_values", "last.*", "versions")


@scratch_scope()
def merge_deliveries(
    table_root: Folder, deliveries: Deliveries, contracts: Contracts
) -> DataFrame:
    """Upsert rows from accepted files that have not been merged yet, in any order, and return the table.

    Rows with a null in a key or mandatory column are dropped. The table tracks its source files, so
    merging a file again is a no-op.
    """
    table = VersionedTable(table_root, current_records)
    checks = RowChecks(contracts)
    files = get_accepted_files(deliveries.files, contracts)
    if table.exists():
        files = materialize(
            files.join(table.sources(), "file_path", "left_anti"), "new-files"
        )
        if files.isEmpty():
            return table.read()
        deliveries = deliveries.narrowed_to(files)

    rows = read_rows_by_contract(deliveries, files, contracts, ARRIVAL_ORDER)
    records = rows.filter(~checks.has_null_key() & ~checks.has_null_mandatory()).select(
        "contract_id",
        checks.key_values().alias("key_values"),
        *ARRIVAL_ORDER,
        F.col("values").alias("fields"),
        F.lit(1).cast("bigint").alias("versions"),
    )
    table.merge(records, sources=files.select("file_path"))
    return table.read()
