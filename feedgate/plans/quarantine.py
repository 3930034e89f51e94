"""Quarantine rejected rows with their lineage and rejection reasons so that senders can correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contract, Contracts
from feedgate.functions.columns import matching_labels
from feedgate.operators.employees import (
    is_birth_date_invalid,
    has_invalid_name_characters,
    is_name_blank,
)
from feedgate.reports.vendor_rows import CLEAN, QUARANTINE, validate_rows
from feedgate.sinks.vendor_output import (
    contract_columns,
    contract_folder,
    contracts_in,
    for_each_contract,
)
from feedgate.sources.deliveries import Deliveries
from feedgate.storage import Folder, Location, materialize, write_once


def get_rejected_employee_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that curation drops, with their original values and a ``reasons`` column."""
    rejection_rules = [
        ("name_blank", is_name_blank()),
        ("name_chars", has_invalid_name_characters()),
        ("dob_format", is_birth_date_invalid()),
    ]
    return rows.withColumn("reasons", matching_labels(rejection_rules)).filter(
        F.size("reasons") > 0
    )


def quarantine_employee_rows(rows: DataFrame, output: Location) -> DataFrame:
    """Write the rejected rows to the new table ``output`` and return it."""
    folder = Folder.at(rows.sparkSession, output)
    rejected = get_rejected_employee_rows(rows)
    rejected.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rejected.schema).parquet(folder.pattern)


def split_vendor_rows(
    deliveries: Deliveries, contracts: Contracts, output: Location
) -> DataFrame:
    """Atomically write ``clean/contract_<id>`` and ``quarantine`` to the new folder ``output``.

    Both use the same materialized validation results, so every row is in exactly one. Returns those results.
    """
    spark = deliveries.files.sparkSession
    target = Folder.at(spark, output)
    is_clean = F.col("destination") == CLEAN
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    validated = validate_rows(deliveries, contracts).withColumns(
        {
            "values": F.when(is_clean, F.col("values")),
            "line_text": F.when(~is_clean, F.col("line_text")),
        }
    )
    validated = materialize(
        validated, "assessed", partition_by=("destination", "contract_id")
    )
    clean = validated.filter(is_clean)

    def write_outputs(staged: Folder) -> None:
        def write_clean(contract: Contract) -> None:
            contract_rows = clean.filter(
                F.col("contract_id") == contract.contract_id
            ).select(contract_columns(contract))
            contract_rows.write.parquet(contract_folder(staged / CLEAN, contract).path)

        for_each_contract(spark, contracts_in(clean, contracts), write_clean)
        rejected = validated.filter(~is_clean).select(
            "file_path", "line_no", "contract_id", "line_text", "reasons"
        )
        rejected.write.parquet((staged / QUARANTINE).path)

    write_once(target, write_outputs)
    return validated.select(
        "file_path", "line_no", "contract_id", "destination", "reasons"
    )
