"""Diagnose rejected deliveries so that senders know what to fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.operators.gate import ACCEPTED, validate_files, headers_match_contract
from feedgate.sources.deliveries import Deliveries, has_header

OTHER_DELIMITERS = r"[;|\t]"
UNNAMED_COLUMN_PATTERN = r"^_c\d+$"


def diagnose_rejections(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Return each rejected file's validation ``outcome``, ``diagnosis`` and row count.

    Validation only reports a header mismatch; this distinguishes formatting errors, which a corrected
    export would fix, from a different set of columns. A file without a contract is ``misnamed`` if
    some contract expects exactly its columns.
    """
    header = F.col("header")
    expected = contracts.expected_headers()
    layouts = contracts.constant(
        lambda contract: sorted(contract.expected_headers), "array<string>"
    )
    named_columns = F.filter(header, lambda name: ~name.rlike(UNNAMED_COLUMN_PATTERN))
    diagnosis = (
        F.when(F.col("is_empty"), "no_bytes")
        .when(
            F.col("file_path").endswith(".gz") != (F.col("codec") == "gzip"),
            "suffix_contradicts_content",
        )
        .when(~F.col("readable"), "damaged")
        .when(~has_header(), "no_header")
        .when(
            F.isnull("contract_id") & F.array_contains(layouts, F.sort_array(header)),
            "misnamed",
        )
        .when(F.isnull("contract_id"), "unknown_feed")
        .when(headers_match_contract(contracts), "wrong_compression")
        .when(
            _same_names(F.split(F.array_join(header, ";"), OTHER_DELIMITERS), expected),
            "wrong_delimiter",
        )
        .when(_same_names(named_columns, expected), "unnamed_columns")
        .when(
            _same_names(_normalize_names(header), _normalize_names(expected)),
            "case_or_padding",
        )
        .otherwise("other_columns")
    )
    rejected = validate_files(deliveries.files, contracts).filter(
        F.col("outcome") != ACCEPTED
    )
    return rejected.join(deliveries.row_counts(), "file_path", "left").select(
        "file_path",
        "contract_id",
        "outcome",
        diagnosis.alias("diagnosis"),
        F.coalesce(F.when(has_header(), F.col("row_count")), F.lit(0)).alias(
            "row_count"
        ),
    )


def _same_names(actual: Column, expected: Column) -> Column:
    return F.sort_array(actual) == F.sort_array(expected)


def _normalize_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.lower(F.trim(name)))
