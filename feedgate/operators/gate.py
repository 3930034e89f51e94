"""File-level validation of a manifest, which has one row per file (see ``sources.manifest``).

Each check is an expression that evaluates to an error message if the file fails and null if it passes.
Checks that need a contract read the ``contract_id`` added by ``route_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import with_pushdown_barrier
from feedgate.functions.text import base_name, format_name_list

ACCEPTED = "accepted"
UNREADABLE = "unreadable"

# Error log messages. Downstream tools match on this wording.
NO_CONTRACT_TEXT = "No matching vendor config for file: %s"
MISSING_FILE_TEXT = "File does not exist: %s"
INVALID_NAME_TEXT = "Invalid file name. Expected pattern: %s"
EMPTY_FILE_TEXT = "File size is 0 bytes"
UNREADABLE_TEXT = "Failed to read file"
MISSING_HEADERS_TEXT = "Missing headers: %s"
UNEXPECTED_COLUMNS_TEXT = "Unexpected columns: %s"
COMPRESSION_TEXT = "Compression mismatch. Expected: %s, Found: %s"


def file_name() -> Column:
    return base_name(F.col("file_path"))


def route_files(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Add the ``contract_id`` of the first contract whose pattern matches the base name."""
    return with_pushdown_barrier(
        files, "contract_id", contracts.first_match(file_name())
    )


def get_routed_readable_files(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Return the readable files that have a contract, whether or not they conform to it."""
    return route_files(files.filter("readable"), contracts).dropna(subset="contract_id")


def mark_missing_files(joined: DataFrame) -> DataFrame:
    """Fill in defaults for rows left unmatched by an outer join to a manifest."""
    header_or_empty = F.coalesce("header", F.array())
    return joined.fillna(False, ["exists", "is_empty", "readable"]).withColumn(
        "header", header_or_empty
    )


def check_routed() -> Column:
    return F.when(
        F.col("contract_id").isNull(), F.format_string(NO_CONTRACT_TEXT, file_name())
    )


def check_exists() -> Column:
    return F.when(~F.col("exists"), F.format_string(MISSING_FILE_TEXT, "file_path"))


def name_matches_contract(contracts: Contracts) -> Column:
    """Return whether the file name matches its contract's pattern, or null if ``contract_id`` is null or unknown."""
    contract_id = F.col("contract_id")
    name = file_name()
    matches = [
        F.when(contract_id == c.contract_id, name.rlike(c.start_pattern))
        for c in contracts
    ]
    return F.coalesce(*matches, F.lit(None).cast("boolean"))


def check_name(contracts: Contracts) -> Column:
    """Check the file name against a caller-assigned contract. Files routed by name always pass."""
    pattern = contracts.term(lambda contract: contract.file_name_pattern, "string")
    return F.when(
        ~name_matches_contract(contracts), F.format_string(INVALID_NAME_TEXT, pattern)
    )


def check_size() -> Column:
    return F.when(F.col("is_empty"), EMPTY_FILE_TEXT)


def check_readable() -> Column:
    return F.when(F.col("read_error").isNotNull(), UNREADABLE_TEXT)


def missing_headers(contracts: Contracts) -> Column:
    return F.array_except(contracts.expected_headers(), "header")


def unexpected_headers(contracts: Contracts) -> Column:
    return F.array_except("header", contracts.expected_headers())


def headers_match_contract(contracts: Contracts) -> Column:
    """Return whether the file has exactly the expected headers, in any order."""
    return (
        F.size(missing_headers(contracts)) + F.size(unexpected_headers(contracts)) == 0
    )


def check_missing_headers(contracts: Contracts) -> Column:
    return _error_if_nonempty(MISSING_HEADERS_TEXT, missing_headers(contracts))


def check_unexpected_headers(contracts: Contracts) -> Column:
    return _error_if_nonempty(UNEXPECTED_COLUMNS_TEXT, unexpected_headers(contracts))


def check_compression(contracts: Contracts) -> Column:
    """Check compression using only the ``.gz`` extension, without inspecting the file contents."""
    expected = contracts.term(lambda contract: contract.compression, "string")
    actual = F.when(F.col("file_path").endswith(".gz"), "gzip").otherwise("none")
    mismatch = expected.isin("gzip", "none") & (expected != actual)
    return F.when(mismatch, F.format_string(COMPRESSION_TEXT, expected, actual))


def first_failure(contracts: Contracts) -> Column:
    """Return the ``outcome`` and ``error`` of a routed file's first failed check, or ``ACCEPTED`` and ``""``."""
    checks = [
        ("no_contract", check_routed()),
        ("missing_file", check_exists()),
        ("empty_file", check_size()),
        (UNREADABLE, check_readable()),
        ("missing_headers", check_missing_headers(contracts)),
        ("unexpected_columns", check_unexpected_headers(contracts)),
        ("compression_mismatch", check_compression(contracts)),
        (UNREADABLE, F.when(~F.col("readable"), UNREADABLE_TEXT)),
        (ACCEPTED, F.lit("")),
    ]
    results = [
        F.when(error.isNotNull(), F.struct(F.lit(outcome), error))
        for outcome, error in checks
    ]
    return F.coalesce(
        *(result.cast("struct<outcome:string,error:string>") for result in results)
    )


def validate_files(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Add ``contract_id``, ``outcome`` and ``error`` to every file in a manifest."""
    return validate_routed_files(route_files(files, contracts), contracts)


def validate_routed_files(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Add ``outcome`` and ``error`` to files that already have a ``contract_id``."""
    return (
        with_pushdown_barrier(files, "_verdict", first_failure(contracts))
        .select("*", "_verdict.*")
        .drop("_verdict")
    )


def passes_file_checks(contracts: Contracts) -> Column:
    """Return whether a routed file is accepted, without computing a failure reason."""
    matches_contract = (
        headers_match_contract(contracts) & check_compression(contracts).isNull()
    )
    return F.col("contract_id").isNotNull() & F.col("readable") & matches_contract


def get_accepted_files(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Return the files in a manifest that pass every check, with their ``contract_id``."""
    return route_files(files, contracts).filter(passes_file_checks(contracts))


def _error_if_nonempty(template: str, names: Column) -> Column:
    return F.when(F.size(names) > 0, F.format_string(template, format_name_list(names)))
