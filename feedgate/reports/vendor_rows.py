"""Row-level data quality reports for vendor deliveries, with file and line lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import (
    matching_labels,
    find_positions,
    with_pushdown_barrier,
)
from feedgate.functions.csv import all_positions
from feedgate.functions.dates import is_timestamp
from feedgate.operators.gate import get_accepted_files, get_routed_readable_files
from feedgate.operators.row_checks import RowChecks
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import (
    LINEAGE_COLUMNS,
    read_rows_by_position,
    read_rows_by_contract,
    read_rows_by_header,
)

CLEAN, QUARANTINE = "clean", "quarantine"


def find_invalid_dates(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Find date values that fail the lenient intake check, the contract's date format, or both."""
    date_columns = contracts.date_column_names()
    formats = contracts.date_formats()
    files = get_routed_readable_files(deliveries.files, contracts)
    with_positions = files.withColumn(
        "positions", find_positions(F.col("header"), date_columns)
    )
    rows = read_rows_by_position(
        deliveries,
        with_positions,
        [*LINEAGE_COLUMNS, "contract_id"],
        contracts.longest(lambda c: c.date_columns),
    )

    cells = rows.select(
        *LINEAGE_COLUMNS,
        "contract_id",
        F.posexplode("values").alias("slot", "bad_value"),
    )
    value = F.col("bad_value")
    validated = cells.filter(value.isNotNull()).select(
        *LINEAGE_COLUMNS,
        F.get(date_columns, "slot").alias("column_name"),
        value,
        is_timestamp(value).alias("is_timestamp"),
        RowChecks(contracts)
        .fits_format(value, F.get(formats, "slot"))
        .alias("fits_format"),
    )
    return validated.filter("NOT (is_timestamp AND fits_format)")


def find_incomplete_rows(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Find rows with null mandatory fields, listed in ``null_fields``. Missing columns count as null."""
    checks = RowChecks(contracts)
    files = get_routed_readable_files(deliveries.files, contracts)
    rows = read_rows_by_contract(deliveries, files, contracts, LINEAGE_COLUMNS).filter(
        checks.has_null_mandatory()
    )
    return rows.select(
        *LINEAGE_COLUMNS,
        "contract_id",
        checks.null_mandatory_fields().alias("null_fields"),
    )


def duplicate_rows(deliveries: Deliveries) -> DataFrame:
    """Find groups of duplicate rows within each file, ignoring differences in quoting."""
    groups = (
        read_rows_by_header(deliveries, deliveries.files, LINEAGE_COLUMNS)
        .groupBy("file_path", "values")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("copies"),
        )
    )
    return groups.filter(F.col("copies") > 1).drop("values")


def duplicate_keys(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Find duplicate primary keys within each file. ``distinct_rows`` > 1 indicates conflicting records."""
    header = F.col("header")
    key = contracts.term(lambda c: c.primary_key, "array<string>")
    files = get_routed_readable_files(deliveries.files, contracts).filter(
        F.size(F.array_except(key, header)) == 0
    )
    # Put the key columns first so the key can be sliced from the values array.
    with_positions = files.withColumn(
        "positions", F.array_union(find_positions(header, key), all_positions(header))
    )
    rows = read_rows_by_position(
        deliveries,
        with_positions.withColumn("key_length", F.size(key)),
        [*LINEAGE_COLUMNS, "key_length"],
    )

    row_counts = rows.groupBy("file_path", "key_length", "values").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("copies")
    )
    key_counts = row_counts.groupBy(
        "file_path", F.slice("values", 1, F.col("key_length")).alias("key_values")
    ).agg(
        F.min("line_no").alias("first_line_no"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return key_counts.filter(F.col("row_count") > 1).select(
        "file_path", "first_line_no", "key_values", "row_count", "distinct_rows"
    )


def ragged_lines(deliveries: Deliveries) -> DataFrame:
    """Find lines whose field count differs from the header's. CSV readers silently truncate or pad these."""
    files = deliveries.files.withColumn("expected_fields", F.size("header"))
    lines = deliveries.fields(files, [*LINEAGE_COLUMNS, "expected_fields"])
    expected = F.col("expected_fields")
    actual = F.size("fields")
    extra_fields = F.slice("fields", expected + 1, actual)
    return (
        with_pushdown_barrier(lines, "fields", F.col("fields"))
        .filter(actual != expected)
        .select(
            *LINEAGE_COLUMNS,
            expected,
            actual.alias("found_fields"),
            (F.array_join(extra_fields, "") != "").alias("loses_data"),
        )
    )


def validate_rows(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Validate every row of the accepted files, adding its failure ``reasons`` and ``destination``.

    Unlike intake, this enforces the contract's date formats and flags only the duplicate rows themselves.
    """
    checks = RowChecks(contracts, enforce_format=True)
    files = get_accepted_files(deliveries.files, contracts)
    rows = checks.mark_duplicates(
        read_rows_by_contract(
            deliveries, files, contracts, [*LINEAGE_COLUMNS, "line_text"]
        )
    )
    failure_conditions = [
        ("bad_date", checks.has_bad_date()),
        ("duplicate_row", F.col("duplicate_row")),
        ("duplicate_key", F.col("duplicate_key")),
        ("null_mandatory", checks.has_null_mandatory()),
    ]
    validated = rows.withColumn("reasons", matching_labels(failure_conditions)).drop(
        "duplicate_row", "duplicate_key"
    )
    return validated.withColumn(
        "destination", F.when(F.size("reasons") == 0, CLEAN).otherwise(QUARANTINE)
    )


def find_unknown_ids(
    deliveries: Deliveries, contracts: Contracts, column: str, known_ids: DataFrame
) -> DataFrame:
    """Find values of ``column`` in accepted files that are missing from the single-column ``known_ids`` table."""
    files = get_accepted_files(deliveries.files, contracts).filter(
        F.array_contains("header", column)
    )
    with_positions = files.withColumn(
        "positions", find_positions(F.col("header"), F.lit([column]))
    )
    rows = read_rows_by_position(
        deliveries, with_positions, ["file_path", "contract_id", "landed_at"], longest=1
    )
    ids = rows.withColumn(column, F.col("values")[0]).dropna(subset=column)
    id_stats = ids.groupBy("contract_id", column).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_seen_at"),
    )
    # Both sides are pre-aggregated so that a frequent placeholder ID does not skew the join.
    return id_stats.join(known_ids.toDF(column).distinct(), column, "left_anti").select(
        id_stats.columns
    )
