"""Map row fields to column names using each file's own header.

Names are resolved to positions once per file, so each row only needs to select its fields by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import find_positions, with_pushdown_barrier
from feedgate.functions.csv import all_positions, values_at
from feedgate.functions.text import empty_as_null

LINEAGE_COLUMNS = ("file_path", "line_no")
LINEAGE_SCHEMA = "file_path string, line_no long"


class RowSource(Protocol):
    def fields(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``fields`` for every row of the files in a manifest."""


def read_columns(
    source: RowSource,
    files: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns followed by one string column per name in ``columns``.

    Names are matched case-insensitively. A column is null for files that do not have it.
    """
    header = F.transform("header", lambda name: F.lower(name))
    return _select_by_header(
        source, files, header, {name: name.lower() for name in columns}, keep
    )


def read_columns_case_sensitive(
    source: RowSource, files: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Like ``read_columns``, but match names case-sensitively."""
    return _select_by_header(
        source, files, F.col("header"), {name: name for name in columns}, keep
    )


def _select_by_header(
    source: RowSource,
    files: DataFrame,
    header: Column,
    column_mapping: dict[str, str],
    keep: Sequence[str],
) -> DataFrame:
    positions_df = files.withColumn(
        "positions",
        find_positions(
            header, F.lit(list(column_mapping.values())).cast("array<string>")
        ),
    )
    value_cols = [
        empty_as_null(F.get("fields", F.get("positions", i))).alias(name)
        for i, name in enumerate(column_mapping)
    ]
    return source.fields(positions_df, [*keep, "positions"]).select(*keep, *value_cols)


def read_rows_by_header(
    source: RowSource, files: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Read rows with one entry in ``values`` per column of their file's header, in header order."""
    return read_rows_by_position(
        source, files.withColumn("positions", all_positions(F.col("header"))), keep
    )


def read_rows_by_contract(
    source: RowSource, files: DataFrame, contracts: Contracts, keep: Sequence[str]
) -> DataFrame:
    """Read rows from routed files, with ``contract_id`` and ``values`` ordered by the contract's expected headers."""
    positions_df = files.withColumn(
        "positions", find_positions(F.col("header"), contracts.expected_headers())
    )
    return read_rows_by_position(
        source,
        positions_df,
        ["contract_id", *keep],
        contracts.longest(lambda c: c.expected_headers),
    )


def read_rows_by_position(
    source: RowSource, files: DataFrame, keep: Sequence[str], longest: int | None = None
) -> DataFrame:
    """Read rows with ``values`` holding the fields at their file's ``positions``."""
    rows_df = source.fields(files, [*keep, "positions"])
    return with_pushdown_barrier(
        rows_df, "values", values_at(F.col("fields"), F.col("positions"), longest)
    ).select(*keep, "values")
