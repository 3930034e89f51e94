"""Row-level contract validation for any number of files and contracts in a single pass.

Input rows have a ``contract_id`` and a ``values`` array ordered by that contract's expected
headers (see ``sources.deliveries.read_rows_by_contract``).
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contract, Contracts
from feedgate.functions.columns import has_column, map_elements, named
from feedgate.functions.dates import is_timestamp, parse_date
from feedgate.operators.duplicates import mark_duplicates, summarize_duplicates

# Error messages for the exception column. Every message, including the first, is prefixed with the separator.
SEPARATOR = "; "
DATE_COLUMN_ABSENT_TEXT = "{column}: Failed to parse date"
BAD_DATE_TEXT = "{column}: Invalid date format. Expected {format}"
DUPLICATE_ROW_TEXT = "Duplicate row detected"
DUPLICATE_KEY_TEXT = "Duplicate {key} detected"
NULL_MANDATORY_TEXT = "{column}: Mandatory field is null"


class RowChecks:
    """Column expressions for row validation. With ``enforce_format``, dates must match their declared format."""

    def __init__(self, contracts: Contracts, enforce_format: bool = False):
        self.contracts = contracts
        self.enforce_format = enforce_format

    def key_values(self) -> Column:
        return self._values_of(lambda contract: contract.primary_key)

    def has_null_key(self) -> Column:
        return self._any_null(lambda contract: contract.primary_key)

    def has_null_mandatory(self) -> Column:
        return self._any_null(lambda contract: contract.mandatory_fields)

    def null_mandatory_fields(self) -> Column:
        """Return the names of the mandatory fields that are null, in contract order."""
        names = self.contracts.term(
            lambda contract: contract.mandatory_fields, "array<string>"
        )
        values = self._values_of(lambda contract: contract.mandatory_fields)
        return F.array_compact(
            F.zip_with(names, values, lambda name, value: F.when(value.isNull(), name))
        )

    def has_bad_date(self) -> Column:
        """Return whether any date column present in the file contains an invalid date."""
        return reduce(
            operator.or_,
            (is_invalid for is_invalid, _ in self._date_faults()),
            F.lit(False),
        )

    def fits_format(self, value: Column, date_format: Column) -> Column:
        """Check ``value`` against a per-row date format, using one ``parse_date`` expression per distinct format."""
        formats = sorted(
            {
                date.date_format
                for contract in self.contracts
                for date in contract.date_columns
            }
        )
        matches = [
            F.when(date_format == fmt, parse_date(value, fmt).isNotNull())
            for fmt in formats
        ]
        return F.coalesce(*matches, F.lit(False))

    def date_messages(self) -> list[Column]:
        def get_missing_column_messages(contract: Contract) -> list[str | None]:
            return [
                (
                    None
                    if name in contract.expected_headers
                    else DATE_COLUMN_ABSENT_TEXT.format(column=name)
                )
                for name, _ in contract.date_columns
            ]

        missing_messages = self.contracts.term(
            get_missing_column_messages, "array<string>"
        )
        checks = self._date_faults()
        return [
            F.when(failed, msg).otherwise(F.get(missing_messages, i))
            for i, (failed, msg) in enumerate(checks)
        ]

    def duplicate_messages(
        self, duplicate_row: Column, duplicate_key: Column
    ) -> list[Column]:
        def format_key_message(contract: Contract) -> str:
            key_columns = contract.primary_key
            return DUPLICATE_KEY_TEXT.format(
                key=key_columns[0] if len(key_columns) == 1 else list(key_columns)
            )

        key_message = self.contracts.term(format_key_message, "string")
        return [
            F.when(duplicate_row, DUPLICATE_ROW_TEXT),
            F.when(duplicate_key, key_message),
        ]

    def mandatory_messages(self) -> list[Column]:
        messages = self.contracts.term(
            lambda contract: [
                NULL_MANDATORY_TEXT.format(column=name)
                for name in contract.mandatory_fields
            ],
            "array<string>",
        )
        null_checks = self._nulls(lambda contract: contract.mandatory_fields)
        return [
            F.when(is_null, F.get(messages, i)) for i, is_null in enumerate(null_checks)
        ]

    def exception(self, duplicate_row: Column, duplicate_key: Column) -> Column:
        """Concatenate a row's date, duplicate and mandatory-field errors, in that order. ``""`` for a valid row."""
        duplicate_errors = self.duplicate_messages(duplicate_row, duplicate_key)
        return exception_text(
            [*self.date_messages(), *duplicate_errors, *self.mandatory_messages()]
        )

    def summarize_files(self, df: DataFrame) -> DataFrame:
        """Compute ``row_count``, ``incomplete_rows``, ``duplicate_rows`` and ``duplicate_keys`` per file with rows."""
        group_columns = ["file_path", "contract_id"]
        return summarize_duplicates(
            df,
            group_columns,
            self.key_values(),
            incomplete_rows=self.has_null_mandatory(),
        )

    def mark_duplicates(self, df: DataFrame) -> DataFrame:
        """Add the ``duplicate_row`` and ``duplicate_key`` flags for duplicates within each file."""
        keyed_df = df.withColumn("_key", self.key_values())
        spread_by = F.col("line_no") if "line_no" in df.columns else None
        return mark_duplicates(
            keyed_df, ["file_path", "_key"], ["values"], spread_by
        ).drop("_key")

    def _positions(self, get_names: Callable[[Contract], Sequence[str]]) -> Column:
        return self.contracts.term(
            lambda contract: contract.positions(get_names(contract)), "array<int>"
        )

    def _values_of(self, get_names: Callable[[Contract], Sequence[str]]) -> Column:
        return map_elements(
            self._positions(get_names),
            lambda i: F.get("values", i),
            self.contracts.longest(get_names),
        )

    def _nulls(self, get_names: Callable[[Contract], Sequence[str]]) -> list[Column]:
        """Return one null check per index of the longest column list; false past the end of a shorter list."""
        positions = self._positions(get_names)
        padded_positions = (
            F.get(positions, i) for i in range(self.contracts.longest(get_names))
        )
        return [
            pos.isNotNull() & F.get("values", pos).isNull() for pos in padded_positions
        ]

    def _any_null(self, get_names: Callable[[Contract], Sequence[str]]) -> Column:
        return reduce(operator.or_, self._nulls(get_names), F.lit(False))

    def _date_faults(self) -> list[tuple[Column, Column]]:
        """Return an ``(is_invalid, message)`` pair for each index in the list of date columns."""
        positions = self._positions(
            lambda contract: [name for name, _ in contract.date_columns]
        )
        formats = self.contracts.date_formats()
        messages = self.contracts.term(
            lambda contract: [
                BAD_DATE_TEXT.format(column=name, format=fmt)
                for name, fmt in contract.date_columns
            ],
            "array<string>",
        )
        checks = []
        for i in range(self.contracts.longest(lambda contract: contract.date_columns)):
            value = F.get("values", F.get(positions, i))
            is_valid = (
                self.fits_format(value, F.get(formats, i))
                if self.enforce_format
                else is_timestamp(value)
            )
            checks.append((value.isNotNull() & ~is_valid, F.get(messages, i)))
        return checks


def exception_text(messages: Sequence[Column]) -> Column:
    return F.concat_ws(SEPARATOR, F.lit(""), *messages)


def check_table(
    df: DataFrame,
    primary_key: Sequence[str],
    mandatory_fields: Sequence[str],
    spread_by: Column | None = None,
) -> DataFrame:
    """Add ``duplicate_row``, ``duplicate_key`` and ``null_fields`` to a DataFrame with any column types.

    ``spread_by`` is any expression that distinguishes identical rows, as in ``mark_duplicates``.
    """
    flagged_df = mark_duplicates(
        df,
        primary_key,
        [name for name in df.columns if name not in primary_key],
        spread_by,
    )
    null_names = [F.when(named(name).isNull(), name) for name in mandatory_fields]
    return flagged_df.withColumn(
        "null_fields", F.array_compact(F.array(*null_names, F.lit(None).cast("string")))
    )


def annotate_table(
    df: DataFrame, contract: Contract, enforce_format: bool = False, scope: str = "file"
) -> DataFrame:
    """Add ``exception`` to a single delivery already loaded as a DataFrame with the contract's columns.

    With ``scope="file"``, any duplicate flags every row; with ``"row"``, only the duplicates are flagged.
    """
    if has_column(df, "exception"):
        raise ValueError("The table already has a column named exception")
    if scope not in ("file", "row"):
        raise ValueError(f"Unknown scope {scope!r}; use 'file' or 'row'")
    checks = RowChecks(Contracts([contract]), enforce_format)
    # Pack the input columns into a struct to avoid name collisions with the intermediate columns.
    rows_df = df.select(
        F.struct("*").alias("input"),
        F.lit("").alias("file_path"),
        F.lit(contract.contract_id).cast("bigint").alias("contract_id"),
        F.array(
            *(named(name).cast("string") for name in contract.expected_headers)
        ).alias("values"),
    )
    if scope == "row":
        rows_df = checks.mark_duplicates(rows_df)
        flags = (F.col("duplicate_row"), F.col("duplicate_key"))
    else:
        summary = checks.summarize_files(rows_df).first()
        flags = F.lit(bool(summary and summary.duplicate_rows)), F.lit(
            bool(summary and summary.duplicate_keys)
        )
    return rows_df.select("input.*", checks.exception(*flags).alias("exception"))
