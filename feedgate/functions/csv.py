"""Parse and format CSV lines whose schema varies by row.

``from_csv`` requires one schema for all rows and cannot count fields, so lines from multiple files
are split into arrays instead. Parsing follows Spark's CSV source: fields are comma-delimited and
optionally double-quoted, whitespace is not trimmed, and an empty field is null.
"""

from __future__ import annotations

import re
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.columns import map_elements
from feedgate.functions.text import empty_as_null


class Quoting(Enum):
    """Escape style for double quotes inside a quoted field. The value is the escape character."""

    BACKSLASH = "\\"
    DOUBLED = '"'


_ESCAPE = {Quoting.BACKSLASH: r'\\(["\\])', Quoting.DOUBLED: '"(")'}
_QUOTED_FIELD = {
    Quoting.BACKSLASH: r'"(?:[^"\\]++|\\.)*+"',
    Quoting.DOUBLED: r'"(?:[^"]++|"")*+"',
}


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def split_fields(
    line: Column, quoting: Quoting = Quoting.BACKSLASH, separator: str = ","
) -> Column:
    """Split a line into an array of unquoted fields. Empty fields are returned as ``""``, not null."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(
            is_quoted, F.regexp_replace(inner, _ESCAPE[quoting], "$1")
        ).otherwise(field)

    escaped_separator = re.escape(separator)
    pattern = (
        rf"(?s)\G({_QUOTED_FIELD[quoting]}|[^{escaped_separator}]*+){escaped_separator}"
    )
    fields = F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(pattern))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, escaped_separator)
    )


def values_at(
    fields: Column, positions: Column, max_length: int | None = None
) -> Column:
    """Return the fields at ``positions``, with null for empty or missing fields."""
    return map_elements(
        positions, lambda position: empty_as_null(F.get(fields, position)), max_length
    )


def all_positions(header: Column) -> Column:
    """Return the zero-based index of every header column, in file order."""
    return F.transform(header, lambda _, position: position)


def header_names(header_line: Column, quoting: Quoting = Quoting.BACKSLASH) -> Column:
    """Parse column names as Spark's CSV source does. Return an empty array if there is no header.

    An empty name becomes ``_c<position>``, and duplicate names (case-insensitive) are suffixed
    with their position.
    """

    def make_unique(names: Column) -> Column:
        wrapped = F.transform(
            F.array(F.sort_array(F.transform(names, lambda name: F.lower(name)))),
            _find_duplicates,
        )

        def rename_all(duplicates: Column) -> Column:
            def rename(name: Column, position: Column) -> Column:
                prefix = F.when(name == "", "_c").when(
                    F.array_contains(duplicates, F.lower(name)), name
                )
                return F.coalesce(F.concat(prefix, position.cast("string")), name)

            return F.transform(names, rename)

        return F.transform(wrapped, rename_all)[0]

    # Wrap the fields in a single-element array so the line is split once, not once per name.
    names = F.transform(F.array(split_fields(header_line, quoting)), make_unique)[0]
    return F.when(header_line != "", names).otherwise(F.array().cast("array<string>"))


def _find_duplicates(ordered: Column) -> Column:
    return F.array_distinct(
        F.filter(ordered, lambda name, index: name == F.get(ordered, index - 1))
    )


def format_field(value: Column) -> Column:
    """Format a value as an RFC 4180 field, quoting it if needed. Null becomes an empty field."""
    quoted_value = F.concat(
        F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
    needs_quotes = (
        value.contains(",") | value.contains('"') | (F.ascii(value) <= ord(" "))
    )
    return F.when(needs_quotes, quoted_value).otherwise(F.coalesce(value, F.lit("")))


def join_fields(fields: Column) -> Column:
    """Join formatted fields into a CSV line. A single empty field is quoted because readers skip blank lines."""
    return F.when(fields == F.array(F.lit("")), '""').otherwise(
        F.array_join(fields, ",", "")
    )
