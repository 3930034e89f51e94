"""Strict and lenient parsing of dates and timestamps."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
DAYS_PER_YEAR = 365.25

_NUMERIC_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")
_SEPARATOR = re.compile("[^A-SU-Za-z']*")
_LOOSE_TIMESTAMP = r"^ *\d{4,6}(-\d\d?(-\d\d?([ T]\d.*)?)?)? *\z"


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse ``text`` to a date, returning null unless it is valid and matches ``date_format`` exactly.

    Numeric formats are pre-validated with a regex. This rejects signed and overlong years, and
    filters out nearly all invalid values before they reach the parser, which throws for each one.
    """
    parts = _NUMERIC_FIELD.split(date_format)
    if not all(_SEPARATOR.fullmatch(separator) for separator in parts[::2]):
        return F.try_to_date(text, date_format)

    regex = "".join(
        rf"\d{{{len(part)}}}" if i % 2 else re.escape(part)
        for i, part in enumerate(parts)
    )
    if date_format == ISO_DATE:
        parsed = text.try_cast("date")
    else:
        pattern = "".join(
            part if i % 2 or not part else f"'{part}'" for i, part in enumerate(parts)
        )
        parsed = F.try_to_date(text, pattern)
    return F.when(
        (F.octet_length(text) == len(date_format.encode()))
        & text.rlike(rf"^{regex}\z"),
        parsed,
    )


def parse_timestamp(text: Column, date_format: str) -> Column:
    """Parse a timestamp, returning null unless it is valid and matches the numeric ``date_format`` exactly.

    Missing components default to those of 1970-01-01 00:00:00.
    """
    parts = _NUMERIC_FIELD.split(date_format)
    pattern = "".join(
        part if i % 2 or not part else f"'{part}'" for i, part in enumerate(parts)
    )
    return F.when(
        parse_date(text, date_format).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(pattern)),
    )


def is_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid ``yyyy[-M[-d[ time]]]``, ignoring surrounding spaces. False for null.

    The year may have four to six digits, within the supported timestamp range.
    """
    return text.rlike(_LOOSE_TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull()


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in 365.25-day years, truncated toward zero. This can differ from calendar age."""
    return (F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR).cast("int")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the Python process's time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)
