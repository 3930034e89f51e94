"""Coarse features of string values, used by models to learn column profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.dates import DAYS_PER_YEAR

_PLAIN_NUMBER = r"^-?\d{1,30}(\.\d+)?\z"
_STARTS_WITH_DATE = r"^\d{4}-\d\d-\d\d( |\z)"


def value_pattern(text: Column) -> Column:
    """Replace each run of words with ``a`` and each run of digits with ``9``, so ``EN-1011`` becomes ``a-9``."""
    return F.regexp_replace(
        F.regexp_replace(text, r"\p{L}++(?: \p{L}++)*+", "a"), r"\d+", "9"
    )


def magnitude(text: Column) -> Column:
    """Convert a plain number to a signed log scale, or an ISO date to years since 1970. Otherwise return null."""
    return (
        F.when(F.ascii(text) > ord("9"), None)
        .when(text.rlike(_PLAIN_NUMBER), F.asinh(text.cast("double")))
        .when(
            text.rlike(_STARTS_WITH_DATE),
            F.unix_date(text.try_cast("date")) / DAYS_PER_YEAR,
        )
    )
