"""Column expressions for strings and file paths."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse a decimal string to a double, or null if invalid. A plain cast would also accept ``NaN`` and ``12f``."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(name, " {2,}", " ")))


def ascii_folded(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters only."""
    trimmed = F.trim(text)
    return F.when(
        F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def comparable_address(email: Column) -> Column:
    """Normalize an email address with ``ascii_folded``, returning null if it is blank."""
    return F.when(F.trim(email) != "", ascii_folded(email))


def value_shape(text: Column) -> Column:
    """Replace each run of ASCII letters with ``a`` and each digit with ``9``, so ``Ab O'c 12`` becomes ``a a'a 99``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-8]", "9")


def format_name_list(names: Column) -> Column:
    """Format a non-empty array of names as ``['a', 'b']``."""
    return F.concat(F.lit("['"), F.array_join(names, "', '"), F.lit("']"))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def first_folder(path: Column) -> Column:
    """Return the top-level folder of a relative path, or null for a bare file name."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))
