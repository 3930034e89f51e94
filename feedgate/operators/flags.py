"""Reusable data quality checks that add a flag column: 1 for pass, 0 for fail, never null."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import named
from feedgate.functions.dates import parse_date


@dataclass(frozen=True)
class Rule(ABC):
    """A validation rule for one column. Its flag is named ``<column>_<check>_check_flag``."""

    column: str
    check: ClassVar[str]

    @property
    def flag(self) -> str:
        return f"{self.column}_{self.check}_check_flag"

    @property
    def text(self) -> Column:
        return named(self.column).cast("string")

    @abstractmethod
    def passes(self) -> Column:
        """Return a non-null boolean column that is true for rows that pass."""


@dataclass(frozen=True)
class NotBlank(Rule):
    """Rejects nulls and empty strings. Whitespace-only values pass."""

    check: ClassVar[str] = "null"

    def passes(self) -> Column:
        return self.text.isNotNull() & (self.text != "")


@dataclass(frozen=True)
class MatchesPattern(Rule):
    """Requires a regular expression match anywhere in the value. Nulls pass."""

    pattern: str
    check: ClassVar[str] = "char"

    def passes(self) -> Column:
        return self.text.isNull() | self.text.rlike(self.pattern)


@dataclass(frozen=True)
class HasDateFormat(Rule):
    """Requires a valid date in exactly the given format. Nulls fail."""

    date_format: str
    check: ClassVar[str] = "date"

    def passes(self) -> Column:
        return parse_date(self.text, self.date_format).isNotNull()


_RULE_TYPES = {
    rule_type.check: rule_type
    for rule_type in (NotBlank, MatchesPattern, HasDateFormat)
}


def make_rule(column: str, check: str, argument: str | None = None) -> Rule:
    """Build a rule, where ``check`` is ``null``, ``char`` (takes a pattern) or ``date`` (takes a format)."""
    if check not in _RULE_TYPES:
        raise ValueError(f"Unknown check {check!r}; use one of {sorted(_RULE_TYPES)}")
    if (argument is None) != (check == NotBlank.check):
        raise ValueError(
            f"The {check} check on {column} {'needs an' if argument is None else 'takes no'} argument"
        )
    return (
        NotBlank(column) if argument is None else _RULE_TYPES[check](column, argument)
    )


def flag_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add one flag per rule, in a single projection. No rows are dropped."""
    return df.withColumns({rule.flag: rule.passes().cast("int") for rule in rules})


def flag_not_blank(df: DataFrame, column: str) -> DataFrame:
    return flag_rows(df, [NotBlank(column)])


def flag_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    return flag_rows(df, [MatchesPattern(column, pattern)])


def flag_date_format(df: DataFrame, column: str, date_format: str) -> DataFrame:
    return flag_rows(df, [HasDateFormat(column, date_format)])


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return whether a row passes every rule, without requiring flag columns."""
    return reduce(operator.and_, (rule.passes() for rule in rules), F.lit(True))


def filter_valid(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep the rows whose stored flags are all 1. The predicate is pushed down to the Parquet scan."""
    return df.filter(
        reduce(operator.and_, (named(rule.flag) == 1 for rule in rules), F.lit(True))
    )
