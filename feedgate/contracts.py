"""Vendor data contracts, which define the accepted files and their row validation rules."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedgate.storage import collect_at_most

MAX_CONTRACTS = 10_000

# Python regex syntax that must be translated for Java.
_PYTHON_ONLY_SYNTAX = re.compile(
    r"\\.|\(\?P<(?P<group>\w+)>|\(\?P=(?P<repeat>\w+)\)", re.DOTALL
)


class DateColumn(NamedTuple):
    column_name: str
    date_format: str


@dataclass(frozen=True)
class Contract:
    """Data contract for a vendor file. ``compression`` is ``gzip`` or ``none``; any other value allows both."""

    contract_id: int
    file_name_pattern: str
    expected_headers: tuple[str, ...]
    primary_key: tuple[str, ...] = ()
    mandatory_fields: tuple[str, ...] = ()
    date_columns: tuple[DateColumn, ...] = ()
    compression: str = "none"

    @classmethod
    def from_row(cls, row: Row) -> Contract:
        return cls(
            contract_id=row.contract_id,
            file_name_pattern=row.file_name_pattern,
            expected_headers=tuple(row.expected_headers),
            primary_key=tuple(row.primary_key or ()),
            mandatory_fields=tuple(row.mandatory_fields or ()),
            date_columns=tuple(DateColumn(*entry) for entry in row.date_columns or ()),
            compression="none" if row.compression is None else row.compression,
        )

    @property
    def start_pattern(self) -> str:
        """The file name pattern as a Java regex for Spark, anchored at the start only."""
        return f"^(?:{_to_java_regex(self.file_name_pattern)})"

    def positions(self, names: Iterable[str]) -> list[int]:
        """Return the zero-based index of each name in the expected headers, or -1 if it is missing."""
        return [
            self.expected_headers.index(name) if name in self.expected_headers else -1
            for name in names
        ]


class Contracts:
    """The configured contracts, in priority order.

    The list is small and bounded, so it is embedded in the query plan as literals. Routing a file or
    looking up a contract attribute is then a column expression that needs no join and compiles each
    pattern once.
    """

    def __init__(self, contracts: Iterable[Contract]):
        self._contracts = list(contracts)

    @classmethod
    def from_table(cls, contracts_df: DataFrame) -> Contracts:
        """Load contracts from a DataFrame. Rows are unordered, so the lowest id gets the highest priority."""
        rows = collect_at_most(contracts_df, MAX_CONTRACTS, "contracts")
        return cls(
            map(Contract.from_row, sorted(rows, key=lambda row: row.contract_id))
        )

    def __iter__(self) -> Iterator[Contract]:
        return iter(self._contracts)

    def __len__(self) -> int:
        return len(self._contracts)

    def longest(self, getter: Callable[[Contract], tuple]) -> int:
        """Return the maximum length of a tuple attribute, such as the primary key, across all contracts."""
        return max((len(getter(contract)) for contract in self), default=0)

    def constant(self, getter: Callable[[Contract], Any], data_type: str) -> Column:
        """Return an array of ``getter`` applied to each contract. Catalyst constant-folds it at planning time."""
        return F.from_json(
            F.lit(json.dumps([getter(contract) for contract in self])),
            f"array<{data_type}>",
        )

    def term(self, getter: Callable[[Contract], Any], data_type: str) -> Column:
        """Look up a contract attribute by the row's ``contract_id``, returning null for an unknown id."""
        return F.get(self.constant(getter, data_type), self._position)

    def id_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``contract_id`` row per contract, so reports can include unused contracts."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self._ids()).alias("contract_id")
        )

    def expected_headers(self) -> Column:
        return self.term(lambda contract: contract.expected_headers, "array<string>")

    def date_column_names(self) -> Column:
        return self.term(
            lambda contract: [column.column_name for column in contract.date_columns],
            "array<string>",
        )

    def date_formats(self) -> Column:
        return self.term(
            lambda contract: [column.date_format for column in contract.date_columns],
            "array<string>",
        )

    def first_match(self, file_name: Column) -> Column:
        """Return the id of the first contract whose pattern matches ``file_name``, or null if none does."""
        return F.coalesce(*self._ids_if_matching(file_name), F.lit(None).cast("bigint"))

    def all_matches(self, file_name: Column) -> Column:
        """Return the ids of all contracts whose pattern matches ``file_name``, in priority order."""
        return F.array_compact(
            F.array(*self._ids_if_matching(file_name), F.lit(None).cast("bigint"))
        )

    @cached_property
    def _position(self) -> Column:
        """The index of the row's contract. Consecutive ids, the common case, use an offset instead of a search."""
        ids = [contract.contract_id for contract in self]
        contract_id = F.col("contract_id")
        if ids and ids == list(range(ids[0], ids[0] + len(ids))):
            return F.when(
                contract_id.between(ids[0], ids[-1]), contract_id - ids[0]
            ).cast("int")
        return (F.array_position(self._ids(), contract_id) - 1).cast("int")

    def _ids(self) -> Column:
        return self.constant(lambda contract: contract.contract_id, "bigint")

    def _ids_if_matching(self, file_name: Column) -> list[Column]:
        return [
            F.when(file_name.rlike(contract.start_pattern), contract.contract_id)
            for contract in self
        ]


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check whether the file name pattern compiles on the JVM, where it will be evaluated."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(_to_java_regex(pattern))
    except (IllegalArgumentException, Py4JJavaError):
        return False
    return True


def _to_java_regex(pattern: str) -> str:
    """Translate Python's named groups, named backreferences and ``\\Z`` to Java regex syntax."""

    def translate(match: re.Match) -> str:
        if match["group"]:
            return f"(?<g{match['group'].replace('_', '0')}>"
        if match["repeat"]:
            return rf"\k<g{match['repeat'].replace('_', '0')}>"
        return r"\z" if match[0] == r"\Z" else match[0]

    return _PYTHON_ONLY_SYNTAX.sub(translate, pattern)
