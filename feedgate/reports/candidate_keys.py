"""Discover candidate keys: minimal column sets that could serve as each contract's primary key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import map_elements
from feedgate.operators.gate import get_accepted_files
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import read_rows_by_contract
from feedgate.storage import materialize

SETS_PER_PASS = 256

ColumnSet = frozenset[int]

_RESULT_SCHEMA = pa.schema(
    [
        ("contract_id", pa.int64()),
        ("key_columns", pa.string()),
        ("files", pa.int64()),
        ("unique_files", pa.int64()),
        ("is_declared", pa.bool_()),
    ]
)


def find_candidate_keys(
    deliveries: Deliveries, contracts: Contracts, min_unique_ratio: float = 0.75
) -> DataFrame:
    """Find minimal column sets that are unique in at least ``min_unique_ratio`` of a contract's accepted files.

    Rows are deduplicated within each file. Files with a single distinct row are excluded because any
    column set is trivially unique in them. Each pass evaluates the candidates from ``KeySearch`` for
    all contracts at once and collects only one count per candidate to the driver.
    """
    rows = read_rows_by_contract(
        deliveries,
        get_accepted_files(deliveries.files, contracts),
        contracts,
        ["file_path"],
    )
    rows = materialize(rows.distinct(), "distinct-rows")
    row_counts = (
        rows.groupBy("contract_id", "file_path").count().filter(F.col("count") > 1)
    )
    file_counts = dict(row_counts.groupBy("contract_id").count().collect())

    contracts_by_id = {contract.contract_id: contract for contract in contracts}
    searches = {
        id_: KeySearch(len(contracts_by_id[id_].expected_headers))
        for id_ in file_counts
    }
    unique_file_counts = {}
    while any(
        (
            candidates := {id_: search.next_sets() for id_, search in searches.items()}
        ).values()
    ):
        violation_counts = _count_files_with_duplicate_keys(rows, contracts, candidates)
        for id_, column_sets in candidates.items():
            for column_set in column_sets:
                unique_file_counts[id_, column_set] = (
                    file_counts[id_] - violation_counts[id_, column_set]
                )
                searches[id_].record(
                    column_set,
                    unique_file_counts[id_, column_set]
                    >= min_unique_ratio * file_counts[id_],
                )

    results = []
    for id_, search in searches.items():
        for key in search.smallest_open:
            key_columns = [
                contracts_by_id[id_].expected_headers[position]
                for position in sorted(key)
            ]
            is_declared = set(key_columns) == set(contracts_by_id[id_].primary_key)
            results.append(
                (
                    id_,
                    ",".join(key_columns),
                    file_counts[id_],
                    unique_file_counts[id_, key],
                    is_declared,
                )
            )
    return rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_RESULT_SCHEMA.names, result)) for result in results],
            _RESULT_SCHEMA,
        )
    )


class KeySearch:
    """Search for minimal keys among ``width`` columns without enumerating every combination.

    A non-unique column set prunes all of its subsets. ``smallest_open`` holds the minimal unpruned
    candidates; once all are confirmed unique, they are the minimal keys. When there are many candidates,
    the search also runs top-down: it tests the maximal sets that contain no known key, dropping one
    column at a time. This identifies the columns that every remaining key must include.
    """

    def __init__(self, width: int):
        self.columns = frozenset(range(width))
        self.smallest_open = {frozenset([column]) for column in self.columns}
        self.is_key: dict[ColumnSet, bool] = {}

    def next_sets(self) -> list[ColumnSet]:
        untested = [
            column_set
            for column_set in self.smallest_open
            if column_set not in self.is_key
        ]
        if len(untested) <= len(self.columns):
            return untested
        top_down_candidates = [
            column_set
            for column_set in dict.fromkeys(self._from_above())
            if column_set and column_set not in self.is_key
        ]
        return top_down_candidates[:SETS_PER_PASS] or untested

    def record(self, column_set: ColumnSet, is_key: bool) -> None:
        self.is_key[column_set] = is_key
        if not is_key:
            self.smallest_open = _extend_hitting_sets(
                self.smallest_open, self.columns - column_set
            )

    def _from_above(self) -> Iterator[ColumnSet]:
        exclusion_sets = {frozenset()}
        for key in filter(self.is_key.get, self.smallest_open):
            exclusion_sets = _extend_hitting_sets(exclusion_sets, key)
            if len(exclusion_sets) > SETS_PER_PASS:
                return
        for maximal_set in (self.columns - columns for columns in exclusion_sets):
            if any(column_set <= maximal_set for column_set in self.smallest_open):
                yield from (
                    maximal_set,
                    *(maximal_set - {column} for column in maximal_set),
                )


def _extend_hitting_sets(
    hitting_sets: set[ColumnSet], columns: ColumnSet
) -> set[ColumnSet]:
    """Return the minimal sets that are supersets of a member of ``hitting_sets`` and intersect ``columns``."""
    intersecting = {column_set for column_set in hitting_sets if column_set & columns}
    extended = {
        column_set | {column}
        for column_set in hitting_sets - intersecting
        for column in columns
    }
    return intersecting | {
        column_set
        for column_set in extended
        if not any(map(column_set.issuperset, intersecting))
    }


def _count_files_with_duplicate_keys(
    rows: DataFrame, contracts: Contracts, candidates: dict[int, list[ColumnSet]]
) -> dict:
    """Count the files that contain duplicate key values, per contract ID and candidate column set."""
    violation_counts = defaultdict(int)
    max_key_size = max(
        len(column_set)
        for column_sets in candidates.values()
        for column_set in column_sets
    )
    for start in range(0, max(map(len, candidates.values())), SETS_PER_PASS):
        batch = {
            id_: column_sets[start : start + SETS_PER_PASS]
            for id_, column_sets in candidates.items()
        }
        contract_candidates = contracts.term(
            lambda contract: list(map(sorted, batch.get(contract.contract_id, []))),
            "array<array<int>>",
        )
        batch_rows = rows.filter(
            F.col("contract_id").isin(
                [id_ for id_, column_sets in batch.items() if column_sets]
            )
        )
        exploded = batch_rows.select(
            "*", F.posexplode(contract_candidates).alias("set_no", "positions")
        )
        key_values = map_elements(
            F.col("positions"), lambda position: F.get("values", position), max_key_size
        )
        duplicates = (
            exploded.groupBy("contract_id", "set_no", "file_path", key_values)
            .count()
            .filter(F.col("count") > 1)
        )
        for id_, set_no, count in (
            duplicates.groupBy("contract_id", "set_no")
            .agg(F.count_distinct("file_path"))
            .collect()
        ):
            violation_counts[id_, batch[id_][set_no]] = count
    return violation_counts
