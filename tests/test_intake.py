"""Tests for configuration, file and row validation, and the intake job. Vendors and corrupt files are synthetic."""

from __future__ import annotations

import csv
import gzip
import itertools
import json

import pytest

from feedgate.contracts import Contract, Contracts, DateColumn
from feedgate.operators.gate import get_accepted_files, route_files
from feedgate.operators.row_checks import annotate_table
from feedgate.plans.quarantine import split_vendor_rows
from feedgate.reports.contract_review import parse_valid_drafts
from feedgate.sources.csv_files import CsvTree
from feedgate.sources.manifest import create_paths_df
from tests.support import (
    CONTRACTS,
    MEMBERS,
    to_multiset,
    make_deliveries,
    physical_plan,
    table,
)

HEADER = "id,name,joined\n"
ROW = "1,Ann,2021-03-04\n"
CONTRACT_ENTRY = {
    "file_name_pattern": r"alpha_\d+\.csv",
    "expected_headers": ["id", "name", "joined"],
    "primary_key": "id",
    "mandatory_fields": ["id", "name"],
    "date_columns": [{"column": "joined", "format": "yyyy-MM-dd"}],
}
BAD_DATE = "; joined: Invalid date format. Expected yyyy-MM-dd"
NULL_NAME = "; name: Mandatory field is null"
BOTH_DUPLICATES = "; Duplicate row detected; Duplicate id detected"


def test_patterns_are_anchored_at_start_of_basename(spark):
    patterns = ["x|y", r"(?P<the_day>\d)_(?P=the_day)\Z", r"a\.csv"]
    contracts = Contracts(
        Contract(contract_id, pattern, ("k",))
        for contract_id, pattern in enumerate(patterns)
    )
    expected = {
        "d/y1": 0,
        "zy": None,
        "x/z": None,
        "X": None,
        "3_3": 1,
        "3_4": None,
        "3_3.csv": None,
        "a.csv.bak": 2,
    }
    assert (
        dict(route_files(create_paths_df(spark, list(expected)), contracts).collect())
        == expected
    )
    assert {
        row.contract_id
        for row in route_files(create_paths_df(spark, ["x"]), Contracts([])).collect()
    } == {None}


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [BOTH_DUPLICATES] * 3 + [BOTH_DUPLICATES + NULL_NAME]),
        ({"scope": "row"}, [BOTH_DUPLICATES, BOTH_DUPLICATES, "", NULL_NAME]),
        (
            {"scope": "row", "enforce_format": True},
            [BOTH_DUPLICATES, BOTH_DUPLICATES, BAD_DATE, NULL_NAME],
        ),
    ],
)
def test_annotate_table_adds_validation_errors(spark, options, expected):
    rows = [
        (1, "A", None, 0),
        (1, "A", None, 1),
        (2, "B", "2021", 2),
        (3, None, "2021-03-04", 3),
    ]
    annotated_df = annotate_table(
        table(spark, "id int, name string, joined string, values int", rows),
        MEMBERS,
        **options,
    )
    assert to_multiset(annotated_df) == to_multiset(
        [(*row, message) for row, message in zip(rows, expected)]
    )


def test_composite_keys_and_missing_date_columns(spark):
    contract = Contract(
        1, "", ("a", "count"), ("count", "a"), (), (DateColumn("closed", "yyyy"),)
    )
    annotated_df = annotate_table(
        table(spark, "a string, count string", [(None, None)] * 2), contract
    )
    message = "; closed: Failed to parse date; Duplicate row detected; Duplicate ['count', 'a'] detected"
    assert to_multiset(annotated_df) == to_multiset([(None, None, message)] * 2)
    with pytest.raises(ValueError, match="exception"):
        annotate_table(annotated_df, contract)


def test_every_row_is_either_clean_or_quarantined(spark, folder):
    deliveries = make_deliveries(
        spark,
        {
            "alpha_1.csv": [
                "name,id,joined",
                "Ann,1,2021-03-04",
                "Bo,2,2021-3-4",
                "Cy,3,",
                "Di,3,",
                ",4,",
            ],
            "beta_1.csv.gz": ["id,name,joined", "1,Ann,"],
            "alpha_2.csv": ["wrong", "x"],
        },
    )
    split_vendor_rows(deliveries, CONTRACTS, folder / "out")
    clean_dfs = [
        spark.read.parquet(contract_dir.path)
        for contract_dir in (folder / "out/clean").subfolders()
    ]
    assert [df.columns for df in clean_dfs] == [["id", "name", "joined"]] * 2
    assert [to_multiset(df) for df in clean_dfs] == [
        to_multiset([("1", "Ann", "2021-03-04")]),
        to_multiset([("1", "Ann", None)]),
    ]
    assert to_multiset(
        spark.read.parquet((folder / "out/quarantine").path).select(
            "line_no", "line_text", "reasons"
        )
    ) == to_multiset(
        [
            (3, "Bo,2,2021-3-4", ["bad_date"]),
            (4, "Cy,3,", ["duplicate_key"]),
            (5, "Di,3,", ["duplicate_key"]),
            (6, ",4,", ["null_mandatory"]),
        ]
    )


def test_file_validation_uses_no_join_shuffle_or_python_udf(spark):
    plan = physical_plan(
        get_accepted_files(
            make_deliveries(spark, {"alpha_1.csv": [HEADER]}).files, CONTRACTS
        )
    )
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )
