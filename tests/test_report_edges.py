"""Boundary-condition tests for reports, using small synthetic datasets and hand-computed expected rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from feedgate.contracts import Contract, Contracts
from feedgate.queries import employees, vendors
from feedgate.reports import candidate_keys
from feedgate.reports.candidate_keys import KeySearch
from feedgate.reports.value_drift import compute_value_drift
from feedgate.sources.archive import SCHEMAS
from tests.support import to_multiset, make_deliveries, table

VALID_ROW = {"emp_name": "Ann", "dob": "1990-01-01"}
INVALID_ROW = {"emp_name": "Ann", "dob": "never"}


def may_timestamp(day: int, hour: int = 0, second: float = 0) -> datetime:
    return datetime(2025, 5, day, hour) + timedelta(seconds=second)


@pytest.fixture
def archive_of(spark, tmp_path):
    """Return a function that writes an archive from row dictionaries. Missing columns default to null."""

    def write_archive(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            columns = table(spark, name, []).columns
            numbered_rows = [
                {"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)
            ]
            values = [
                tuple(row.get(column) for column in columns) for row in numbered_rows
            ]
            table(spark, SCHEMAS[name], values).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_archive


def vendor_tables(files: list[tuple[str, datetime, int]]) -> dict[str, list[dict]]:
    """Build vendor tables from (path, landing time, row count) tuples, with one contract for the "pay" prefix."""
    return {
        "vendor_contracts": [
            {"contract_id": 1, "file_name_pattern": "pay", "expected_headers": ["k"]}
        ],
        "deliveries": [
            {"file_path": f, "landed_at": ts, "codec": "none", "header_line": "k"}
            for f, ts, _ in files
        ],
        "delivery_lines": [
            {"file_path": f, "line_text": "1"}
            for f, _, row_count in files
            for _ in range(row_count)
        ],
    }


def test_repairs_birth_dates(spark, archive_of):
    cases = [
        ("us", "04/13/1990", date(1990, 4, 13), "month_first"),
        ("us", "4-3-1990", date(1990, 4, 3), "month_first"),
        ("tie", "13-04-1990", date(1990, 4, 13), "day_first"),
        ("tie", "04-13-1990", date(1990, 4, 13), "month_first"),
        ("tie", "4/3/1990", date(1990, 3, 4), "day_first"),
        ("tie", " 1990-2-3 00:00:00 ", date(1990, 2, 3), "year_first"),
        ("tie", "19900203", date(1990, 2, 3), "year_first"),
        *(
            ("tie", dob, None, "none")
            for dob in ("1990-02-30", "4-3/1990", "4-3-90", "1990-02-03 01:00:00", " ")
        ),
    ]
    rows = [{"file_path": path, "dob": dob} for path, dob, *_ in cases]
    rows += [{"file_path": "us", "dob": dob} for dob in ("1990-02-03", "", None)]
    assert to_multiset(
        employees.repair_birth_dates(spark, archive_of(emp_rows=rows)).drop("line_no")
    ) == to_multiset(cases)


def test_run_ledger_reports_counts_and_outcomes(spark, archive_of):
    runs = [
        (1, "validate", may_timestamp(1), "FAILED", 0, 0, 0, "stopped"),
        (2, "validate", may_timestamp(2), "SUCCEEDED", 3, 3, 0, "processed"),
        (3, "curate", may_timestamp(2), "SUCCEEDED", 0, 0, 0, "idle"),
        (4, "validate", may_timestamp(3), "SUCCEEDED", 0, 0, 0, "idle"),
        (5, "curate", may_timestamp(4), "SUCCEEDED", 3, 2, 1, "processed"),
    ]
    landing_times = {
        "early": may_timestamp(1),
        "on the dot": may_timestamp(2),
        "no rows": may_timestamp(3),
        "too late": may_timestamp(3, second=1),
    }
    rows = [
        ("early", VALID_ROW),
        ("early", VALID_ROW),
        ("on the dot", INVALID_ROW),
        ("too late", VALID_ROW),
    ]
    archive = archive_of(
        job_runs=[
            dict(zip(("run_id", "job_name", "started_at", "run_state"), run))
            for run in runs
        ],
        emp_files=[
            {"file_path": path, "landed_at": ts} for path, ts in landing_times.items()
        ],
        emp_rows=[{"file_path": path, **values} for path, values in rows],
    )
    assert to_multiset(employees.feed_run_ledger(spark, archive)) == to_multiset(
        [(*run[:2], *run[4:]) for run in runs]
    )


def test_detects_late_files(spark, archive_of):
    files = [
        (
            "20250501/due",
            "north",
            may_timestamp(2, 23),
            may_timestamp(2, 23) - timedelta(hours=168),
        ),
        (
            "20250501/old",
            "north",
            may_timestamp(2),
            may_timestamp(2) - timedelta(hours=168, seconds=1),
        ),
        ("20250501/late", "north", may_timestamp(3), may_timestamp(3)),
        ("20250502/same time", "north", may_timestamp(3), may_timestamp(3)),
        ("20250501/overtaken", "north", may_timestamp(5), may_timestamp(5)),
        ("20250501/other site", "south", may_timestamp(5), may_timestamp(5)),
        ("20250231/no date", "south", may_timestamp(1), datetime(2020, 1, 1)),
    ]
    archive = archive_of(
        emp_files=[
            dict(zip(("file_path", "site", "landed_at", "modified_at"), file))
            for file in files
        ],
        emp_rows=[{"file_path": "20250501/late"}] * 2,
    )
    assert to_multiset(
        employees.late_feed_files(spark, archive).drop("site", "feed_date")
    ) == to_multiset(
        [
            ("20250501/old", 0, False, True, 0),
            ("20250501/late", 1, False, False, 2),
            ("20250501/overtaken", 3, True, False, 0),
            ("20250501/other site", 3, False, False, 0),
        ]
    )


def test_reports_recovery_of_rejected_employee_records(spark, archive_of):
    landing_times = {
        "first": may_timestamp(1),
        "second": may_timestamp(1, second=90.9),
        "third": may_timestamp(2),
    }
    rows = [
        ("first", "1", INVALID_ROW),
        ("first", "1", INVALID_ROW),
        ("first", "1", VALID_ROW),
        ("second", "1", VALID_ROW),
        ("third", "1", VALID_ROW),
    ]
    rows += [
        ("first", "2", VALID_ROW),
        ("second", "2", INVALID_ROW),
        ("third", " 2", INVALID_ROW),
        ("first", "", INVALID_ROW),
        ("first", None, INVALID_ROW),
    ]
    archive = archive_of(
        emp_files=[
            {"file_path": path, "landed_at": ts} for path, ts in landing_times.items()
        ],
        emp_rows=[
            {"file_path": path, "emp_id": emp_id, **values}
            for path, emp_id, values in rows
        ],
    )
    assert to_multiset(employees.reject_recovery(spark, archive)) == to_multiset(
        [
            ("1", 2, landing_times["first"], landing_times["second"], 90, True),
            ("2", 1, landing_times["second"], None, None, True),
            (" 2", 1, landing_times["third"], None, None, False),
        ]
    )


def test_links_identities_by_shared_email(spark, archive_of):
    id_email_pairs = [
        ("b", " X@y "),
        ("c", "x@y"),
        ("c", "z@y"),
        ("a", "z@y"),
        ("d", "É@y"),
        ("e", "é@y"),
        ("f", ""),
        ("g", ""),
    ]
    id_email_pairs += [(f"twenty {n:02}", "twenty@y") for n in range(20)] + [
        (f"many {n}", "many@y") for n in range(21)
    ]
    id_email_pairs += [("placeholder", f"{n}@y") for n in range(20)] + [
        ("placeholder", "x@y"),
        ("", "x@y"),
    ]
    archive = archive_of(
        emp_rows=[
            {"file_path": "f", "emp_id": emp_id, "email": email}
            for emp_id, email in id_email_pairs
        ]
    )
    unlinked_ids = [*"defg", "placeholder", *(f"many {n}" for n in range(21))]
    expected = [(emp_id, "a", 3) for emp_id in "abc"] + [
        (f"twenty {n:02}", "twenty 00", 20) for n in range(20)
    ]
    assert to_multiset(
        employees.link_employee_identities(spark, archive)
    ) == to_multiset(expected + [(emp_id, emp_id, 1) for emp_id in unlinked_ids])


def test_detects_missing_delivery_days(spark, archive_of):
    # From Thursday 1 to Friday 16 May, deliveries cover 2 of 3 Thursdays, 1 of 3 Fridays and 1 of 2 Mondays.
    files = [(f"pay {day}", may_timestamp(day), 0) for day in (2, 8, 12, 15)] + [
        ("other", may_timestamp(1), 0),
        ("others", may_timestamp(16), 0),
    ]
    assert to_multiset(
        vendors.missing_delivery_days(spark, archive_of(**vendor_tables(files)))
    ) == to_multiset(
        [
            (1, date(2025, 5, 1), None, date(2025, 5, 2)),
            (1, date(2025, 5, 5), date(2025, 5, 2), date(2025, 5, 8)),
        ]
    )


def test_detects_volume_anomalies(spark, archive_of):
    daily_volumes = [
        (1, 3, None, "unknown"),
        (2, 3, None, "unknown"),
        (3, 6, None, "unknown"),
        (4, 9, 3.0, "normal"),
        (5, 14, 4.5, "surge"),
        (6, 2, 6.0, "normal"),
        (17, 0, 7.5, "drop"),
        (20, 1, None, "unknown"),
    ]
    archive = archive_of(
        **vendor_tables(
            [
                (f"pay {day}", may_timestamp(day), row_count)
                for day, row_count, *_ in daily_volumes
            ]
        )
    )
    assert to_multiset(
        vendors.delivery_volume_anomalies(spark, archive)
    ) == to_multiset([(1, date(2025, 5, day), *rest) for day, *rest in daily_volumes])


def test_infers_rules_at_threshold_boundaries(spark, archive_of):
    def make_line(n: int) -> str:
        day = "13/01/2020" if n >= 10 else "x"
        year_month = "2020-01" if n >= 11 else "2020-13"
        return f"{max(n, 5)},{max(n, 6)},{'' if n < 2 else day},{'' if n < 3 else n},{year_month},"

    archive = archive_of(
        deliveries=[
            {
                "file_path": "f",
                "codec": "none",
                "header_line": "key,repeats,day,gaps,almost,Void",
            }
        ],
        delivery_lines=[
            {"file_path": "f", "line_text": make_line(n)} for n in range(100)
        ],
    )
    rules_df = vendors.infer_contract_rules(spark, archive)
    assert to_multiset(
        rules_df.select("layout", "row_count").distinct()
    ) == to_multiset([("Void,almost,day,gaps,key,repeats", 100)])
    assert to_multiset(rules_df.drop("layout", "row_count")) == to_multiset(
        [
            ("key", 0, True, True, None),
            ("repeats", 0, True, False, None),
            ("day", 2, True, False, "dd/MM/yyyy"),
            ("gaps", 3, False, False, None),
            ("almost", 0, True, False, None),
            ("Void", 100, False, False, None),
        ]
    )


def test_computes_numeric_and_categorical_drift(spark):
    baseline_lines = [
        f"{1 + n % 4},{'rare' if n == 0 else 'ab'[n % 2]}" for n in range(200)
    ]
    files = {
        "pay 1": ["x,label", *baseline_lines],
        "pay 2": ["label,x", "a,3", "a,4.0", "rare,-1", "new,9", ",n/a"],
    }
    deliveries = make_deliveries(
        spark, files, {"pay 1": may_timestamp(11, 23), "pay 2": may_timestamp(12)}
    )
    drift_df = compute_value_drift(
        deliveries, Contracts([Contract(1, "pay", ("x", "label"))])
    )
    assert to_multiset(
        drift_df.selectExpr(
            "column_name",
            "kind",
            "week_values",
            "baseline_values",
            "round(distance, 9)",
        )
    ) == to_multiset(
        [("x", "number", 4, 200, 0.25), ("label", "category", 4, 200, 0.5)]
    )


def run_key_search(width: int, keys: list[set[int]]) -> tuple[set[frozenset[int]], int]:
    search, num_passes = KeySearch(width), 0
    while column_sets := search.next_sets():
        num_passes += -(-len(column_sets) // candidate_keys.SETS_PER_PASS)
        for column_set in column_sets:
            search.record(column_set, any(key <= column_set for key in keys))
    return search.smallest_open, num_passes


@pytest.mark.parametrize(
    "keys",
    [[range(20)], [range(3, 17)], [range(12), range(1, 13)], [[19], range(15)], []],
)
def test_key_search_finds_wide_keys_in_few_passes(keys):
    found_keys, num_passes = run_key_search(20, list(map(set, keys)))
    assert found_keys == set(map(frozenset, keys)) and num_passes <= 6


def test_key_search_finds_all_minimal_keys():
    subsets = [
        set(columns)
        for size in (1, 2, 3, 5)
        for columns in combinations(range(6), size)
    ]
    for keys in combinations(subsets[::2], 3):
        assert run_key_search(6, keys)[0] == {
            frozenset(key) for key in keys if not any(other < key for other in keys)
        }


def test_reconciles_roster_against_records_as_of_landing_time(spark, archive_of):
    lines = [
        "1, ANN ,1990-01-01,150",
        "2,Bob,1980-1-1,1e2",
        "3,Cy,,",
        ",Ann,1990-01-01,",
    ]
    file_metadata = {"codec": "none", "header_line": "emp_id,emp_name,dob,salary"}
    archive = archive_of(
        emp_files=[
            {"file_path": "in time", "landed_at": may_timestamp(2)},
            {"file_path": "late", "landed_at": may_timestamp(2, 0, 1)},
        ],
        emp_rows=[
            {"file_path": "in time", "emp_id": "1", **VALID_ROW, "salary": "90"},
            {"file_path": "in time", "emp_id": "1", **VALID_ROW, "salary": "100"},
            {"file_path": "in time", "emp_id": "1", **INVALID_ROW, "salary": "110"},
            {"file_path": "in time", "emp_id": None, **VALID_ROW},
            *(
                {"file_path": "late", "emp_id": emp_id, **VALID_ROW, "salary": "120"}
                for emp_id in "123"
            ),
        ],
        employee_master=[
            {"employee_id": n, "employee_name": "Bo", "date_of_birth": date(1980, 1, 1)}
            for n in "12"
        ],
        deliveries=[
            {"file_path": "roster", "landed_at": may_timestamp(2), **file_metadata}
        ],
        delivery_lines=[{"file_path": "roster", "line_text": line} for line in lines],
    )
    assert to_multiset(
        vendors.reconcile_vendor_rosters(spark, archive).drop("file_path")
    ) == to_multiset(
        [
            (1, "1", "feed", "Ann", date(1990, 1, 1), True, True, 50.0),
            (2, "2", "master", "Bo", date(1980, 1, 1), False, False, None),
            (3, "3", "none", *[None] * 5),
            (4, None, "none", *[None] * 5),
        ]
    )
