"""Check sketches, sampling, searches and models against brute-force results. All rows built here are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from feedgate.contracts import Contract, Contracts
from feedgate.feeds import EMPLOYEE_FEED
from feedgate.queries import employees, load_equivalent_sql, vendors
from feedgate.reports import candidate_keys
from feedgate.reports.column_naming import predict_column_names
from feedgate.reports.feed_profile import find_frequent_values
from feedgate.reports.feed_quality import sample_rejected
from feedgate.reports.identities import find_near_duplicate_employees
from feedgate.reports.resends import find_similar_files
from feedgate.reports.unusual_rows import find_anomalous_rows
from feedgate.sources.archive import Archive
from tests.support import NOON, to_multiset, connect, make_deliveries, table

PAY_CONTRACTS = Contracts(
    [Contract(1, "pay", ("id", "start", "end", "gross", "net", "currency"), ("id",))]
)


@pytest.fixture(params=["sample_archive", "awkward"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def fetch(archive: str, feed_name: str, query: str) -> list[tuple]:
    """Run ``query`` with the feed's shared CTEs and return all rows."""
    shared_ctes = load_equivalent_sql(f"shared/{feed_name}")
    return connect(archive).sql(f"WITH {shared_ctes} {query}").fetchall()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_column_cardinality(spark, archive):
    cells = fetch(
        archive,
        "vendors",
        "SELECT (contract_id, unnest(header)), unnest(own_values) FROM vendor_rows WHERE accepted",
    )
    estimates = {
        row[:2]: row
        for row in vendors.approx_column_cardinality(spark, archive).collect()
    }
    assert estimates.keys() == group_by_key(cells).keys()
    for column, values in group_by_key(cells).items():
        non_null_values = [value for value in values if value is not None]
        assert estimates[column].filled_values == len(non_null_values)
        assert estimates[column].approx_distinct == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2
        )


def test_salary_quantiles(spark, archive):
    salaries_by_site = group_by_key(
        fetch(
            archive,
            "employees",
            "SELECT site, amount FROM landed WHERE is_valid AND isfinite(amount)",
        )
    )
    result = employees.approx_salary_quantiles(spark, archive).collect()
    assert sorted(row[:2] for row in result) == sorted(
        itertools.product(salaries_by_site, [1, 25, 50, 75, 99])
    )
    for site, percentile, count, salary in result:
        salaries = salaries_by_site[site]
        assert count == len(salaries) and salary in salaries
        assert (
            sum(value < salary for value in salaries) / count
            <= percentile / 100 + 0.005
        )
        assert (
            sum(value <= salary for value in salaries) / count
            >= percentile / 100 - 0.005
        )


def assert_frequent(result, values_by_column: dict[str, list]) -> None:
    rows_by_column = group_by_key((row.column_name, row) for row in result.collect())
    for column, values in values_by_column.items():
        counts = Counter(value for value in values if value)
        total = counts.total()
        assert {value for value, n in counts.items() if n > 0.002 * total} <= {
            row.frequent_value for row in rows_by_column[column]
        }
        for row in rows_by_column[column]:
            assert (
                row.filled_values == total
                and counts[row.frequent_value] >= 0.001 * total
            )
            assert row.approx_count == pytest.approx(
                counts[row.frequent_value], abs=0.001 * total
            )


def test_frequent_values(spark, archive):
    rows = fetch(
        archive, "employees", f"SELECT {', '.join(EMPLOYEE_FEED.columns)} FROM emp_rows"
    )
    assert_frequent(
        employees.frequent_feed_values(spark, archive),
        dict(zip(EMPLOYEE_FEED.columns, zip(*rows))),
    )


def test_frequent_values_when_sketch_overflows(spark):
    values = [f"rare {n}" for n in range(200_000)] + [
        f"common {n}" for n in range(60) for _ in range(150 + 10 * n)
    ]
    random.Random(1).shuffle(values)
    df = table(spark, "a string, b string", [(value, None) for value in values])
    assert_frequent(find_frequent_values(df, ["a", "b"]), {"a": values, "b": []})


def test_sample_has_up_to_twenty_source_rows_per_stratum(spark, archive):
    fault_expr = "CASE WHEN name_present AND name_letters THEN 'date' WHEN birth IS NULL THEN 'both' ELSE 'name' END"
    strata = group_by_key(
        fetch(
            archive,
            "employees",
            f"SELECT (site, {fault_expr}), (file_path, line_no, emp_name, dob) FROM landed WHERE NOT is_valid",
        )
    )
    samples = group_by_key(
        ((row.site, row.fault), row)
        for row in employees.sample_rejected_rows(spark, archive).collect()
    )
    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        distinct_rows = {
            (row.file_path, row.line_no, row.emp_name, row.dob) for row in rows
        }
        assert distinct_rows <= set(strata[stratum]) and len(distinct_rows) == len(
            rows
        ) == min(20, len(strata[stratum]))
        assert {row.stratum_rows for row in rows} == {len(strata[stratum])}


def test_sample_is_deterministic_and_uniform(spark, awkward):
    archive = Archive(spark, awkward)
    sample = to_multiset(sample_rejected(archive.emp_rows, archive.emp_files))
    assert (
        to_multiset(sample_rejected(archive.emp_rows.repartition(7), archive.emp_files))
        == sample
    )
    assert (
        to_multiset(sample_rejected(archive.emp_rows, archive.emp_files, seed=1))
        != sample
    )

    files_df = table(spark, "file_path string, site string", [("a", "s"), ("b", "s")])
    rows_df = table(
        spark,
        "emp_rows",
        [("a" if n < 1000 else "b", n, *[None] * 5) for n in range(4000)],
    )
    quartile_counts = Counter(
        row.line_no // 1000
        for row in sample_rejected(rows_df, files_df, size=1000).collect()
    )
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))


def assert_similar(result, lines_by_file: dict[str, list[str]]) -> None:
    sets = {path: set(lines) for path, lines in lines_by_file.items()}
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
    }
    rows = result.collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows)
    assert {
        pair for pair, value in exact_jaccard.items() if value >= 0.8
    } <= actual.keys()
    assert all(
        exact_jaccard[pair] >= 0.7 and value == pytest.approx(exact_jaccard[pair])
        for pair, value in actual.items()
    )


def test_similar_files(spark, archive):
    lines_by_file = group_by_key(
        fetch(archive, "vendors", "SELECT file_path, line_text FROM vendor_rows")
    )
    assert_similar(vendors.near_duplicate_deliveries(spark, archive), lines_by_file)


def test_similar_files_with_duplicate_files_repeated_lines_and_common_line(spark):
    files = {f"other {n}": [",,", f"own {n}"] for n in range(30)}
    for shift in (0, 1, 5, 10, 30):
        for copy in range(3):
            files[f"{copy} shifted {shift}"] = [",,"] * (1 + copy // 2) + [
                str(n) for n in range(shift, shift + 100)
            ]
    assert_similar(
        find_similar_files(
            make_deliveries(
                spark, {path: ["h", *lines, " "] for path, lines in files.items()}
            )
        ),
        files,
    )


def within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a == b[1:] or a[1:] == b


def test_near_duplicate_employees_with_shared_placeholder_dob(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(150)] + [
        "ab" * 900,
        "ab" * 450 + "b" + "ab" * 450,
    ]
    rows = [
        (
            "f",
            n,
            f"{n:03d}",
            name.upper() if n % 2 else f" {name}",
            "1900-01-01",
            None,
            None,
        )
        for n, name in enumerate(names)
    ]
    pairs = itertools.combinations(enumerate(names), 2)
    expected = [
        (f"{m:03d}", f"{n:03d}", int(a != b))
        for (m, a), (n, b) in pairs
        if within_one_edit(a, b)
    ]
    assert to_multiset(
        find_near_duplicate_employees(table(spark, "emp_rows", rows))
    ) == to_multiset(expected)


def test_candidate_key_can_span_all_columns(spark, monkeypatch):
    monkeypatch.setattr(candidate_keys, "SETS_PER_PASS", 2)
    contracts = Contracts([Contract(1, "f", ("a", "b", "c"), ("c", "a", "b"))])
    lines = [",".join(values) for values in itertools.product(["", "1"], repeat=3)]
    deliveries = make_deliveries(
        spark, {"f1": ["a,b,c", *lines, *lines], "f2": ["a,b,c", "1,1,1", "1,1,1"]}
    )
    assert to_multiset(
        candidate_keys.find_candidate_keys(deliveries, contracts)
    ) == to_multiset([(1, "a,b,c", 1, 1, True)])


def pay_rows(rng: random.Random, count: int) -> list[list[str]]:
    rows = []
    for key in rng.sample(range(10_000, 99_999), count):
        start = date(2024, 1, 1) + timedelta(rng.randrange(300))
        gross = rng.uniform(1000, 5000)
        end = start + timedelta(rng.randrange(1, 30))
        rows.append(
            [
                f"P{key}",
                str(start),
                str(end),
                f"{gross:.2f}",
                f"{gross * 0.7:.2f}",
                rng.choice(["EUR", "USD"]),
            ]
        )
    return rows


def test_predicts_column_names_from_values_only(spark):
    rng = random.Random(5)
    names = next(iter(PAY_CONTRACTS)).expected_headers
    files = {
        f"pay old {n}": [",".join(row) for row in [names, *pay_rows(rng, 30)]]
        for n in range(6)
    }
    column_orders = {f"pay new {n}": rng.sample(range(6), 6) for n in range(6)}
    for path, order in column_orders.items():
        files[path] = [
            ",".join(names),
            *(",".join(row[i] for i in order) for row in pay_rows(rng, 15)),
        ]
    files |= {"pay new odd": ["x,y", "?,"], "unknown new": ["x", "1"]}
    deliveries = make_deliveries(
        spark, files, {path: datetime(2025, 6, 1) for path in files if "new" in path}
    )

    predictions = {
        (row.file_path, row.column_no): row
        for row in predict_column_names(
            deliveries, PAY_CONTRACTS, date(2025, 6, 1)
        ).collect()
    }
    assert all(
        0 <= row.confidence <= 1 and row.predicted_name in names
        for row in predictions.values()
    )
    assert (
        predictions.pop(("pay new odd", 1)).confidence
        == predictions.pop(("pay new odd", 2)).confidence
        < 0.2
    )
    expected = {
        (path, position + 1): names[index]
        for path, order in column_orders.items()
        for position, index in enumerate(order)
    }
    assert {
        column: row.predicted_name for column, row in predictions.items()
    } == expected
    assert predict_column_names(deliveries, PAY_CONTRACTS, NOON.date()).isEmpty()


def test_column_name_accuracy_on_held_out_deliveries(spark, sample_archive):
    headers_by_contract = {
        contract.contract_id: contract.expected_headers
        for contract in Archive(spark, sample_archive).contracts
    }
    labeled_rows = [
        row
        for row in vendors.learn_column_names(spark, sample_archive).collect()
        if row.header_name in headers_by_contract[row.contract_id]
    ]
    assert len(labeled_rows) > 100
    assert (
        sum(row.predicted_name == row.header_name for row in labeled_rows)
        / len(labeled_rows)
        > 0.95
    )


def test_injected_anomalies_rank_first(spark):
    rows = pay_rows(random.Random(6), 800)
    anomalies = {
        10: (3, "9500000.00", "out_of_range"),
        20: (5, "EURO", "rare_pattern"),
        30: (1, "1900-01-01", "out_of_range"),
    }
    anomalies |= {40: (0, "P-1/x", "rare_pattern"), 50: (4, "", "rarely_null")}
    for index, (position, value, _) in anomalies.items():
        rows[index][position] = value
    names = next(iter(PAY_CONTRACTS)).expected_headers
    invalid_rows = [["P1", "x", "x", "x", "x", "x"]] * 2
    deliveries = make_deliveries(
        spark, {"pay": [",".join(row) for row in [names, *rows, *invalid_rows]]}
    )

    top_rows = find_anomalous_rows(
        deliveries, PAY_CONTRACTS, top=len(anomalies)
    ).collect()
    ranked_rows = sorted(
        find_anomalous_rows(deliveries, PAY_CONTRACTS).collect(),
        key=lambda row: row.rank,
    )
    assert [row.rank for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert ranked_rows[: len(top_rows)] == sorted(top_rows, key=lambda row: row.rank)
    assert sorted(ranked_rows, key=lambda row: -row.score) == ranked_rows
    assert sorted(row.rank for row in top_rows) == [1, 2, 3, 4, 5]
    assert {
        row.line_no
        - 2: (names.index(row.column_name), row.unusual_value or "", row.reason)
        for row in top_rows
    } == anomalies


@pytest.mark.parametrize(("max_codes", "is_code_list"), [(3, True), (2, False)])
def test_code_list_detection_uses_exact_distinct_count(spark, max_codes, is_code_list):
    rows = pay_rows(random.Random(6), 300)
    for index, row in enumerate(rows):
        row[5] = "CHF" if index == 7 else ("EUR", "USD")[index % 2]
    lines = [
        ",".join(row) for row in [next(iter(PAY_CONTRACTS)).expected_headers, *rows]
    ]
    anomalies_df = find_anomalous_rows(
        make_deliveries(spark, {"pay": lines}), PAY_CONTRACTS, max_codes=max_codes
    )
    assert anomalies_df.filter("unusual_value = 'CHF'").count() == is_code_list
