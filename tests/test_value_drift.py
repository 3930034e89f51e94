"""Value drift tests against reference calculations, for long histories and edge cases. All deliveries are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from feedgate.contracts import Contract, Contracts
from feedgate.reports import value_drift
from tests.support import to_multiset, make_deliveries, collect_shuffle_metrics

MONDAY = datetime(2024, 1, 1)


def compute_drift(
    spark,
    lines_by_week: dict[int | None, list[str]],
    headers: tuple[str, ...] = ("x", "label"),
):
    """Compute drift over one file per week offset. A None key creates a file with a null landing time."""
    files = {
        f"pay {week}": ["x,label", *lines] for week, lines in lines_by_week.items()
    }
    landing_times = {
        f"pay {week}": None if week is None else MONDAY + timedelta(weeks=week)
        for week in lines_by_week
    }
    return value_drift.compute_value_drift(
        make_deliveries(spark, files, landing_times),
        Contracts([Contract(1, "pay", headers)]),
    )


def ks_statistic(current: list[float], baseline: list[float]) -> float:
    def ecdf(values: list[float], x: float) -> float:
        return sum(value <= x for value in values) / len(values)

    return max(abs(ecdf(current, x) - ecdf(baseline, x)) for x in {*current, *baseline})


def total_variation(current: list[str], baseline: list[str]) -> float:
    frequent_values = {
        value
        for value, count in Counter(baseline).items()
        if 100 * count >= len(baseline)
    }
    current_counts, baseline_counts = (
        Counter(value if value in frequent_values else None for value in values)
        for values in (current, baseline)
    )
    return (
        sum(
            abs(
                current_counts[value] / len(current)
                - baseline_counts[value] / len(baseline)
            )
            for value in {*frequent_values, None}
        )
        / 2
    )


@pytest.mark.parametrize("ranges", [3, value_drift.RANGES_PER_COLUMN])
def test_long_history_with_ties_and_gaps_matches_reference(spark, monkeypatch, ranges):
    monkeypatch.setattr(value_drift, "RANGES_PER_COLUMN", ranges)
    rng = random.Random(0)
    lines_by_week = {}
    expected = {}
    baseline_numbers = []
    baseline_labels = []
    for week in sorted(rng.sample(range(40), 30)):
        x_values = [
            rng.choice(["{}", "{}.0", "-{}"]).format(rng.randint(0, 5 + week))
            for _ in range(rng.randint(1, 60))
        ]
        labels = [f"name {int(rng.expovariate(0.05))}" for _ in x_values]
        lines_by_week[week] = [
            *map(",".join, zip(x_values, labels, strict=True)),
            "n/a,",
            ",",
            " ",
        ]
        if baseline_numbers:
            week_start = (MONDAY + timedelta(weeks=week)).date()
            expected["x", week_start] = ks_statistic(
                [*map(float, x_values)], baseline_numbers
            )
            expected["label", week_start] = total_variation(labels, baseline_labels)
        baseline_numbers += map(float, x_values)
        baseline_labels += labels
    actual = {
        (row.column_name, row.week_start): row.distance
        for row in compute_drift(spark, lines_by_week).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_does_not_reshuffle_numbers_per_week_or_shuffle_rare_categories(spark):
    lines_by_week = {
        week: [f"{n * 8 + week},name {week} {n}" for n in range(2000)]
        for week in range(8)
    }
    assert (
        sum(
            row_count
            for row_count, _ in collect_shuffle_metrics(
                compute_drift(spark, lines_by_week)
            )
        )
        < 1.5 * 8 * 2000
    )


def test_values_with_null_landing_time_only_increase_baseline_count(spark):
    drift_df = compute_drift(
        spark, {None: ["1,a", "1,a"], 0: ["1,a", "2,b", None], 1: ["2,b", "2,b"]}
    )
    assert to_multiset(
        drift_df.select("column_name", "week_values", "baseline_values", "distance")
    ) == to_multiset(
        [
            ("x", 2, 2, 1.0),
            ("x", 2, 4, 0.5),
            ("label", 2, 2, 0.0),
            ("label", 2, 4, 0.75),
        ]
    )


def test_duplicate_contract_headers_are_treated_as_one_column(spark):
    drift_df = compute_drift(spark, {0: ["1,a"], 1: ["2,a"]}, ("x", "label", "x"))
    assert to_multiset(drift_df.select("column_name", "distance")) == to_multiset(
        [("x", 1.0), ("label", 0.0)]
    )


def test_files_without_rows_have_no_drift(spark):
    assert compute_drift(spark, {0: [], 1: []}).isEmpty()
