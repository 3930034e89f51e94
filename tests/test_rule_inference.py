"""Tests that rule inference results are independent of partitioning. All deliveries are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from feedgate.reports import contract_review
from feedgate.reports.contract_review import infer_rules
from tests.support import to_multiset, make_deliveries, collect_shuffle_metrics, table


def test_small_files_shuffle_whole_lines_into_partitions_sized_by_cell_count(
    spark, monkeypatch
):
    monkeypatch.setattr(contract_review, "CELLS_PER_TASK", 2000)
    files = {
        f"file {i}": ["a,b,c,d,e", *(",".join([str(n)] * 5) for n in range(100))]
        for i in range(40)
    }
    row_count, num_partitions = max(
        collect_shuffle_metrics(infer_rules(make_deliveries(spark, files)))
    )
    assert (row_count, num_partitions) == (40 * 100, 40 * 100 * 5 // 2000)


def test_large_file_is_not_shuffled_to_single_task(spark):
    files = {f"file {i}": ["a", *["x"] * 100] for i in range(40)} | {
        "hot": ["a", *["x"] * 1000]
    }
    shuffle_row_counts = sorted(
        row_count
        for row_count, _ in collect_shuffle_metrics(
            infer_rules(make_deliveries(spark, files))
        )
    )
    assert shuffle_row_counts[-2:] == [1000, 40 * 100]


@pytest.mark.parametrize(
    "other_rows", [0, 2000], ids=["large", "small beside another file"]
)
def test_edge_case_rows_are_counted_consistently_in_large_and_small_files(
    spark, no_broadcast, other_rows
):
    files = {
        "other": ["other", *["x"] * other_rows],
        "long": ["id,half,day", *(f"{n},{n % 10},2020-01-01" for n in range(20))],
        "short": ["day,half,id", "2020-01-01,0,0,surplus", " ", None, "never,1,1"],
        "ragged": ["a,b", "1", ",", "2,x"],
        "listed twice": ["k,v", "1,a", "2,b"],
        "lines twice": ["m,n", "1,a", "2,b"],
        "no rows": ["unused"],
        "unreadable": [None, *"123456"],
    }
    deliveries = make_deliveries(spark, files)
    orphan_lines_df = table(
        spark,
        "delivery_lines",
        [(path, None, "1") for path in (None, "unlisted") for _ in range(6)],
    )
    deliveries = replace(
        deliveries,
        files=deliveries.files.union(
            deliveries.files.filter("file_path = 'listed twice'")
        ),
        lines=deliveries.lines.union(
            deliveries.lines.filter("file_path = 'lines twice'")
        ).union(orphan_lines_df),
    )
    assert to_multiset(
        infer_rules(deliveries).filter("layout != 'other'")
    ) == to_multiset(
        [
            ("day,half,id", "id", 22, 0, True, True, None),
            ("day,half,id", "half", 22, 0, True, False, None),
            ("day,half,id", "day", 22, 0, True, False, "yyyy-MM-dd"),
            ("a,b", "a", 3, 1, False, False, None),
            ("a,b", "b", 3, 2, False, False, None),
            *(("k,v", name, 8, 0, True, False, None) for name in "kv"),
            *(("m,n", name, 4, 0, True, False, None) for name in "mn"),
        ]
    )


def test_infers_no_rules_from_empty_input(spark):
    assert infer_rules(make_deliveries(spark, {})).isEmpty()
