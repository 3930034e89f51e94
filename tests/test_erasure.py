"""Tests for the number of zone scans during erasure and the counts it reports. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.plans.erase import ErasableZone, erase_employees
from feedgate.sinks.parts import PART_COLUMN
from tests.support import to_multiset, table

SCHEMA = "file_path string, emp_id string"


def erase(zone: ErasableZone, *ids: str | None):
    folder = zone.root.parent
    ids_df = table(folder.spark, "id string", [(emp_id,) for emp_id in ids])
    return erase_employees(
        [zone], ids_df, folder / "audit", folder / "to-destroy"
    ).drop("zone", "searchable")


def test_reads_ids_at_most_once_each_for_hot_key_detection_search_and_rewrite(
    spark, folder, no_broadcast
):
    table(spark, SCHEMA, [("f", str(n)) for n in range(1, 101)]).write.parquet(
        (folder / "zone/run").path
    )
    read_count = spark.sparkContext.accumulator(0)

    def track_read(emp_id):
        read_count.add(1)
        return emp_id

    zone = ErasableZone(
        "zone", folder / "zone", F.udf(track_read).asNondeterministic()("emp_id")
    )
    assert to_multiset(erase(zone, "7")) == to_multiset([("f", 100, 1, 99, 1)])
    assert read_count.value <= 3 * 100


@pytest.mark.parametrize("partition_by", [(), ("day",)], ids=["runs", "partitions"])
@pytest.mark.parametrize(
    "spared", [[], [("c", "9")]], ids=["all parts change", "one part stays"]
)
def test_counts_employee_once_per_file_across_parts(
    spark, folder, partition_by, spared
):
    retained_rows = {
        "day=1": [("a", None), ("a", ""), ("a", "00")],
        "day=2": [("a", "9"), ("a", "9")],
        "day=3": spared,
    }
    erased_rows = {
        "day=1": [("a", "7"), ("a", "7"), ("b", "8")],
        "day=2": [("a", " 07"), ("a", "8")],
        "day=3": [],
    }
    for part in retained_rows:
        if rows := retained_rows[part] + erased_rows[part]:
            table(spark, SCHEMA, rows).write.parquet((folder / "zone" / part).path)

    zone = ErasableZone(
        "zone", folder / "zone", F.col("emp_id"), partition_by=partition_by
    )
    report = erase(zone, "7", "007", "8", "0", None)
    assert to_multiset(report) == to_multiset(
        [("a", 9, 4, 5, 2), ("b", 1, 1, 0, 1), *[("c", 1, 0, 1, 0)] * len(spared)]
    )
    stored_df = zone.parts().read().select(PART_COLUMN, "file_path", "emp_id")
    assert to_multiset(stored_df) == to_multiset(
        [(part, *row) for part, rows in retained_rows.items() for row in rows]
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", None), ("a", "7")]], ids=["no rows", "some rows"]
)
def test_empty_id_list_does_not_rewrite_files(spark, folder, tmp_path, rows):
    table(spark, SCHEMA, rows).write.parquet((folder / "zone").path)
    files_before = set((tmp_path / "zone").rglob("*.parquet"))
    report = erase(ErasableZone("zone", folder / "zone", F.col("emp_id")))
    assert to_multiset(report) == to_multiset([("a", 2, 0, 2, 0)] if rows else [])
    assert set((tmp_path / "zone").rglob("*.parquet")) == files_before
