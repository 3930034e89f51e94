"""Tests for jobs that rewrite or prune stored zones, including crash recovery. All personal data is synthetic."""

from __future__ import annotations

import itertools
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgate.feeds import BIRTH_DATE_ISO, EMPLOYEE_FEED
from feedgate.operators.flags import NotBlank
from feedgate.plans import typed_tables
from feedgate.plans.archiving import archive_deliveries, archive_feed
from feedgate.plans.backfill import get_valid_rows_in_date_range
from feedgate.plans.compact import compact_in_place, compact_zone
from feedgate.plans.curate import curate
from feedgate.plans.discovery import publish_processed
from feedgate.plans.erase import ErasableZone, erase_employees
from feedgate.plans.revalidate import read_curated, read_withdrawn, revalidate
from feedgate.plans.workflow import Zone, run_workflow
from feedgate.sinks.zones import append_by_day
from feedgate.sources import deliveries, manifest
from feedgate.sources.archive import Archive
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.sources.zones import scan_parquet_tree
from feedgate.storage import Folder
from feedgate.streaming.vendors import PickupMonitor
from feedgate.streaming.zones import start_validation
from tests.support import (
    CONTRACTS,
    NOON,
    to_multiset,
    make_deliveries,
    table,
    write_files,
)

DAY = date(2025, 5, 1)


def make_flagged_df(spark, employees: list[tuple[str | None, str]], path: str = "f"):
    rows = [
        (path, line_no, emp_id, name, "1990-01-01", None, None)
        for line_no, (emp_id, name) in enumerate(employees)
    ]
    return EMPLOYEE_FEED.flag(table(spark, "emp_rows", rows))


@contextmanager
def stopping_after(renames: int):
    """Simulate a crash by interrupting the enclosed job after `renames` renames. The interrupt is suppressed."""
    counter = itertools.count()
    original_rename = Folder.rename_to

    def rename_or_interrupt(src: Folder, dst: Folder) -> None:
        if next(counter) == renames:
            raise KeyboardInterrupt
        original_rename(src, dst)

    with pytest.MonkeyPatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(Folder, "rename_to", rename_or_interrupt)
        yield


def count_files_read(df) -> int:
    """Return the number of files read by the plan's largest scan after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return max(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if "line_no" in scan.toString()
    )


@pytest.mark.parametrize("renames", [0, 2, 3, 99])
def test_in_place_compaction_preserves_results(spark, folder, database, renames):
    zone = folder / "zone"
    table_name = f"{database}.processed"

    def write_validated_run(run_id: str) -> None:
        make_flagged_df(spark, [(run_id, "Ann"), (run_id, "Ann"), (run_id, "?")]).drop(
            "salary"
        ).write.parquet((zone / run_id).path)

    def publish_and_curate(day: int) -> None:
        publish_processed(spark, zone, table_name)
        curate(
            spark,
            table_name,
            folder / "curated",
            DAY.replace(day=day),
            folder / "progress",
        )

    write_validated_run("1")
    publish_and_curate(1)
    write_validated_run("2")
    with stopping_after(renames):
        compact_in_place(spark, zone)
    write_validated_run("3")
    publish_and_curate(2)
    compact_in_place(spark, zone)
    publish_and_curate(3)

    assert zone.subfolders() == []
    assert to_multiset(
        spark.table(table_name).select("run_folder", "emp_id")
    ) == to_multiset([(run_id, run_id) for run_id in "123"] * 3)
    curated_df = spark.read.parquet((folder / "curated").path).select(
        "employee_id", "day"
    )
    assert to_multiset(curated_df) == to_multiset([("1", 1), ("2", 2), ("3", 2)] * 2)


def test_publishes_and_curates_flat_zones_from_compaction_and_streaming(
    spark, folder, database
):
    make_flagged_df(spark, [("1", "Ann"), ("2", "?")]).write.parquet(
        (folder / "runs/1").path
    )
    compact_zone(spark, folder / "runs", folder / "compacted")
    make_flagged_df(spark, [("1", "Ann"), ("2", "?")]).write.parquet(
        (folder / "emp_rows.parquet").path
    )
    start_validation(
        Archive(spark, folder).stream("emp_rows"), folder / "streamed", folder / "state"
    ).awaitTermination()
    for zone in ("compacted", "streamed"):
        table_name, output = f"{database}.{zone}", folder / f"from-{zone}"
        publish_processed(spark, folder / zone, table_name)
        assert spark.table(table_name).count() == 2
        assert [
            curate(spark, table_name, output, DAY, output / "_progress")
            for _ in range(2)
        ] == [True, False]
        assert to_multiset(
            spark.read.parquet(output.path).select("employee_id")
        ) == to_multiset([("1",)])


@pytest.mark.parametrize("renames", [2, 6, 9, 99])
def test_revalidation_recovers_from_interruption_and_is_idempotent(
    spark, folder, tmp_path, renames
):
    processed, curated, withdrawn = (
        folder / name for name in ("processed", "curated", "withdrawn")
    )
    flagged_df = make_flagged_df(
        spark, [("1", "Ann"), ("2", "Zoë"), (None, "Bo"), (None, "?")]
    ).coalesce(1)
    flagged_df.write.parquet((processed / "1").path)
    append_by_day(EMPLOYEE_FEED.curate(flagged_df, DAY, keep=LINEAGE_COLUMNS), curated)
    feed = replace(EMPLOYEE_FEED, rules=(NotBlank("emp_id"), BIRTH_DATE_ISO))

    def run_revalidation() -> set:
        revalidate(processed, curated, withdrawn, feed, DAY.replace(day=9))
        return set(tmp_path.rglob("*.parquet"))

    with stopping_after(renames):
        run_revalidation()
    assert run_revalidation() == run_revalidation()
    assert to_multiset(
        read_curated(curated, feed).select("employee_name", "day")
    ) == to_multiset([("Ann", 1), ("Zoë", 9)])
    assert to_multiset(
        read_withdrawn(withdrawn, feed).select("employee_name", "processed_date")
    ) == to_multiset([("Bo", DAY)])
    assert to_multiset(scan_parquet_tree(processed).select(*feed.flags)) == to_multiset(
        [(1, 1), (1, 1), (0, 1), (0, 1)]
    )


@pytest.mark.parametrize("renames", [2, 99])
def test_erasure_removes_matching_rows_from_all_zone_files(
    spark, folder, tmp_path, renames
):
    for run_id, employees in enumerate(
        [
            [(" 007 ", "Gone"), ("70", "Stays")],
            [("7", "Gone"), ("0", "Stays"), (None, "Stays")],
        ]
    ):
        make_flagged_df(spark, employees, f"file {run_id}").write.parquet(
            (folder / f"zone/{run_id}").path
        )
    make_flagged_df(spark, [("7", "Gone")]).write.parquet(
        (folder / "zone/_replaced/earlier").path
    )

    def run():
        zones = [ErasableZone("processed", folder / "zone", F.col("emp_id"))]
        ids_df = table(spark, "id string", [("07",), ("7",), ("000",), (None,)])
        return erase_employees(zones, ids_df, folder / "audit", folder / "to-destroy")

    with stopping_after(renames):
        run()
    assert to_multiset(run().drop("zone")) == to_multiset(
        [("file 0", True, 2, 1, 1, 1), ("file 1", True, 3, 1, 2, 1)]
    )
    files = (tmp_path / "zone").rglob("*.parquet")
    remaining_rows = [
        (row["emp_id"], file.parent.name)
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert to_multiset(remaining_rows) == to_multiset(
        [("70", "0"), ("0", "1"), (None, "1")]
    )


def test_republishing_typed_tables_updates_schema_without_duplicating_rows(
    spark, folder, database
):
    def publish(ids: list[str]) -> dict:
        lines = [
            "id,name,joined",
            *(f"{record_id},Ann,2021-03-04" for record_id in ids),
            "1,Bo,2021-3-4",
        ]
        typed_tables.publish_vendor_tables(
            make_deliveries(spark, {"alpha_1.csv": lines}), CONTRACTS, folder, database
        )
        assert (
            spark.table(f"{database}.contract_1")
            .filter(F.col("landing_day") == NOON.date())
            .count()
            == len(ids) + 1
        )
        return dict(spark.table(f"{database}.contract_1").dtypes)

    assert publish(["2"] * 17 + ["1.5"] * 2)["id"] == "double"
    assert publish(["2"] * 18 + ["1.5"]) == {
        "id": "bigint",
        "name": "string",
        "joined": "date",
        "landing_day": "date",
    }
    lost_values_df = spark.read.parquet(
        (folder / "lost_values/contract_1").path
    ).select("line_no", "column_name", "value")
    assert to_multiset(lost_values_df) == to_multiset(
        [(20, "id", "1.5"), (21, "joined", "2021-3-4")]
    )


def test_workflow_probes_each_new_file_once(
    spark, folder, tmp_path, database, monkeypatch
):
    probed_files = []
    original_probe = manifest._probed
    monkeypatch.setattr(
        manifest,
        "_probed",
        lambda files, *args: (
            probed_files.extend(files.collect()),
            original_probe(files, *args),
        )[1],
    )
    raw = Zone(folder / "raw", f"{database}.raw")
    processed = Zone(folder / "processed", f"{database}.processed")
    for hour, name in enumerate(["1/a.csv", "2/b.csv"]):
        write_files(tmp_path / "raw", {name: "emp_id\n1\n"})
        run_workflow(
            spark, raw, processed, folder / "progress", NOON + timedelta(hours=hour)
        )
    assert [file.file_path for file in probed_files] == ["1/a.csv", "2/b.csv"]


def test_large_batch_and_backfill_prune_date_partitions(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_NAMED_FILES", 0)
    write_files(
        tmp_path, {"in/new": "k\n1\n", "raw/1/a/new": "emp_name,dob\nAnn,1990-01-01\n"}
    )
    archive_deliveries(spark, folder / "in", folder / "archive")
    archive_feed(spark, folder / "raw", folder / "archive")
    archive = Archive(spark, folder / "archive")
    for name in ("delivery_lines", "emp_rows"):
        old_partition_df = (
            archive.table(name).withColumn("file_path", F.lit("old")).coalesce(1)
        )
        old_partition_df.write.parquet(
            (archive.root / f"{name}.parquet/landed_on=2020-01-01").path
        )

    lines_df = archive.table("delivery_lines", complete=True)
    batch_df = (
        Deliveries(archive.manifest, lines_df).narrowed_to(archive.manifest).lines
    )
    today = archive.emp_files.first().landed_at.date()
    backfill_df = get_valid_rows_in_date_range(
        archive.table("emp_rows", complete=True),
        archive.emp_files,
        today,
        today,
        EMPLOYEE_FEED,
    )
    assert (
        count_files_read(lines_df),
        count_files_read(batch_df),
        count_files_read(backfill_df),
    ) == (2, 1, 1)
    assert batch_df.count() == backfill_df.count() == 1


def test_late_event_reads_only_surrounding_date_partitions(spark, folder, monkeypatch):
    monitor = PickupMonitor(folder)
    scanned_days = set()
    original_events_on = PickupMonitor.events_on
    landing_events = [
        (f"file {day}", datetime(2025, 5, day), None) for day in range(1, 21)
    ]
    monitor._update(table(spark, PickupMonitor.EVENTS, landing_events), 0)
    monkeypatch.setattr(
        PickupMonitor,
        "events_on",
        lambda self, days: (scanned_days.update(days), original_events_on(self, days))[
            1
        ],
    )
    request_events = [
        ("file 2", datetime(2025, 5, 3), 1),
        ("file 19", datetime(2025, 5, 19, 1), 2),
    ]
    monitor._update(table(spark, PickupMonitor.EVENTS, request_events), 1)
    assert sorted(day.day for day in scanned_days) == [2, 3, 4, 18, 19, 20]
    assert to_multiset(
        monitor.read().filter("NOT alert").select("wait_seconds")
    ) == to_multiset([(86_400,), (3600,)])
