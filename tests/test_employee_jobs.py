"""Tests for the validate and curate jobs and the workflow, from raw files to catalog tables. All data is synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.plans import workflow
from feedgate.plans.compact import compact_zone
from feedgate.plans.curate import curate, stage_curation
from feedgate.plans.discovery import (
    describe_columns,
    describe_partitions,
    discover_raw,
    publish_processed,
    register_raw,
)
from feedgate.plans.validate import stage_validation, validate
from feedgate.plans.workflow import StageFailed, Zone, run_workflow
from feedgate.sinks import bookmark
from feedgate.sources import csv_files
from feedgate.sources.catalog import CatalogTable, UnknownTableError
from feedgate.sources.csv_files import raw_zone_tree
from feedgate.sources.file_tasks import FileAccess
from feedgate.sources.manifest import create_paths_df
from feedgate.sources.zones import scan_parquet_tree
from tests.support import to_multiset, executed_plans, stopping_at, write_files

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 5, day, 6) for day in (26, 27, 28))
FOUR = "emp_id,emp_name,dob,email\r\n"
FIVE = "emp_id,emp_name,dob,email,salary\r\n"
THREE_DAYS = {
    "20250524/staff.csv": FOUR
    + "1,Ida Moss,12-05-1990,a@x.test\r\n2,,10-09-1985,b@x.test\r\n3,Ol@f,1992-13-01,c@x.test\r\n"
    + "4,Tom Vale,2002-10-05,no address\r\n5,Una 42,15-07-1993,e@\r\n6,Pia,2015-10-05,e@",
    "20250525/staff.csv": FIVE
    + "7,Kit,1990-05-11,,1000\r\n8,Lou,1992-05-13,,2000\r\n9,Max,2012-08-02,,8000\r\n10,Ned,2010-08-02,,7000",
    "20250526/staff.csv": FIVE
    + "11,Oz,10-06-1994,,1\r\n12,Rae,04-05-2008,,2\r\n13,Sol,04-05-2008,,3",
}


def single_row_csv(employee_id: int, header: str = FOUR) -> str:
    return f"{header}{employee_id},Ann,1990-01-01,a@x.test,100"


def ids(df, *extra_columns):
    return sorted(
        (int(row[0]), *row[1:])
        for row in df.select(df.columns[0], *extra_columns).collect()
    )


@pytest.fixture
def raw_table(spark, folder, database):
    (folder / "raw").create()
    register_raw(spark, folder / "raw", f"{database}.raw", EMPLOYEE_FEED.columns)
    return f"{database}.raw"


@pytest.fixture
def zones(folder, database):
    return [
        Zone(folder / "all zones" / name, f"{database}.{name}")
        for name in ("raw", "processed", "curated")
    ]


def test_workflow_loads_daily_files_into_catalog_tables(spark, folder, tmp_path, zones):
    raw, processed, curated = zones
    write_files(tmp_path / "all zones/raw", THREE_DAYS)
    result = run_workflow(spark, raw, processed, folder / "progress", MONDAY, curated)

    assert (
        result.columns
        == "employee_id employee_name date_of_birth salary processed_date age year month day".split()
    )
    assert ids(result, "salary") == [
        (4, None),
        (6, None),
        (7, 1000.0),
        (8, 2000.0),
        (9, 8000.0),
        (10, 7000.0),
    ]
    assert ids(result, "age") == [(4, 22), (6, 9), (7, 35), (8, 33), (9, 12), (10, 14)]
    flags = [
        "".join(map(str, row[1:]))
        for row in ids(spark.table(processed.table), *EMPLOYEE_FEED.flags)
    ]
    assert flags == ["110", "010", "100", "111", "100", *["111"] * 5, *["110"] * 3]
    assert [CatalogTable(spark, zone.table).partitions() for zone in zones] == [
        [f"partition_0=2025052{day}" for day in (4, 5, 6)],
        ["partition_0=20250526060000"],
        ["year=2025/month=5/day=26"],
    ]

    files_before = sorted(
        path for path in (tmp_path / "all zones").rglob("*") if path.is_file()
    )
    assert (
        run_workflow(
            spark, raw, processed, folder / "progress", TUESDAY, curated
        ).count()
        == 6
    )
    assert (
        sorted(path for path in (tmp_path / "all zones").rglob("*") if path.is_file())
        == files_before
    )


def test_workflow_reports_failed_stage_and_resumes_without_duplicates(
    spark, folder, tmp_path, zones, monkeypatch
):
    raw, processed, curated = zones
    with pytest.raises(StageFailed, match="discover raw"):
        run_workflow(spark, raw, processed, folder / "progress", MONDAY, curated)

    write_files(tmp_path / "all zones/raw", {"1/a.csv": single_row_csv(1)})
    with monkeypatch.context() as patch, pytest.raises(
        StageFailed, match="publish processed"
    ):
        patch.setattr(workflow, "publish_processed", lambda *_: 1 / 0)
        run_workflow(spark, raw, processed, folder / "progress", MONDAY, curated)
    assert not curated.root.exists()

    write_files(
        tmp_path / "all zones/raw",
        {"2/b.csv": single_row_csv(2, "emp_id,emp_name,dob,phone\n")},
    )
    assert ids(
        run_workflow(spark, raw, processed, folder / "progress", TUESDAY, curated)
    ) == [(1,), (2,)]
    assert ids(spark.table(processed.table), "phone") == [(1, None), (2, "a@x.test")]


def test_validate_processes_each_file_exactly_once_across_interruptions(
    spark, folder, tmp_path, raw_table
):
    output = folder / "processed"
    progress = folder / "progress"
    write_files(tmp_path / "raw", {"1/header only.csv": FOUR, "1/empty.csv": ""})
    assert validate(spark, raw_table, output, MONDAY, progress) is None
    assert not output.exists() and progress.subfolders()

    write_files(tmp_path / "raw", {"1/a.csv": single_row_csv(1)})
    stage_validation(spark, raw_table, output, MONDAY, progress)
    assert not output.subfolders()

    write_files(tmp_path / "raw", {"0/old.csv": single_row_csv(2)})
    os.utime(tmp_path / "raw/0/old.csv", (0, 0))
    interrupted_run = stage_validation(spark, raw_table, output, TUESDAY, progress)
    interrupted_run.bookmark.record(interrupted_run.staged.name, interrupted_run.inputs)

    write_files(tmp_path / "raw", {"1/b.csv": single_row_csv(3, FIVE)})
    assert (
        validate(spark, raw_table, output, WEDNESDAY, progress)
        == output / "20250528060000"
    )
    assert [run.name for run in output.subfolders()] == [
        "20250527060000",
        "20250528060000",
    ]
    assert ids(scan_parquet_tree(output), "salary") == [
        (1, None),
        (2, None),
        (3, "100"),
    ]


def test_validate_records_lineage_in_single_scan_without_shuffle(
    spark, folder, tmp_path, raw_table, no_broadcast
):
    write_files(
        tmp_path / "raw",
        {"1/a.csv": single_row_csv(1), "1/b c.csv": "\nemp_id,Line_No\n2,x\n\n3,y"},
    )
    with executed_plans(spark) as plans:
        run = validate(spark, raw_table, folder / "processed", MONDAY)
    (plan,) = [plan for plan in plans if "Scan text" in plan]
    assert plan.count("Scan text") == 1 and "Exchange" not in plan
    assert ids(scan_parquet_tree(run), "file_path", "line_no", "raw_Line_No") == [
        (1, "1/a.csv", 2, None),
        (2, "1/b c.csv", 3, "x"),
        (3, "1/b c.csv", 5, "y"),
    ]


def test_validate_processes_backlog_exceeding_max_files_per_read(
    spark, folder, tmp_path, raw_table, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_FILES_PER_READ", 3)
    write_files(
        tmp_path / "raw",
        {
            f"1/{n}.csv{'.gz' * (n % 2)}": single_row_csv(n, [FOUR, FIVE][n // 7])
            for n in range(8)
        },
    )
    run = validate(spark, raw_table, folder / "processed", MONDAY, folder / "progress")
    assert ids(spark.read.parquet(run.path), "salary") == [
        *((n, None) for n in range(7)),
        (7, "100"),
    ]
    assert (
        validate(spark, raw_table, folder / "processed", TUESDAY, folder / "progress")
        is None
    )


def test_bookmark_compaction_preserves_processed_paths(spark, folder, monkeypatch):
    monkeypatch.setattr(bookmark, "MERGE_FAN_IN", 2)
    for run in range(7):
        with stopping_at(run):
            bookmark.Bookmark.resume(folder / "progress", folder / "output")
        job_bookmark = bookmark.Bookmark.resume(folder / "progress", folder / "output")
        job_bookmark.record(f"run{run}", create_paths_df(spark, [str(run)]))
    assert sorted(run.name[:6] for run in job_bookmark.progress.subfolders()) == [
        "run6",
        "tier-1",
        "tier-2",
    ]
    assert to_multiset(
        job_bookmark.unseen(create_paths_df(spark, list("01234567")))
    ) == to_multiset([("7",)])


def test_partition_filter_prunes_folder_listing(
    spark, folder, tmp_path, raw_table, monkeypatch
):
    files = {
        "1/x/a.csv": single_row_csv(1),
        "2/x/b.csv": single_row_csv(2),
        "3/x/c.csv.gz": b"made-up damage",
        "d.csv": single_row_csv(4),
    }
    write_files(tmp_path / "raw", files)
    table = CatalogTable(spark, raw_table)
    original_entries = FileAccess._entries

    def guarded_entries(access, root, listed, recursive):
        assert not listed.startswith("3")
        return original_entries(access, root, listed, recursive)

    monkeypatch.setattr(FileAccess, "_entries", guarded_entries)
    assert to_multiset(
        table.read("partition_0 = '2'").select("partition_0", "emp_id")
    ) == to_multiset([("2", "2")])
    assert to_multiset(
        table.read("partition_0 < '2' OR partition_0 IS NULL").select("emp_id")
    ) == to_multiset([("1",), ("4",)])
    with pytest.raises(Exception, match="AssertionError"):
        table.read()


def test_validate_raises_if_run_folder_exists(spark, folder, tmp_path, raw_table):
    write_files(tmp_path / "raw", {"1/a.csv": single_row_csv(1)})
    validate(spark, raw_table, folder / "processed", MONDAY)
    with pytest.raises(FileExistsError):
        validate(spark, raw_table, folder / "processed", MONDAY)


def test_curate_appends_each_run_folder_once(
    spark, folder, tmp_path, raw_table, database
):
    zone = folder / "processed"
    output = folder / "curated"
    progress = folder / "curate"
    table = f"{database}.processed"
    publish_processed(spark, zone, table)
    assert not curate(spark, table, output, date(2025, 5, 26), progress)

    def write_and_validate(run_time, content):
        write_files(tmp_path / "raw", {f"1/{run_time:%d%H}.csv": content})
        validate(spark, raw_table, zone, run_time, folder / "validate")

    write_and_validate(MONDAY, single_row_csv(1))
    stage_curation(spark, table, output, date(2025, 5, 25), progress)
    assert curate(spark, table, output, date(2025, 5, 26), progress)
    write_and_validate(TUESDAY, single_row_csv(2, FIVE))
    assert curate(spark, table, output, date(2025, 5, 26), progress)
    write_and_validate(WEDNESDAY, FOUR + "3,R2,never,")
    assert not curate(spark, table, output, date(2025, 5, 28), progress)
    assert len(progress.subfolders()) == 3
    assert ids(spark.read.parquet(output.path), "salary", "day") == [
        (1, None, 26),
        (2, 100.0, 26),
    ]


def test_unknown_table_error_includes_table_name(spark, folder):
    with pytest.raises(UnknownTableError, match="nowhere.raw"):
        validate(spark, "nowhere.raw", folder, MONDAY)


def test_discovery_adds_new_columns_and_partitions_and_preserves_existing(
    spark, folder, tmp_path, database
):
    table = CatalogTable(spark, f"{database}.raw")
    write_files(tmp_path, {"1/a.csv": "id,name\n1,A\n2,B", "1/x/empty.csv": ""})
    discover_raw(spark, folder, table.name)
    write_files(tmp_path, {"it's 2/b.csv": "pay,id\n9,3", "it's 2/c.csv": "id,pay\n"})
    files = discover_raw(spark, folder, table.name)

    assert table.columns() == ["id", "name", "pay"]
    assert len(table.partitions()) == 2
    assert to_multiset(table.read().drop("file_path")) == to_multiset(
        [("1", "1", "A", None), ("1", "2", "B", None), ("it's 2", "3", None, "9")]
    )
    assert to_multiset(
        describe_columns(files).filter("column_name = 'pay'")
    ) == to_multiset([("pay", "string", 2, 1, "it's 2", "it's 2", 1, 2)])
    assert to_multiset(
        describe_partitions(raw_zone_tree(folder), files)
    ) == to_multiset(
        [("1", 2, 2, ["id", "name"], 1), ("it's 2", 2, 1, ["id", "pay"], 2)]
    )
    with pytest.raises(ValueError, match="lies at"):
        discover_raw(spark, folder / "1", table.name)


def test_compaction_preserves_data_and_respects_target_file_size(
    spark, folder, tmp_path
):
    spark.range(0, 3000, numPartitions=6).write.parquet(str(tmp_path / "zone/run1"))
    spark.range(3000, 6000, numPartitions=6).selectExpr(
        "id", "'x' AS later"
    ).write.parquet(str(tmp_path / "zone/run2"))
    expected = to_multiset(
        [("run1", n, None) for n in range(3000)]
        + [("run2", n, "x") for n in range(3000, 6000)]
    )

    assert to_multiset(compact_zone(spark, folder / "zone", folder / "one")) == expected
    assert (
        to_multiset(
            compact_zone(
                spark,
                folder / "zone",
                folder / "some",
                (folder / "zone").size() // 2 + 1,
            )
        )
        == expected
    )
    assert [
        len(list((tmp_path / name).glob("part-*"))) for name in ("one", "some")
    ] == [1, 2]
    with pytest.raises(FileExistsError):
        compact_zone(spark, folder / "zone", folder / "one")
