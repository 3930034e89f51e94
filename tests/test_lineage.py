"""Tests for jobs that use row lineage to correct a workflow's zones. The employee data is synthetic."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedgate.feeds import BIRTH_DATE_ISO, EMPLOYEE_FEED, Feed
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.operators.flags import MatchesPattern, NotBlank
from feedgate.plans.compact import compact_in_place
from feedgate.plans.erase import ErasableZone, erase_employees
from feedgate.plans.recall import (
    CurrentRecords,
    describe_recall,
    read_recalled_rows,
    recall_files,
)
from feedgate.plans.revalidate import revalidate
from feedgate.plans.workflow import Zone, run_workflow, upkeep
from feedgate.sinks.versioned import VersionedTable
from feedgate.sinks.zones import append_by_day, run_folder_name
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.manifest import create_paths_df
from feedgate.sources.zones import UntraceableRows
from feedgate.storage import Folder
from tests.support import NOON, to_multiset, stopping_at, table, write_files
from tests.test_zone_upkeep import DAY, make_flagged_df

BORN = date(1990, 1, 1)


@dataclass
class Lake:
    folder: Folder
    path: Path
    database: str

    def zone(self, name: str) -> Zone:
        return Zone(self.folder / name, f"{self.database}.{name}")

    def run(
        self, day: int, files: dict[str, list[str]], feed: Feed = EMPLOYEE_FEED
    ) -> None:
        contents = {
            name: "".join(f"{employee},{BORN}\n" for employee in employees)
            for name, employees in files.items()
        }
        write_files(
            self.path / "raw",
            {name: f"emp_id,emp_name,dob\n{text}" for name, text in contents.items()},
        )
        raw, processed, curated = map(self.zone, ("raw", "processed", "curated"))
        run_workflow(
            self.folder.spark,
            raw,
            processed,
            self.folder / "progress",
            NOON.replace(day=day),
            curated,
            feed,
        )

    def upkeep(self, feed: Feed = EMPLOYEE_FEED):
        zones = map(self.zone, ("processed", "curated"))
        return upkeep(self.folder.spark, *zones, self.folder / "progress", DAY, feed)

    def names(self) -> tuple[str, str]:
        """Return the sorted, space-separated employee names in the processed and curated tables."""
        dfs = (
            self.folder.spark.table(self.zone(name).table)
            for name in ("processed", "curated")
        )
        return tuple(" ".join(sorted(row[1] for row in df.collect())) for df in dfs)

    def stored_files(self) -> set[Path]:
        return set(self.path.rglob("*.parquet"))


@pytest.fixture
def lake(folder, tmp_path, database) -> Lake:
    return Lake(folder / "a lake", tmp_path / "a lake", database)


def test_revalidation_and_erasure_between_runs_do_not_lose_or_duplicate_rows(
    spark, lake
):
    feed = replace(EMPLOYEE_FEED, rules=(NotBlank("emp_id"), BIRTH_DATE_ISO))
    lake.run(
        1,
        {
            "1/a.csv": ["1,Ann", "1,Ann", "2,Zoë", ",Bo"],
            "1/b.csv.gz": ["7,Gone", "3,Cy"],
        },
    )
    assert lake.names() == ("Ann Ann Bo Cy Gone Zoë", "Ann Ann Bo Cy Gone")

    with lake.upkeep() as (processed, curated):
        revalidate(
            processed, curated, lake.folder / "withdrawn", feed, DAY.replace(day=2)
        )
    assert lake.names() == ("Ann Ann Bo Cy Gone Zoë", "Ann Ann Cy Gone Zoë")

    with lake.upkeep(feed) as (processed, curated):
        zones = [
            ErasableZone("processed", processed, F.col("emp_id")),
            ErasableZone(
                "curated", curated, F.col("employee_id"), partition_by=PARTITION_COLUMNS
            ),
        ]
        erase_employees(
            zones,
            table(spark, "id string", [("7",)]),
            lake.folder / "audit",
            lake.folder / "to-destroy",
        )
    lake.run(2, {"2/c.csv": ["4,Dé"]}, feed)
    assert lake.names() == ("Ann Ann Bo Cy Dé Zoë", "Ann Ann Cy Dé Zoë")


def test_erasure_and_revalidation_rewrite_only_affected_partitions(spark, lake):
    for day, employees in enumerate(
        [["1,Ann"], ["7,Gone", "2,Bo"], ["3,Zoë"]], start=1
    ):
        lake.run(day, {f"{day}/a.csv": employees})

    def run_and_get_rewritten_partitions(job) -> set[str]:
        files_before = {
            file
            for name in ("processed", "curated")
            for file in (lake.path / name).rglob("*.parquet")
        }
        with lake.upkeep() as roots:
            job(*roots)
        return {file.parent.name for file in files_before if not file.exists()}

    def erase(processed: Folder, curated: Folder) -> None:
        zones = [
            ErasableZone("processed", processed, F.col("emp_id")),
            ErasableZone(
                "curated", curated, F.col("employee_id"), partition_by=PARTITION_COLUMNS
            ),
        ]
        erase_employees(
            zones,
            table(spark, "id string", [("7",)]),
            lake.folder / "audit",
            lake.folder / "to-destroy",
        )

    def revalidate_allowing_accents(processed: Folder, curated: Folder) -> None:
        rules = (
            NotBlank("emp_name"),
            MatchesPattern("emp_name", r"^\p{L}+$"),
            BIRTH_DATE_ISO,
        )
        revalidate(
            processed,
            curated,
            lake.folder / "withdrawn",
            replace(EMPLOYEE_FEED, rules=rules),
            date(2025, 5, 9),
        )

    run_folders = [run_folder_name(NOON.replace(day=day)) for day in (1, 2, 3)]
    assert run_and_get_rewritten_partitions(erase) == {run_folders[1], "day=2"}
    assert run_and_get_rewritten_partitions(revalidate_allowing_accents) == {
        run_folders[2]
    }
    assert lake.names() == ("Ann Bo Zoë",) * 2
    published_df = spark.table(lake.zone("processed").table).select(
        "emp_name", "partition_0"
    )
    assert to_multiset(published_df) == to_multiset(
        zip(["Ann", "Bo", "Zoë"], run_folders, strict=True)
    )


def test_zones_without_lineage_are_rejected_before_any_write(spark, lake):
    processed, curated, other = (
        lake.folder / name for name in ("processed", "curated", "other")
    )
    flagged_df = make_flagged_df(spark, [("1", "Ann")])
    flagged_df.write.parquet((processed / "1").path)
    append_by_day(EMPLOYEE_FEED.curate(flagged_df, DAY), curated)
    files_before = lake.stored_files()
    ids_df = table(spark, "id string", [("1",)])
    zones = [
        ErasableZone("processed", processed, F.col("emp_id")),
        ErasableZone("curated", curated, F.lit("1")),
    ]
    for job in (
        lambda: revalidate(
            processed,
            curated,
            other,
            replace(EMPLOYEE_FEED, rules=(BIRTH_DATE_ISO,)),
            DAY,
        ),
        lambda: recall_files(
            create_paths_df(spark, ["f"]), processed, curated, other, other
        ),
        lambda: erase_employees(zones, ids_df, other, other),
    ):
        with pytest.raises(UntraceableRows, match="curated"):
            job()
    assert lake.stored_files() == files_before


def test_recall_recovers_from_failures_and_removes_all_recalled_rows(spark, lake):
    lake.run(
        1, {"1/good": ["1,Ann", "2,Bo"], "1/wrong": ["2,Bob", "3,Cy", "3,Cy", "3,?"]}
    )
    compact_in_place(spark, lake.folder / "processed")
    lake.run(2, {"2/wrong": ["4,Dee", "5,Ed"]})
    lake.run(3, {"3/good": ["5,Eddy"], "3/wrong": ["1,Anna"]})
    landing_times = [
        (f"{day}/{kind}", NOON + timedelta(days=day))
        for day in (1, 2, 3)
        for kind in ("good", "wrong")
    ]
    master_df = table(
        spark,
        "employee_master",
        [("4", "Di", BORN, 1.0, DAY), ("6", "Flo", BORN, None, DAY)],
    )
    records_table = VersionedTable(lake.folder / "current")
    current_records = CurrentRecords(
        records_table,
        table(spark, "file_path string, landed_at timestamp_ntz", landing_times),
        master_df,
    )
    current_records.rebuild(lake.folder / "curated")
    before_df = records_table.read()
    withdrawn_dir = lake.folder / "withdrawn"

    def recall() -> None:
        paths_df = create_paths_df(
            spark, [f"{day}/wrong" for day in (1, 2, 2, 3, 4)] + [None]
        )
        zones = lake.folder / "processed", lake.folder / "curated"
        recall_files(
            paths_df, *zones, withdrawn_dir, lake.folder / "progress", current_records
        )

    for step in (2, 7, 11):
        with stopping_at(step) as failures:
            recall()
        assert failures
    with lake.upkeep():
        recall()
    files_after_recall = lake.stored_files()
    recall()
    assert lake.stored_files() == files_after_recall

    lake.run(4, {"4/wrong": ["8,Late"]})
    assert lake.names() == ("Ann Bo Eddy",) * 2
    assert [
        path[-1]
        for path in CatalogTable(spark, lake.zone("curated").table).partitions()
    ] == ["1", "3"]
    recalled_df = read_recalled_rows(withdrawn_dir)
    assert dict(recalled_df.groupBy("file_path").count().collect()) == {
        "1/wrong": 4,
        "2/wrong": 2,
        "3/wrong": 1,
    }
    assert to_multiset(
        describe_recall(before_df, records_table.read(), recalled_df).drop(
            "date_of_birth", "salary"
        )
    ) == to_multiset(
        [
            ("1", "reverted", "Ann", "1/good", 1),
            ("2", "reverted", "Bo", "1/good", 1),
            ("3", "removed", None, None, 2),
            ("4", "reverted", "Di", None, 1),
            ("5", "kept", "Eddy", "3/good", 1),
            ("6", "kept", "Flo", None, 0),
        ]
    )
