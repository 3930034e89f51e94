"""Tests for catalog table visibility as runs are published, audited or interrupted. The employee data is synthetic."""

from __future__ import annotations

import itertools
from datetime import timedelta

import pytest

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.plans.audit import AuditedTable
from feedgate.plans.curate import curate
from feedgate.plans.discovery import publish_curated, publish_processed, register_raw
from feedgate.plans.workflow import Zone, run_workflow
from tests.support import NOON, to_multiset, stopping_at, table, write_files
from tests.test_zone_upkeep import DAY, make_flagged_df

HEADER = "emp_id,emp_name,dob\n"


def make_employee_csv(valid_count: int, invalid_count: int = 0) -> str:
    return (
        HEADER
        + "".join(f"{n},Ann,1990-01-01\n" for n in range(valid_count))
        + "9,R2,\n" * invalid_count
    )


def test_same_day_append_is_atomic_after_failure_at_any_step(
    spark, folder, tmp_path, database
):
    processed_table = f"{database}.processed"
    curated_table = f"{database}.curated"
    flagged_df = make_flagged_df(
        spark, [(str(n), "Ann") for n in range(6)]
    ).repartition(3)
    publish_processed(spark, folder / "processed", processed_table)

    def curate_and_publish() -> None:
        curate(
            spark,
            processed_table,
            folder / "curated",
            DAY,
            folder / "progress",
            curated_table=curated_table,
        )
        publish_curated(spark, folder / "curated", curated_table)

    def count_visible_rows() -> int:
        return spark.newSession().table(curated_table).count()

    flagged_df.write.parquet(f"{folder}/processed/first")
    curate_and_publish()
    for step in itertools.count():
        count_before = 6 * (step + 1)
        flagged_df.write.parquet(f"{folder}/processed/{step}")
        with stopping_at(step) as failures:
            curate_and_publish()
        assert count_visible_rows() in (count_before, count_before + 6), failures
        if step % 2:
            publish_curated(spark, folder / "curated", curated_table)
            assert count_visible_rows() in (count_before, count_before + 6), failures
        curate_and_publish()
        assert count_visible_rows() == count_before + 6
        if not failures:
            break
    assert (
        step > 6 and spark.read.parquet(f"{folder}/curated").count() == count_before + 6
    )


@pytest.mark.parametrize("step", [2, 3])
def test_interrupted_workflow_exposes_no_partial_output(
    spark, folder, tmp_path, database, step
):
    raw, processed, curated = (
        Zone(folder / name, f"{database}.{name}")
        for name in ("raw", "processed", "curated")
    )

    def run(hour_offset: int) -> None:
        run_workflow(
            spark,
            raw,
            processed,
            folder / "progress",
            NOON + timedelta(hours=hour_offset),
            curated,
        )

    def count_visible_rows() -> list[int]:
        return [
            spark.newSession().table(zone.table).count()
            for zone in (processed, curated)
        ]

    write_files(tmp_path / "raw", {"1/a.csv": make_employee_csv(2)})
    run(0)
    write_files(tmp_path / "raw", {"1/b.csv": make_employee_csv(3, 1)})
    with stopping_at(step) as failures:
        run(1)
    assert failures and count_visible_rows() == [2, 2]
    run(2)
    assert count_visible_rows() == [6, 5]


def test_batches_failing_audit_are_quarantined_and_all_versions_stay_readable(
    spark, folder, tmp_path, database
):
    audited_table = AuditedTable(folder / "audited", f"{database}.employees")
    raw_table = f"{database}.raw"
    sites_df = table(
        spark,
        "file_path string, site string",
        [(f"{n}/{site}", site) for n in "1234" for site in "ab"],
    )
    register_raw(spark, folder / "raw", raw_table, EMPLOYEE_FEED.columns)
    hour_offsets = itertools.count()

    def run(files: dict[str, str]) -> int:
        write_files(tmp_path / "raw", files)
        return audited_table.run(
            raw_table, sites_df, NOON + timedelta(hours=next(hour_offsets))
        )

    assert run({"1/a": make_employee_csv(2, 1)}) == 0
    assert (
        run(
            {
                "2/a": make_employee_csv(3, 1),
                "2/b": make_employee_csv(0, 2),
                "2/unlisted": make_employee_csv(1),
            }
        )
        == 1
    )
    # Inject failures before the commit, between the run's two folders, and before each of its catalog updates.
    for step in (2, 5, 1, 1):
        with stopping_at(step) as failures:
            run({"3/a": make_employee_csv(1, 1), "3/b": make_employee_csv(5)})
        assert failures and spark.newSession().table(audited_table.name).count() == 4
    assert run({}) == 2

    counts_by_version = [
        dict(audited_table.version(n).groupBy("site").count().collect())
        for n in range(3)
    ]
    assert counts_by_version == [{}, {"a": 3, None: 1}, {"a": 3, "b": 5, None: 1}]
    quarantined_counts_df = (
        audited_table.held().groupBy("file_path", "emp_name_char_check_flag").count()
    )
    assert to_multiset(quarantined_counts_df) == to_multiset(
        [("1/a", 1, 2), ("1/a", 0, 1), ("2/b", 0, 2), ("3/a", 1, 1), ("3/a", 0, 1)]
    )
    with pytest.raises(LookupError, match="no version 3"):
        audited_table.version(3)
