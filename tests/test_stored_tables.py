"""Tests that in-place table updates are idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedgate.plans.backfill import backfill
from feedgate.plans.master import merge_into_master
from feedgate.plans.vendor_records import merge_deliveries
from feedgate.sinks import versioned
from feedgate.sinks.versioned import VersionedTable
from feedgate.sources.archive import Archive
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.sources.zones import require_lineage
from feedgate.storage import (
    Folder,
    collect_at_most,
    materialize,
    scratch_folder,
    scratch_scope,
    write_once,
)
from tests.support import CONTRACTS, to_multiset, make_deliveries, table, write_files


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_small_merges_keep_snapshot_until_change_set_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    versioned_table = VersionedTable(folder, add_up, "key bigint, amount bigint")
    assert versioned_table.read().count() == 0
    versioned_table.merge(
        spark.range(20_000).selectExpr("id AS key", "id AS amount"), 0
    )
    for version in (1, 2, 2, 1, 3, 4):
        versioned_table.merge(
            table(spark, "key bigint, amount bigint", [(0, 1)]), version
        )
    assert [f.name.partition("-")[2] for f in folder.subfolders()] == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]
    assert versioned_table.read().count() == 20_000
    assert versioned_table.read().filter("key = 0").first().amount == 4


def test_failed_write_leaves_table_unchanged(spark, folder):
    versioned_table = VersionedTable(folder)
    versioned_table.replace(spark.range(3))
    with pytest.raises(Exception, match="stop here"):
        versioned_table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id < 99, id, raise_error('stop here')) AS id"
            )
        )
    assert to_multiset(versioned_table.read()) == to_multiset([(0,), (1,), (2,)])


def test_merge_into_master_is_idempotent(spark, folder, awkward):
    archive = Archive(spark, awkward)
    master = VersionedTable(folder)
    master.replace(archive.table("employee_master"))
    first_merge_df = merge_into_master(
        master, archive.emp_rows, archive.emp_files, date(2025, 5, 26)
    )
    assert {row.change for row in first_merge_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_merge_df = merge_into_master(
        master, archive.emp_rows, archive.emp_files, date(2025, 6, 1)
    )
    assert {row.change for row in second_merge_df.collect()} == {"unchanged"}
    assert to_multiset(master.read()) == to_multiset(first_merge_df.drop("change"))


def test_vendor_merge_is_idempotent_and_order_independent(spark, folder):
    header = "id,name,joined"
    deliveries = make_deliveries(
        spark,
        {
            "alpha_1.csv": [header, "1,Ann,2020", "2,Bo,", "2,Bob,"],
            "alpha_2.csv": [header, "1,Anna,", "3,,"],
        },
        {"alpha_2.csv": datetime(2025, 6, 1)},
    )
    for paths in (["alpha_2.csv"], ["alpha_1.csv", "alpha_2.csv"], ["alpha_1.csv"]):
        batch = Deliveries(
            deliveries.files.filter(F.col("file_path").isin(paths)), deliveries.lines
        )
        records_df = merge_deliveries(folder, batch, CONTRACTS)
    assert to_multiset(records_df.select("fields", "versions")) == to_multiset(
        [(["1", "Anna", None], 2), (["2", "Bob", None], 2)]
    )


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, folder, awkward, database, monkeypatch
):
    archive = Archive(spark, awkward)
    table_name = f"{database}.curated"
    rows_df = archive.emp_rows
    files_df = archive.emp_files
    date_range = (date(2025, 5, 6), date(2025, 5, 12))
    all_rows = to_multiset(backfill(rows_df, files_df, folder, table_name))
    out_of_range_rows = to_multiset(
        [
            row
            for row in all_rows.elements()
            if not date_range[0] <= row[4] <= date_range[1]
        ]
    )
    assert 0 < out_of_range_rows.total() < all_rows.total()
    assert (
        to_multiset(
            backfill(rows_df.limit(0), files_df, folder, table_name, *date_range)
        )
        == out_of_range_rows
    )

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        original_rename = Folder.rename_to
        remaining_renames = iter(range(5))
        patch.setattr(
            Folder,
            "rename_to",
            lambda src, dst: (next(remaining_renames), original_rename(src, dst)),
        )
        backfill(rows_df, files_df, folder, table_name)
    backfill(rows_df, files_df, folder, table_name, first_day=date_range[0])
    assert (
        to_multiset(
            backfill(rows_df, files_df, folder, table_name, last_day=date_range[1])
        )
        == all_rows
    )
    assert (
        to_multiset(spark.read.parquet(folder.path).drop(*LINEAGE_COLUMNS)) == all_rows
    )
    require_lineage(folder)


def test_interrupted_move_can_be_resumed(folder, tmp_path):
    write_files(
        tmp_path, {"from/a/1": "", "from/a/b/2": "", "from/_SUCCESS": "", "to/a/0": ""}
    )
    for _ in range(2):
        (folder / "from").move_contents_to(folder / "to")
    assert {
        str(path.relative_to(tmp_path / "to")) for path in (tmp_path / "to").rglob("*")
    } == {"a", "a/0", "a/1", "a/b", "a/b/2"}


def test_write_once(folder):
    assert [write_once(folder / "target", Folder.create) for _ in range(2)] == [
        True,
        False,
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").parent == Folder.at(
        spark, spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    root = scratch_folder(spark, "any").parent
    outer_df = materialize(spark.range(3), "kept")
    initial_folders = root.subfolders()
    with scratch_scope():
        assert materialize(outer_df, "passing").count() == 3
        assert len(root.subfolders()) == len(initial_folders) + 1
    assert root.subfolders() == initial_folders and outer_df.count() == 3


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="More than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
