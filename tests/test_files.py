"""Tests for listing, probing, reading and restoring files. The corrupt files are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from feedgate import storage
from feedgate.feeds import EMPLOYEE_FEED
from feedgate.plans.archiving import archive_deliveries, archive_feed
from feedgate.reports.rejections import diagnose_rejections
from feedgate.reports.vendor_files import audit_storage
from feedgate.sinks.landing import (
    restore_deliveries,
    restore_documents,
    restore_feed_files,
    restore_feed_in_batches,
)
from feedgate.sources import file_tasks, layouts, text_files
from feedgate.sources.archive import Archive
from feedgate.sources.csv_files import CsvTree, raw_zone_tree, scan_csv_tree
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.manifest import (
    ProbeDepth,
    list_files,
    create_paths_df,
    probe_files,
)
from feedgate.sources.rows import read_columns, read_rows_by_header
from feedgate.storage import Folder
from tests.support import (
    CONTRACTS,
    to_multiset,
    make_truncated_gzip,
    executed_plans,
    physical_plan,
    settings,
    table,
    write_files,
)

BODY = '\n  \nid,name\r\n1,"a,\\"b\\""\r\n\r\n2\nid,name\n3, x ,surplus\n,\n\t\n\f\n5,"open,x\n6,"Cy" \n7,"a""b"\n4,""'
VALUES = [
    ["1", 'a,"b"'],
    ["2", None],
    ["id", "name"],
    ["3", " x "],
    [None, None],
    ["\t", None],
    ["\f", None],
]
VALUES += [["5", '"open'], ["6", '"Cy" '], ["7", 'a""b'], ["4", None]]
ORDINARY_NAMES = [
    "a.csv",
    "b.csv.gz",
    "x y/f [1]*{a,b}.csv",
    "x y/g+%20 é.csv",
    "_temporary/x.csv",
]
NAMES = [
    *ORDINARY_NAMES,
    "c.csv.GZ",
    "d.bz2",
    "_e.csv",
    "_e.csv.gz",
    "a/b/c/d/e/h:i.csv",
]


@pytest.fixture(params=["small", "split", "mixed"])
def any_size(request, monkeypatch):
    """Vary the split size so that none, all or some of a test's small files use the large-file read path."""
    split_bytes = {"small": 128 << 20, "split": 9, "mixed": 20}[request.param]
    monkeypatch.setattr(text_files, "_max_split_bytes", lambda spark: split_bytes)


def test_listing_excludes_metadata_files_only_for_spark_output(folder, tmp_path):
    data_files = [
        "empty.csv",
        "_a.csv",
        ".b.csv",
        "1/2/3/4/5/deep.csv",
        "1/.c.csv.crc",
        "d._COPYING_",
    ]
    metadata_files = ["_SUCCESS", "1/_temporary/0/part"]
    write_files(
        tmp_path, dict.fromkeys([*data_files, *metadata_files, ".empty.csv.crc"], "")
    )
    assert to_multiset(list_files(folder, written_by_spark=True)) == to_multiset(
        [(path,) for path in data_files]
    )
    assert to_multiset(
        audit_storage(CsvTree(folder).manifest(), CONTRACTS).select("file_path")
    ) == to_multiset([(path,) for path in data_files + metadata_files])
    with pytest.raises(FileNotFoundError):
        list_files(folder / "absent")


def test_probe_files_reports_status_and_header(spark, folder, tmp_path):
    valid_gzip = gzip.compress(b"a,b\n" + b"1,2\n" * 100_000)
    write_files(
        tmp_path,
        {
            "d/plain": "\ufeffa,b\n1,2",
            "header": "a,b\n\n",
            "empty.gz": b"",
            "blank": "\r\n",
            "real.gz": valid_gzip,
            "fake.gz": b"a,b\n",
            "cut.gz": valid_gzip[:-20],
            "hidden": valid_gzip,
            "long": "x" * 2_000_000,
        },
    )
    missing_status = (False, False, False, False, [], False)
    expected = {
        "d/plain": (True, False, True, False, ["a", "b"], True),
        "header": (True, False, True, False, ["a", "b"], False),
        "empty.gz": (True, True, False, False, [], False),
        "blank": (True, False, True, False, [], False),
        "real.gz": (True, False, True, False, ["a", "b"], True),
        "hidden": (True, False, False, False, [], False),
        "long": (True, False, True, False, ["x" * 2_000_000], False),
        **dict.fromkeys(["fake.gz", "cut.gz"], (True, False, False, True, [], False)),
        **dict.fromkeys(
            ["nothing", "d", "d/../header", "d//plain", "header/below", "", "n" * 300],
            missing_status,
        ),
    }
    results = probe_files(folder, create_paths_df(spark, list(expected))).collect()
    assert len(results) == len(expected)
    assert {
        f.file_path: (
            f.exists,
            f.is_empty,
            f.readable,
            f.read_error is not None,
            f.header,
            f.has_rows,
        )
        for f in results
    } == expected


@pytest.mark.parametrize("depth", [ProbeDepth.VERDICT, ProbeDepth.TEXT])
def test_corrupt_gzip_of_any_size_is_unreadable_without_affecting_other_files(
    folder, tmp_path, depth
):
    valid_gzip = gzip.compress(b"a,b\n" + b"1,2\n" * 100_000)
    corrupt_files = {
        f"cut{row_count}.gz": make_truncated_gzip("a,b\n", row_count)
        for row_count in (60, 20_000, 600_000)
    }
    corrupt_files["checksum.gz"] = valid_gzip[:-8] + bytes(8)
    write_files(
        tmp_path, {**corrupt_files, "sound.gz": valid_gzip, "sound.csv": "a\n1\n"}
    )
    tree = CsvTree(folder)
    manifest_df = tree.manifest(depth)
    expected = [(name, False, True, []) for name in corrupt_files]
    expected += [
        ("sound.gz", True, False, ["a", "b"]),
        ("sound.csv", True, False, ["a"]),
    ]
    assert to_multiset(
        manifest_df.selectExpr(
            "file_path", "readable", "read_error IS NOT NULL", "header"
        )
    ) == to_multiset(expected)
    if depth is ProbeDepth.TEXT:
        counts_df = tree.fields(manifest_df, ["file_path"]).groupBy("file_path").count()
        assert dict(counts_df.collect()) == {"sound.gz": 100_000, "sound.csv": 1}
    else:
        with pytest.raises(ValueError, match="without the text of .*sound.gz"):
            tree.fields(manifest_df, [])


def test_gzip_is_decompressed_once_and_parsed_in_parallel(spark, folder, tmp_path):
    text = "n,text\n" + "".join(f"{n},{'x' * 90}\n" for n in range(2, 300_002))
    write_files(tmp_path, {"large.csv.gz": gzip.compress(text.encode(), 1)})
    tree = CsvTree(folder)
    manifest_df = tree.manifest()
    write_files(tmp_path, {"large.csv.gz": b"never opened again"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        df = tree.fields(manifest_df, ["line_no"]).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        matching_count, task_count = df.selectExpr(
            "count_if(line_no = fields[0])", "count(DISTINCT task)"
        ).first()
    assert matching_count == 300_000 and task_count > 2


def test_parsed_rows_are_independent_of_file_name_and_size(folder, tmp_path, any_size):
    edge_case_files = {
        "fake.gz": b"id\n1\n",
        "wide.csv": "\ufeffa,b,c\n1,2,3\na,b,c\n",
        "bad.csv": b"a\n\xff",
        "_bad.csv": b"a\n\xff",
    }
    write_files(tmp_path / "in box", {**dict.fromkeys(NAMES, BODY), **edge_case_files})
    tree = CsvTree(folder / "in box")
    expected = [(name, values) for name in NAMES for values in VALUES]
    expected += [
        ("wide.csv", ["1", "2", "3"]),
        ("wide.csv", ["a", "b", "c"]),
        ("bad.csv", ["\ufffd"]),
        ("_bad.csv", ["\ufffd"]),
    ]
    assert to_multiset(
        read_rows_by_header(tree, tree.manifest(), ["file_path"])
    ) == to_multiset(expected)


def test_ordinary_files_of_any_size_use_native_scan_without_shuffle(folder, tmp_path):
    padded = BODY + "\n" + " " * 2_000_000
    write_files(
        tmp_path,
        {
            **dict.fromkeys(ORDINARY_NAMES, BODY),
            "large.csv": padded,
            "large.csv.gz": padded,
        },
    )
    tree = CsvTree(folder)
    df = read_rows_by_header(tree, tree.manifest(), [])
    plan = physical_plan(df)
    assert (
        "FileScan text" in plan
        and "MapInArrow" not in plan
        and "hashpartitioning" not in plan
    )
    assert to_multiset(df) == to_multiset(
        [(values,) for values in VALUES] * (len(ORDINARY_NAMES) + 2)
    )


def test_large_file_is_split_across_tasks_without_data_loss(spark, folder, tmp_path):
    write_files(
        tmp_path,
        {"big.csv": "n,text\n" + "".join(f"{n},row\n" for n in range(150_000))},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        df = scan_csv_tree(folder)
        with_task_df = df.selectExpr("int(n) AS n", "spark_partition_id() AS task")
        totals = with_task_df.selectExpr(
            "count(*)", "count(DISTINCT n)", "count(DISTINCT task) > 4"
        ).first()
    assert tuple(totals) == (150_000, 150_000, True)


def test_small_files_are_packed_into_one_partition(folder, tmp_path):
    write_files(tmp_path, {f"{n}.csv": f"a\n{n}\n" for n in range(100)})
    df = scan_csv_tree(folder)
    assert to_multiset(df.select("a")) == to_multiset([(str(n),) for n in range(100)])
    assert df.select(F.spark_partition_id()).distinct().count() == 1


def test_mixed_sizes_and_layouts_are_scanned_once_without_joins(
    spark, folder, tmp_path, no_broadcast
):
    file_specs = {
        "a": ("n,x", 1),
        "b": ("x,n", 40),
        "c": ("n", 3_000),
        "d": ("n,x", 30_000),
        "e": ("x,y,n", 50_000),
    }
    contents = {
        name: "\n".join(
            [header, *(header.replace("n", str(n)) for n in range(row_count)), header]
        )
        for name, (header, row_count) in file_specs.items()
    }
    write_files(tmp_path, contents)
    tree = raw_zone_tree(folder)
    manifest_df = tree.manifest()
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "150000"}
    ), executed_plans(spark) as plans:
        df = read_columns(tree, manifest_df, ["n"], ["file_path", "line_no"])
        rows = sorted(df.collect())
    (plan,) = [plan for plan in plans if "Scan text" in plan]
    assert (
        "Exchange" not in plan and "Join" not in plan and plan.count("Scan text") == 3
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert [(row.file_path, row.n) for row in rows] == [
        (name, n)
        for name, (_, row_count) in file_specs.items()
        for n in [*map(str, range(row_count)), "n"]
    ]


def test_files_with_same_header_can_have_different_layouts(
    folder, tmp_path, monkeypatch, any_size
):
    monkeypatch.setattr(layouts, "MAX_HEADERS_PER_SCAN", 2)
    contents = {
        "1/a": "k\n1",
        "2/b": "k\n2",
        "2/c": "\r\n" * 30 + "k\r3",
        "2/d": "j\n4",
        "1/e": b"\xed\xa0\x80\n5",
    }
    write_files(tmp_path, contents)
    tree = CsvTree(folder)
    manifest_df = tree.manifest().withColumn("day", F.substring("file_path", 1, 1))
    assert to_multiset(tree.fields(manifest_df, ["day"])) == to_multiset(
        [(day, [value]) for day, value in zip("12221", "12345")]
    )


def test_read_fails_if_file_is_modified_concurrently(folder, tmp_path, monkeypatch):
    write_files(tmp_path, {"a.csv": "n\n12345\n", "b.csv": "n\n4\n"})
    tree = CsvTree(folder)
    manifest_df = tree.manifest()
    monkeypatch.setattr(text_files, "MAX_BLOCK_BYTES", 6)
    line_dfs = [
        tree.lines(manifest_df.filter(F.col("file_path") == name))
        for name in ("a.csv", "b.csv")
    ]
    write_files(tmp_path, {"a.csv": "n\n1\n2\n3\n", "b.csv": "m\n4\n"})
    for lines_df in line_dfs:
        with pytest.raises(Exception, match="Files changed while they were read"):
            lines_df.collect()


def test_line_numbers_are_continuous_across_chunks_and_splits(
    folder, tmp_path, monkeypatch, any_size
):
    monkeypatch.setattr(file_tasks, "CHUNK_SIZE", 7)
    write_files(tmp_path, dict.fromkeys(NAMES, BODY))
    numbered_lines = list(enumerate(BODY.replace("\r", "").split("\n"), start=1))
    tree = CsvTree(folder)
    assert to_multiset(tree.lines(tree.manifest())) == to_multiset(
        [(name, *line) for name in NAMES for line in numbered_lines[3:]]
    )


def test_many_small_files_use_binary_scan_and_match_text_scan(
    folder, tmp_path, monkeypatch
):
    edge_case_files = {
        "marked.csv": "\ufeff" + BODY,
        "returns.csv": "id\r1\r\r2\r",
        "latin.csv": b"id\n\xe9\xff\x00\n\xe2\x82",
    }
    small_files = {
        f"many/{n}.csv": f"id\n{n}\n"
        for n in range(text_files.MAX_BLOCKS_BY_TEXT_SOURCE)
    }
    write_files(
        tmp_path, dict.fromkeys(ORDINARY_NAMES, BODY) | edge_case_files | small_files
    )
    tree = CsvTree(folder)
    manifest_df = tree.manifest()
    binary_df = tree.lines(manifest_df)
    assert physical_plan(binary_df).count(
        "FileScan binaryFile"
    ) == 1 and "FileScan text" not in physical_plan(binary_df)
    monkeypatch.setattr(text_files, "MAX_BLOCKS_BY_TEXT_SOURCE", 1000)
    text_df = tree.lines(manifest_df)
    assert "FileScan text" in physical_plan(text_df) and to_multiset(
        binary_df
    ) == to_multiset(text_df)


def test_columns_are_resolved_by_name_under_schema_drift(folder, tmp_path, any_size):
    write_files(
        tmp_path,
        {
            "1/a.csv": 'id,name\n1,"A ""x"""\n',
            "2/b.csv": "NAME,pay,id\r\nC:\\B,9,2",
            "3/c.csv": "id,new\n",
        },
    )
    tree = raw_zone_tree(folder)
    manifest_df = tree.manifest()
    assert sorted(tree.inspect(manifest_df).columns) == ["id", "name", "new", "pay"]
    assert to_multiset(
        read_columns(tree, manifest_df, ["id", "name", "pay"])
    ) == to_multiset([("1", 'A "x"', None), ("2", "C:\\B", "9")])


def test_scan_fails_on_unreadable_feed_file(folder, tmp_path):
    write_files(tmp_path, {"a.csv": "id\n1\n", "b.csv.gz": b"id\n2\n"})
    with pytest.raises(OSError, match="b.csv.gz"):
        scan_csv_tree(folder)


def test_restored_feed_files_round_trip(spark, folder, awkward):
    archive = Archive(spark, awkward)
    restore_feed_files(
        folder / "raw", archive.emp_files, archive.emp_rows, EMPLOYEE_FEED.columns
    )
    expected_df = EMPLOYEE_FEED.without_empty_values(archive.emp_rows).drop("line_no")
    assert to_multiset(
        scan_csv_tree(folder / "raw", EMPLOYEE_FEED.columns)
    ) == to_multiset(expected_df)


def test_batched_restore_matches_full_restore_without_extra_joins(
    spark, folder, tmp_path, awkward, no_broadcast
):
    def read_contents(name: str) -> dict[str, bytes]:
        files = (path for path in (tmp_path / name).rglob("*") if path.is_file())
        return {
            str(path.relative_to(tmp_path / name)): path.read_bytes() for path in files
        }

    archive = Archive(spark, awkward)
    restore_args = (archive.emp_files, archive.emp_rows, EMPLOYEE_FEED.columns)
    restore_feed_files(folder / "whole", *restore_args)
    full_contents = read_contents("whole")
    paths = sorted(full_contents)
    batch_col = F.when(F.col("file_path").isin(paths[:2]), 0).when(
        F.col("file_path").isin(paths[2:-1]), 2
    )
    restore_batch = restore_feed_in_batches(folder / "turns", *restore_args, batch_col)
    for batch_id, expected_paths in enumerate([paths[:2], paths[:2], paths[:-1]]):
        with executed_plans(spark) as plans:
            restore_batch(batch_id)
        assert read_contents("turns") == {
            path: full_contents[path] for path in expected_paths
        }
        assert len(plans) == 1 and "Join" not in plans[0]


def test_restored_deliveries_match_archived_manifest_and_rows(spark, folder, awkward):
    archive = Archive(spark, awkward)
    restore_deliveries(
        folder, archive.table("deliveries"), archive.table("delivery_lines")
    )
    archived = archive.deliveries
    restored = Deliveries.in_folder(folder)
    manifest_exprs = [
        "file_path",
        "is_empty",
        "readable",
        "header",
        "read_error IS NULL",
    ]
    assert to_multiset(restored.files.selectExpr(*manifest_exprs)) == to_multiset(
        archived.files.selectExpr(*manifest_exprs)
    )
    assert to_multiset(
        read_rows_by_header(restored, restored.files, ["file_path"])
    ) == to_multiset(read_rows_by_header(archived, archived.files, ["file_path"]))


def test_restore_preserves_line_order_and_line_endings(spark, folder, tmp_path):
    lines = [("a.gz", 7 * n, str(n)) for n in reversed(range(3000))]
    listing_df = table(
        spark,
        "file_path string, header_line string, crlf boolean, codec string",
        [("a.gz", "n", True, "gzip")],
    )
    restore_deliveries(folder, listing_df, table(spark, "delivery_lines", lines))
    assert gzip.decompress((tmp_path / "a.gz").read_bytes()).decode() == "".join(
        f"{n}\r\n" for n in ["n", *range(3000)]
    )


def test_restore_rejects_path_traversal(spark, folder, tmp_path):
    with pytest.raises(Exception, match="Not a path below the root"):
        restore_documents(
            folder / "root",
            table(spark, "file_path string, text string", [("../escaped", "x")]),
        )
    assert not (tmp_path / "escaped").exists()


def test_archiving_is_incremental_and_publishes_lookup_tables_first(
    spark, folder, tmp_path, monkeypatch
):
    published, original_rename = [], Folder.rename_to
    monkeypatch.setattr(
        Folder,
        "rename_to",
        lambda src, dst: (published.append(dst.name), original_rename(src, dst)),
    )
    write_files(
        tmp_path,
        {
            "raw/1/north/a.csv": "dob,emp_id\r\n\r\nx,1\r\n",
            "in/a.gz": "k\n1",
            "in/fake.gz": b"k\n2",
        },
    )
    assert archive_feed(spark, folder / "raw", folder / "archive")
    assert archive_deliveries(spark, folder / "in", folder / "archive")
    tables = [
        name.removesuffix(".parquet") for name in published if name.endswith(".parquet")
    ]
    assert tables == ["emp_files", "emp_rows", "delivery_lines", "deliveries"]

    write_files(tmp_path, {"raw/1/south/b.csv": "emp_id\n2\n"})
    assert archive_feed(spark, folder / "raw", folder / "archive")
    assert not archive_deliveries(spark, folder / "in", folder / "archive")
    archive = Archive(spark, folder / "archive")
    assert to_multiset(archive.emp_files.select("site", "crlf")) == to_multiset(
        [("north", True), ("south", False)]
    )
    assert to_multiset(
        archive.emp_rows.select("line_no", "emp_id", "dob")
    ) == to_multiset([(3, "1", "x"), (2, "2", None)])
    assert to_multiset(archive.manifest.select("file_path", "readable")) == to_multiset(
        [("a.gz", True), ("fake.gz", False)]
    )
    assert to_multiset(archive.deliveries.lines) == to_multiset([("a.gz", 2, "1")])


def test_archive_preserves_unknown_and_extra_columns(spark, folder, tmp_path):
    files = {
        "1/a/wide.csv": "EMP_ID,phone,emp_name,dob,email,room,Salary\n"
        '1,555,Ann,1990-01-01,a@x,"2,b",100\n2,,,,,,,extra\n',
        "1/a/narrow.csv": "dob,emp_id\r\n,3\r\n",
    }
    write_files(tmp_path / "raw", files)
    archive_feed(spark, folder / "raw", folder / "archive")
    archive = Archive(spark, folder / "archive")
    restore_feed_files(
        folder / "again",
        archive.emp_files,
        archive.table("emp_rows", complete=True),
        EMPLOYEE_FEED.columns,
    )
    assert {
        name: (tmp_path / "again" / name).read_bytes().decode() for name in files
    } == files


def test_truncated_gzip_retains_codec_and_is_diagnosed_as_damaged(
    spark, folder, tmp_path
):
    write_files(
        tmp_path / "in",
        {
            "beta_1.csv.gz": make_truncated_gzip("id,name,joined\n"),
            "beta_2.csv.gz": b"id\n",
        },
    )
    archive_deliveries(spark, folder / "in", folder / "archive")
    archive = Archive(spark, folder / "archive")
    diagnosed_df = diagnose_rejections(archive.deliveries, CONTRACTS).join(
        archive.table("deliveries"), "file_path"
    )
    assert to_multiset(
        diagnosed_df.select("file_path", "codec", "diagnosis")
    ) == to_multiset(
        [
            ("beta_1.csv.gz", "gzip", "damaged"),
            ("beta_2.csv.gz", "none", "suffix_contradicts_content"),
        ]
    )


def test_tasks_inherit_session_object_store_config():
    # These are dummy credentials.
    hadoop_conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.bucket.inbox.access.key": "for-inbox",
    }

    def get_conf_by_prefix(prefix: str) -> dict[str, str]:
        return {
            name.removeprefix(prefix): value
            for name, value in hadoop_conf.items()
            if name.startswith(prefix)
        }

    store = file_tasks.Store.configured(
        "s3a://inbox", "s3a://inbox/", get_conf_by_prefix
    )
    assert store.options == {
        "scheme": "http",
        "endpoint_override": "store.example:9000",
        "force_virtual_addressing": False,
        "access_key": "for-inbox",
        "secret_key": "made-up",
    }
    filesystem, path = file_tasks.FileAccess([store]).resolve("s3a://inbox/a b.csv")
    assert (filesystem.type_name, path) == (
        "s3",
        "inbox/a b.csv",
    ) and "made-up" not in repr(store)


def test_rejects_store_config_unsupported_by_tasks():
    with pytest.raises(ValueError, match="gs://inbox .* fs.gs.auth.type"):
        file_tasks.Store.configured(
            "gs://inbox",
            "gs://inbox/",
            lambda prefix: {"auth.type": "USER_CREDENTIALS"},
        )


def test_bulk_file_moves_run_on_executors(folder, tmp_path, monkeypatch):
    names = [f"day/part-{n}" for n in range(2 * storage.MAX_SERIAL_MOVES)]
    write_files(
        tmp_path, {**{f"from/{name}": name for name in names}, "to/day/earlier": ""}
    )
    monkeypatch.setattr(
        Folder,
        "rename_to",
        lambda src, dst: pytest.fail(f"{src} was moved outside the tasks"),
    )
    for _ in range(2):
        (folder / "from").move_contents_to(folder / "to")
    assert all((tmp_path / "to" / name).read_text() == name for name in names)
