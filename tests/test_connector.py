"""Test jobs on a store that requires a Hadoop connector. The token, personal data and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import json
import shutil
import subprocess
from datetime import timedelta
from pathlib import Path

import pyspark
import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.sql import functions as F

from feedgate import storage
from feedgate.plans.salvage import describe_load, load_archives
from feedgate.plans.workflow import Zone, run_workflow
from feedgate.sources import connector, text_files
from feedgate.sources.csv_files import CsvTree
from feedgate.sources.file_tasks import ConnectorRequiredError, Store
from feedgate.sources.manifest import (
    FOLDER_COLUMN,
    ProbeDepth,
    list_files,
    create_paths_df,
    probe_files,
)
from feedgate.storage import CONNECTOR_SCHEMES, Folder, find_connector_stores
from tests.support import NOON, to_multiset, make_truncated_gzip, settings, write_files
from tests.test_intake import HEADER, ROW

VAULT = "vault://store"
MANY_ROWS = "".join(f"{n},Ann,\r\n" for n in range(3000))
EDGE_CASE_FILES = {
    "plain.csv": HEADER + ROW,
    "a b/[1]+%20.csv": "\ufeff\n \n" + HEADER + ROW,
    "a b/deep/er/still/rows.csv.gz": HEADER + ROW,
    "_folder/_hidden.csv": HEADER + ROW,
    "_folder/.hidden.gz": HEADER + ROW,
    "empty.csv": b"",
    "header.csv": HEADER,
    "false.gz": (HEADER + ROW).encode(),
    "plain.bz2": HEADER + MANY_ROWS,
    "packed.csv": gzip.compress((HEADER + MANY_ROWS).encode()),
    "cut.gz": make_truncated_gzip(HEADER),
    "large.csv": "\ufeff \r\nid,name,joined\r\n" + MANY_ROWS,
    "large_too.csv": "other\n" + MANY_ROWS,
    "large_blank.csv": HEADER + " \n" * 25_000,
    "large_late.csv": HEADER + "\n" * 25_000 + ROW,
}


@pytest.fixture(scope="module")
def vault_settings(spark, tmp_path_factory):
    if not shutil.which("javac"):
        pytest.skip("The connector of these tests needs a Java compiler")
    classes_dir = tmp_path_factory.mktemp("classes")
    jars_dir = Path(pyspark.__file__).parent / "jars"
    source = Path(__file__).with_name("VaultFileSystem.java")
    subprocess.run(
        ["javac", "-proc:none", "-cp", f"{jars_dir}/*", "-d", classes_dir, source],
        check=True,
    )
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    urls = spark.sparkContext._gateway.new_array(jvm.java.net.URL, 1)
    original_loader = hadoop_conf.getClassLoader()
    urls[0] = jvm.java.net.URL(f"{classes_dir.as_uri()}/")
    hadoop_conf.setClassLoader(jvm.java.net.URLClassLoader(urls, original_loader))
    with settings(
        spark, {"fs.vault.impl": "VaultFileSystem", "fs.vault.token": "made-up"}
    ):
        yield
    hadoop_conf.setClassLoader(original_loader)


@pytest.fixture
def vault(spark, vault_settings, tmp_path) -> Folder:
    """Return the same directory as the ``folder`` fixture, accessed through the vault connector."""
    return Folder.at(spark, f"{VAULT}{tmp_path}")


def test_uses_connector_only_for_unsupported_or_configured_schemes(
    spark, folder, vault
):
    assert find_connector_stores(spark, [folder.path, vault.path]) == [VAULT]
    with settings(spark, {CONNECTOR_SCHEMES: "hdfs, file"}):
        assert find_connector_stores(spark, [folder.path, vault.path]) == [
            "file:",
            VAULT,
        ]


@pytest.mark.parametrize(
    "setting",
    [{"proxy.host": "proxy.example"}, {"aws.credentials.provider": "org.example.Keys"}],
)
def test_unsupported_object_store_setting_requires_connector(setting):
    with pytest.raises(ConnectorRequiredError, match=next(iter(setting))):
        Store.configured("s3a://inbox", "s3a://inbox/", lambda prefix: setting)


def test_manifest_and_lines_match_across_stores(folder, vault, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MAX_BLOCK_BYTES", 1000)
    monkeypatch.setattr(connector, "WAVE_FILES", 8)
    write_files(tmp_path, EDGE_CASE_FILES)

    def read_tree(root: Folder) -> tuple:
        tree = CsvTree(root)
        manifest_df = tree.manifest()
        metadata_df = manifest_df.withColumn(
            "landed_at", F.date_trunc("second", "landed_at")
        )
        return to_multiset(
            metadata_df.drop("location", "file_no", "unpacked_in")
        ), to_multiset(tree.lines(manifest_df))

    metadata, lines = read_tree(vault)
    assert (
        (metadata, lines) == read_tree(folder)
        and len(metadata) == len(EDGE_CASE_FILES)
        and len(lines) > 9000
    )


@pytest.mark.parametrize("name", ["large.csv", "large.csv.gz"])
def test_header_probe_reads_only_start_of_large_file(spark, vault, tmp_path, name):
    content = (HEADER + ROW * 4_000_000).encode()
    write_files(
        tmp_path, {name: gzip.compress(content, 0) if name.endswith(".gz") else content}
    )
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "vault"
        )
    )
    initial_bytes_read = statistics.getLong("bytesRead")
    [file] = CsvTree(vault).manifest(ProbeDepth.HEADER).collect()
    assert file.header == ["id", "name", "joined"] and file.has_rows
    assert 0 < statistics.getLong("bytesRead") - initial_bytes_read < file.size / 100


def test_jvm_call_count_does_not_scale_with_file_count(
    spark, vault, tmp_path, monkeypatch
):
    calls = []
    original_send = ClientServerConnection.send_command
    monkeypatch.setattr(
        ClientServerConnection,
        "send_command",
        lambda self, command: (calls.append(command), original_send(self, command))[1],
    )

    def count_jvm_calls(n_files: int) -> int:
        write_files(
            tmp_path,
            {f"{n_files}/day/{n}.csv": HEADER + ROW * (n % 3) for n in range(n_files)},
        )
        missing_df = create_paths_df(
            spark, ["day", *(f"day/{n}.txt" for n in range(n_files))]
        )
        calls.clear()
        manifest_df = probe_files(
            vault / str(n_files), list_files(vault / str(n_files)).union(missing_df)
        )
        expected_sizes = {
            f"day/{n}.csv": len(HEADER + ROW * (n % 3)) for n in range(n_files)
        }
        assert (
            dict(manifest_df.filter("exists").select("file_path", "size").collect())
            == expected_sizes
        )
        # Exclude Py4J object-release commands, whose timing depends on Python garbage collection.
        return sum(not call.startswith("m\n") for call in calls)

    baseline_calls = count_jvm_calls(32)
    assert count_jvm_calls(1000) < baseline_calls + 500


def test_listing_prunes_excluded_folders(vault, tmp_path, monkeypatch):
    write_files(tmp_path, {"1/a/x.csv": "", "2/y.csv": "", "z.csv": ""})
    (tmp_path / "3").mkdir()
    listed, original_entries = [], Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda self, hidden: (listed.append(self.name), original_entries(self, hidden))[
            1
        ],
    )
    assert to_multiset(
        list_files(vault, folders=F.col(FOLDER_COLUMN) == "1")
    ) == to_multiset([("1/a/x.csv",)])
    assert listed == [vault.name, "1", "a"] and list_files(vault / "3").isEmpty()


def test_truncated_archive_recovery_matches_across_stores(folder, vault, tmp_path):
    write_files(
        tmp_path / "in",
        {"cut.gz": make_truncated_gzip(HEADER), "whole.gz": HEADER + ROW},
    )
    for name, root in (("direct", folder), ("connected", vault)):
        load_archives(root / "in", root / name)
    assert to_multiset(describe_load(vault / "connected")) == to_multiset(
        describe_load(folder / "direct")
    )


def test_workflow_runs_with_all_zones_and_scratch_space_in_connector_store(
    spark, vault, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SERIAL_MOVES", 0)
    monkeypatch.setattr(
        storage, "scratch_folder", lambda spark, label: (vault / "scratch").staging()
    )
    raw, processed, curated = (
        Zone(vault / name, f"{database}.{name}")
        for name in ("raw", "processed", "curated")
    )
    for hour, name in enumerate(["a.csv", "b.csv.gz"]):
        write_files(
            tmp_path,
            {
                f"raw/1/north/{name}": f"emp_id,emp_name,dob\n{hour},Ann,1990-01-01\n9,R2,\n"
            },
        )
        result_df = run_workflow(
            spark,
            raw,
            processed,
            vault / "progress",
            NOON + timedelta(hours=hour),
            curated,
        )
    assert to_multiset(result_df.select("employee_id")) == to_multiset([("0",), ("1",)])
