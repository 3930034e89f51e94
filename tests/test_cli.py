from __future__ import annotations

import json

from feedgate.cli import main
from tests.support import write_files
from tests.test_intake import CONTRACT_ENTRY


def run(spark, command: str) -> int:
    return main(command.split(), spark)


def test_runs_jobs_individually(spark, tmp_path, database):
    write_files(
        tmp_path, {"raw/1/a.csv": "emp_id,emp_name,dob\n1,Ann,1990-01-01\n2,R2,\n"}
    )
    commands = [
        f"discover raw --root {tmp_path}/raw --table {database}.raw",
        f"validate --raw-table {database}.raw --output {tmp_path}/processed --progress {tmp_path}/first",
        f"discover processed --root {tmp_path}/processed --table {database}.processed",
        f"curate --processed-table {database}.processed --output {tmp_path}/curated --run-time 2025-05-26",
        f"discover curated --root {tmp_path}/curated --table {database}.curated",
        f"compact --processed {tmp_path}/processed --output {tmp_path}/compacted",
    ]
    assert [run(spark, command) for command in commands] == [0] * len(commands)
    assert [
        (row.employee_id, row.age)
        for row in spark.table(f"{database}.curated").collect()
    ] == [("1", 35)]
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == 2


def test_runs_jobs_without_persistent_catalog(spark, tmp_path, database):
    write_files(tmp_path, {"raw/1/a.csv": "emp_id,emp_name,dob\n1,Ann,1990-01-01\n"})
    raw, processed, curated = (
        tmp_path / zone for zone in ("raw", "processed", "curated")
    )
    assert run(spark, f"validate --raw-table {database}.a --output {processed}") == 1
    assert (
        run(
            spark, f"validate --raw-table {database}.a --raw {raw} --output {processed}"
        )
        == 0
    )
    assert (
        run(
            spark,
            f"curate --processed-table {database}.b --processed {processed} --output {curated}",
        )
        == 0
    )
    assert spark.read.parquet(str(curated)).count() == 1


def test_runs_workflow_with_feed_definition(spark, tmp_path, database):
    feed = {
        "columns": ["tag"],
        "rules": [["tag", "char", "^A"]],
        "fields": [{"name": "asset", "source": "tag"}],
    }
    write_files(
        tmp_path, {"feed.json": json.dumps(feed), "raw/1/a.csv": "tag\nA1\nB2\n"}
    )
    path_args = " ".join(
        f"--{name} {tmp_path}/{name}"
        for name in ("raw", "processed", "curated", "progress")
    )
    assert (
        run(
            spark,
            f"workflow {path_args} --database {database} --feed {tmp_path}/feed.json",
        )
        == 0
    )
    assert [row.asset for row in spark.table(f"{database}.curated").collect()] == ["A1"]


def test_intake_rejection_fails_only_with_fail_on_reject_flag(spark, tmp_path, caplog):
    write_files(
        tmp_path, {"config": json.dumps([CONTRACT_ENTRY]), "input-root/alpha_1.csv": ""}
    )
    path_args = " ".join(
        f"--{name} {tmp_path}/{name}"
        for name in ("input-root", "config", "output", "error-log")
    )
    assert run(spark, f"intake alpha_1.csv {path_args}") == 0
    assert run(spark, f"intake alpha_1.csv {path_args} --fail-on-reject") == 1
    assert "File size is 0 bytes" in caplog.text


def test_runs_named_query(spark, tmp_path, awkward):
    assert (
        run(
            spark,
            f"query contract_coverage --archive {awkward} --output {tmp_path}/out",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_restore_and_archive_round_trip(spark, tmp_path, awkward):
    for kind in ("feed", "deliveries"):
        assert (
            run(spark, f"restore {kind} --archive {awkward} --root {tmp_path}/{kind}")
            == 0
        )
        assert (
            run(
                spark,
                f"archive {kind} --archive {tmp_path}/archive --root {tmp_path}/{kind}",
            )
            == 0
        )
    assert run(spark, f"restore feed --archive {awkward} --root {tmp_path}/feed") == 1
    for name in ("emp_files", "emp_rows", "deliveries"):
        counts = {
            spark.read.parquet(f"{root}/{name}.parquet").count()
            for root in (awkward, tmp_path / "archive")
        }
        assert len(counts) == 1


def test_recall_audit_and_reload_commands(spark, tmp_path, database):
    employee_files = {
        f"raw/1/{name}.csv": f"emp_id,emp_name,dob\n{name},Ann,1990-01-01\n"
        for name in "ab"
    }
    write_files(
        tmp_path,
        {
            **employee_files,
            "config": json.dumps([CONTRACT_ENTRY]),
            "input-root/alpha_1.csv": "ID;name;joined\n1;Ann",
        },
    )
    spark.sql("SELECT '1/a.csv' AS file_path, 'north' AS site").write.parquet(
        f"{tmp_path}/sites"
    )

    def format_path_args(*names: str) -> str:
        return " ".join(f"--{name} {tmp_path}/{name}" for name in names)

    zone_args = (
        f"{format_path_args('processed', 'curated', 'progress')} --database {database}"
    )
    commands = [
        f"workflow {format_path_args('raw')} {zone_args}",
        f"recall 1/a.csv {format_path_args('withdrawn')} {zone_args}",
        f"audit {format_path_args('raw', 'sites')} --output {tmp_path}/audited --table {database}.audited",
        f"reload {format_path_args('input-root', 'config', 'output')}",
    ]
    assert [run(spark, command) for command in commands] == [0] * len(commands)
    assert [
        row.employee_id for row in spark.table(f"{database}.curated").collect()
    ] == ["b"]
    assert dict(
        spark.table(f"{database}.audited").select("employee_id", "site").collect()
    ) == {"a": "north", "b": None}
    assert (
        spark.read.csv(f"{tmp_path}/output/rows/contract_1", header=True).first().name
        == "Ann"
    )
