"""Streaming tests with out-of-order input, a restart between batches, and a replay of an already written batch.

The final tables must match the equivalent batch SQL over the full input.
"""

from __future__ import annotations

import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.queries import PROCESSING_DATE, load_equivalent_sql
from feedgate.sources.archive import Archive
from feedgate.streaming.employees import DistinctRecords, LatestRecords, QualityWindows
from feedgate.streaming.vendors import PickupMonitor
from feedgate.streaming.zones import start_curation, start_validation
from tests.support import assert_matches_sql

NUM_BATCHES = 3


@pytest.fixture
def archive(spark, awkward):
    return Archive(spark, awkward)


@pytest.fixture
def arriving(spark, tmp_path):
    return Archive(spark, str(tmp_path / "arriving"))


@pytest.fixture
def in_waves(awkward, tmp_path):
    def run_in_batches(run_job, *table_names: str) -> None:
        for batch_index in range(NUM_BATCHES):
            for name in table_names:
                arrow_table = pq.read_table(Path(awkward) / f"{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(arrow_table.num_rows), arrow_table.num_rows
                )
                (tmp_path / f"arriving/{name}.parquet").mkdir(
                    parents=True, exist_ok=True
                )
                pq.write_table(
                    arrow_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
                    tmp_path / f"arriving/{name}.parquet/{batch_index}.parquet",
                )
            run_job()
            if batch_index == 1:
                delete_last_commits(tmp_path)

    return run_in_batches


def delete_last_commits(root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in root.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_validation_and_curation_match_batch_sql(
    spark, folder, arriving, in_waves, awkward
):
    def run_pipeline():
        start_validation(
            arriving.stream("emp_rows"), folder / "processed", folder / "first"
        ).awaitTermination()
        start_curation(
            folder / "processed", folder / "curated", folder / "second", PROCESSING_DATE
        ).awaitTermination()

    in_waves(run_pipeline, "emp_rows")
    for zone in ("processed", "curated"):
        assert_matches_sql(
            spark.read.parquet((folder / zone).path),
            load_equivalent_sql(f"{zone}_employees"),
            awkward,
        )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (QualityWindows, "stream_quality_windows"),
        (LatestRecords, "stream_employee_upsert"),
    ],
)
def test_merged_employee_tables_match_batch_sql(
    folder, archive, arriving, in_waves, awkward, job_type, sql
):
    job = job_type(folder / "job")
    in_waves(
        lambda: job.start(
            arriving.stream("emp_rows"), lambda: archive.emp_files
        ).awaitTermination(),
        "emp_rows",
    )
    assert_matches_sql(job.read(), load_equivalent_sql(sql), awkward)


def test_distinct_records_match_batch_sql(folder, arriving, in_waves, awkward):
    job = DistinctRecords(folder / "job", ["emp_id", "salary"])
    in_waves(
        lambda: job.start(arriving.stream("emp_rows")).awaitTermination(), "emp_rows"
    )
    sql = "SELECT DISTINCT nullif(emp_id, '') AS emp_id, nullif(salary, '') AS salary FROM emp_rows"
    assert_matches_sql(job.read(), sql, awkward)
    assert (
        "RocksDB"
        in Path(
            (folder / "job/checkpoint/offsets/0").path.removeprefix("file:")
        ).read_text()
    )


def test_pickup_monitor_matches_batch_sql(folder, arriving, in_waves, awkward):
    job = PickupMonitor(folder / "job")
    table_names = "deliveries", "intake_requests"
    in_waves(
        lambda: job.start(*map(arriving.stream, table_names)).awaitTermination(),
        *table_names,
    )
    assert_matches_sql(
        job.read(), load_equivalent_sql("stream_unrequested_deliveries"), awkward
    )


def test_query_with_trigger_interval_stays_active(folder, arriving, awkward, tmp_path):
    landing_dir = tmp_path / "arriving/emp_rows.parquet"
    landing_dir.mkdir(parents=True)
    job = DistinctRecords(folder / "job", EMPLOYEE_FEED.columns)
    query = job.start(arriving.stream("emp_rows"), interval="1 second")
    try:
        for name in ("first", "again"):
            shutil.copy(Path(awkward) / "emp_rows.parquet", tmp_path / name)
            (tmp_path / name).rename(landing_dir / f"{name}.parquet")
            time.sleep(1)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        job.read(), load_equivalent_sql("stream_drop_repeated_rows"), awkward
    )
