"""Read files through the session's Hadoop connector when tasks cannot access their store directly.

These stores use a scheme or credentials that only a Hadoop class supports. Spark's file sources read the bytes
across the cluster and pass them to the task functions that would otherwise open the files, so validation results
and rows do not depend on the store. The driver looks up names and sizes, one batch (wave) of files at a time.

A file source cannot stop after a file's first bytes, so the driver also reads the head of each large file. A compressed
file reaches its task whole and still compressed. One larger than ``spark.sql.sources.binaryFile.maxLength`` fails the job.
"""

from __future__ import annotations

import io
import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.sources import text_files
from feedgate.sources.file_tasks import (
    ENTRY_SCHEMA,
    Batches,
    FileAccess,
    PrefetchedFiles,
)
from feedgate.storage import (
    STORE_PATTERN,
    Folder,
    find_connector_stores,
    build_file_access,
    file_statuses,
    materialize,
    scratch_table,
)

WAVE_FILES = 100_000
LOOKUP_THREADS = 16
STATUS = pa.struct({"size": pa.int64(), "modified_micros": pa.int64()})

TaskFunction = Callable[[FileAccess, Batches], Batches]


def map_files(
    files: DataFrame,
    roots: Sequence[str],
    step: TaskFunction,
    schema: StructType | str,
    openings: bool = False,
) -> DataFrame:
    """Apply the task function ``step`` to the rows of ``files``. Each ``location`` must be in a store of ``roots``.

    Set ``openings`` if ``step`` reads only the first lines of each file.
    """
    batch_dfs = map_files_in_batches(files, roots, step, schema, openings)
    return reduce(
        DataFrame.union,
        (materialize(df, "connector-wave") for df in batch_dfs),
        next(batch_dfs),
    )


def map_files_in_batches(
    files: DataFrame,
    roots: Sequence[str],
    step: TaskFunction,
    schema: StructType | str,
    openings: bool = False,
) -> Iterator[DataFrame]:
    """Like ``map_files``, but yield the results for directly accessible files, then for each connector batch."""
    spark = files.sparkSession
    connector_stores = find_connector_stores(spark, roots)
    access = build_file_access(
        spark,
        [root for root in roots if Folder(spark, root).store not in connector_stores],
    )
    needs_connector = (
        F.regexp_extract("location", STORE_PATTERN, 0)
        .isin(connector_stores)
        .eqNullSafe(True)
    )
    yield (files.where(~needs_connector) if connector_stores else files).mapInArrow(
        partial(step, access), schema
    )
    if connector_stores:
        for rows in _batched(files.where(needs_connector).toLocalIterator()):
            batch = pa.Table.from_pylist(
                [row.asDict() for row in rows], to_arrow_schema(files.schema)
            )
            yield _map_file_batch(spark, batch, step, schema, openings)


def list_through_connector(
    root: Folder, keep_top: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recursively list each ``file_path`` under ``root``, using ``keep_top`` to filter the top-level entries."""
    spark = root.spark
    table = scratch_table(root.spark, "listing")
    top_entries = [
        dict(zip(ENTRY_SCHEMA.names, entry, strict=True))
        for entry in root.entries(hidden=True)
    ]
    selected_entries = keep_top(
        spark.createDataFrame(pa.Table.from_pylist(top_entries, ENTRY_SCHEMA))
    ).collect()
    table.create()
    with ThreadPoolExecutor(LOOKUP_THREADS) as pool:
        for batch in _batched(_walk_files(root, selected_entries, pool)):
            spark.createDataFrame(pa.table({"file_path": batch})).write.mode(
                "append"
            ).parquet(table.path)
    return spark.read.schema("file_path string").parquet(table.pattern)


def _walk_files(
    root: Folder, entries: Sequence[tuple[str, bool]], pool: ThreadPoolExecutor
) -> Iterator[str]:
    """Yield file paths depth-first, listing a few folders at a time to limit memory use."""

    def list_entries(folder: str) -> list[tuple[str, bool]]:
        return [
            (f"{folder}/{name}", is_folder)
            for name, is_folder in (root / folder).entries(hidden=True)
        ]

    yield from (path for path, is_folder in entries if not is_folder)
    for folders in _batched(
        (path for path, is_folder in entries if is_folder), LOOKUP_THREADS
    ):
        yield from _walk_files(
            root,
            list(itertools.chain.from_iterable(pool.map(list_entries, folders))),
            pool,
        )


def _batched(items: Iterable, size: int | None = None) -> Iterator[list]:
    items = iter(items)
    while batch := list(itertools.islice(items, size or WAVE_FILES)):
        yield batch


def _map_file_batch(
    spark: SparkSession,
    wave: pa.Table,
    step: TaskFunction,
    schema: StructType | str,
    openings: bool,
) -> DataFrame:
    locations = wave["location"].to_pylist()
    with ThreadPoolExecutor(LOOKUP_THREADS) as pool:
        chunks = _batched(locations, math.ceil(len(locations) / LOOKUP_THREADS))
        raw_statuses = itertools.chain.from_iterable(
            pool.map(partial(file_statuses, spark), chunks)
        )
        statuses = pa.array(map(_as_status, raw_statuses), STATUS)
        sizes = statuses.field("size").fill_null(0).to_numpy()
        on_driver = openings & (sizes > text_files.max_block_bytes(spark))
        file_results = pool.map(
            lambda file: list(step(_DriverFileAccess(spark), [file])),
            wave.filter(on_driver).to_batches(1),
        )
        driver_batches = list(itertools.chain.from_iterable(file_results))
    dfs = (
        [spark.createDataFrame(pa.Table.from_batches(driver_batches).combine_chunks())]
        if driver_batches
        else []
    )
    if not on_driver.all():
        prefetched_df = _with_contents(
            spark, wave.append_column("status", statuses).filter(~on_driver)
        )
        dfs.append(prefetched_df.mapInArrow(partial(PrefetchedFiles.run, step), schema))
    return reduce(DataFrame.union, dfs)


def _as_status(found: tuple[int, int] | None) -> dict:
    return {"size": found[0], "modified_micros": 1000 * found[1]} if found else {}


def _with_contents(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Add each file's ``content``. The file metadata is broadcast to avoid shuffling the contents."""
    scratch_folder = scratch_table(spark, "renamed")
    sizes = [status["size"] for status in files["status"].to_pylist()]
    sources = [
        (
            _ensure_visible_to_spark(Folder(spark, location), scratch_folder).path
            if size
            else None
        )
        for location, size in zip(files["location"].to_pylist(), sizes, strict=True)
    ]
    metadata_df = spark.createDataFrame(
        files.append_column("source", pa.array(sources, pa.string()))
    )
    prefetched_df = metadata_df.where("source IS NULL").withColumn(
        "content", F.lit(None).cast("binary")
    )
    if size_by_path := {
        source: size for source, size in zip(sources, sizes, strict=True) if size
    }:
        binary_df = text_files.scan_files(
            spark,
            size_by_path,
            "binaryFile",
            {},
            **text_files.whole_file_scan_settings(spark, size_by_path),
        )
        contents_df = binary_df.select(F.col("location").alias("source"), "content")
        prefetched_df = prefetched_df.unionByName(
            contents_df.join(F.broadcast(metadata_df), "source")
        )
    return prefetched_df.drop("source")


def _ensure_visible_to_spark(file: Folder, scratch_folder: Folder) -> Folder:
    """Return ``file``, or a renamed copy in ``scratch_folder`` if Spark's file sources would skip its name."""
    is_skipped = (
        file.name.startswith(("_", "."))
        or ":" in file.name
        or file.name.endswith("._COPYING_")
    )
    return file.copy_to(scratch_folder / uuid.uuid4().hex) if is_skipped else file


class _DriverFileAccess(FileAccess):
    """Driver-side file access for task functions that read only a small part of each file."""

    def __init__(self, spark: SparkSession):
        super().__init__([])
        self.spark = spark

    def status(self, location: str) -> dict:
        return _as_status(Folder(self.spark, location).file_status())

    def open(self, location: str) -> io.BufferedReader:
        return Folder(self.spark, location).open_file()
