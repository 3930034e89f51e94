"""Compact the processed zone's many small run folders into one table with fewer, larger files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from feedgate.sinks.swap import complete_pending_swaps, replace_entries
from feedgate.sources.zones import STREAM_LOG, scan_runs, list_zone_entries
from feedgate.storage import Folder, Location, write_once

DEFAULT_FILE_BYTES = 256 << 20


class RowCountMismatch(RuntimeError):
    """The compacted table's row count differs from the zone's, so it was not published."""


def compact_zone(
    spark: SparkSession,
    zone_root: Location,
    output_root: Location,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the zone into the new folder ``output_root`` with a unified schema and ``run_folder``, and return it.

    Output files are roughly ``target_file_bytes`` each. Adjacent inputs are coalesced without a shuffle,
    which also keeps each run's rows together. The source zone is unchanged.
    """
    zone = Folder.at(spark, zone_root)
    output_dir = Folder.at(spark, output_root)
    complete_pending_swaps(zone)
    df = scan_runs(zone, list(list_zone_entries(zone)) or [""])
    if not write_once(
        output_dir,
        lambda staging_dir: _write_compacted(df, staging_dir, target_file_bytes),
    ):
        raise FileExistsError(f"{output_dir} already exists")
    return spark.read.schema(df.schema).parquet(output_dir.pattern)


def compact_in_place(
    spark: SparkSession,
    zone_root: Location,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Replace all of the zone's folders and files with compacted files in its root.

    A failure neither loses nor duplicates rows: the next job that opens the zone completes the swap.
    Republish the zone afterwards. Its previous contents are kept under ``_replaced``.
    """
    zone = Folder.at(spark, zone_root)
    if (zone / STREAM_LOG).exists():
        raise ValueError(
            f"{zone} belongs to a stream, whose log would not know the new files"
        )
    complete_pending_swaps(zone)
    if names := list(list_zone_entries(zone)):
        replace_entries(
            zone,
            names,
            lambda staging_dir: _write_compacted(
                scan_runs(zone, names), staging_dir, target_file_bytes
            ),
        )


def _write_compacted(
    df: DataFrame, staging_dir: Folder, target_file_bytes: int
) -> None:
    input_bytes = int(
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .computeStats()
        .sizeInBytes()
    )
    row_count = df.count()
    file_count = max(math.ceil(input_bytes / target_file_bytes), 1)
    # coalesce cannot split a large input, so maxRecordsPerFile does that. The limit includes
    # headroom so that slightly oversized tasks do not write a tiny second file.
    rows_per_file = math.ceil(1.25 * row_count / file_count)
    df.coalesce(file_count).write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir.path
    )
    written_count = (
        df.sparkSession.read.schema(df.schema).parquet(staging_dir.pattern).count()
    )
    if written_count != row_count:
        raise RowCountMismatch(
            f"The zone has {row_count} rows, but {written_count} were written"
        )
