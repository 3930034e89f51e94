"""Validate raw CSV files into the processed zone. Every row is kept and gets a flag per check."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.functions.columns import named
from feedgate.sinks.bookmark import Bookmark, PendingRun
from feedgate.sinks.zones import run_folder_name, write_run_folder
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.csv_files import raw_zone_tree, merge_names
from feedgate.sources.manifest import list_files, probe_files
from feedgate.sources.rows import LINEAGE_COLUMNS, read_columns
from feedgate.storage import Folder, Location, scratch_scope

# Source columns that match are prefixed with "raw_" to avoid colliding with the lineage columns.
RESERVED_COLUMN_PATTERN = re.compile(
    f"(raw_)*({'|'.join(LINEAGE_COLUMNS)})", re.IGNORECASE
)


@scratch_scope()
def validate(
    spark: SparkSession,
    raw_table: str,
    output_root: Location,
    run_time: datetime,
    progress_root: Location | None = None,
    feed: Feed = EMPLOYEE_FEED,
    files: DataFrame | None = None,
    wave_files: int | None = None,
) -> Folder | None:
    """Flag the rows of the CSV files under ``raw_table``'s location and write them to a run folder.

    With ``progress_root`` the load is incremental: only unprocessed files are read. Returns the run
    folder, or None if there were no rows and nothing was written. Each file is scanned once and no row is
    shuffled. Every row is stored with its lineage: ``file_path``, and a ``line_no`` that increases within the file.

    A run processes a backlog of any size in batches of ``wave_files`` files, with a single commit.
    ``files`` is an optional precomputed manifest of all source files, or of only the new ones.
    """
    has_output = stage_validation(
        spark, raw_table, output_root, run_time, progress_root, feed, files, wave_files
    ).commit()
    return (
        Folder.at(spark, output_root) / run_folder_name(run_time)
        if has_output
        else None
    )


def stage_validation(
    spark: SparkSession,
    raw_table: str,
    output_root: Location,
    run_time: datetime,
    progress_root: Location | None = None,
    feed: Feed = EMPLOYEE_FEED,
    files: DataFrame | None = None,
    wave_files: int | None = None,
) -> PendingRun:
    """Run ``validate`` without committing, for callers that inspect the output before it is published."""
    tree = raw_zone_tree(CatalogTable(spark, raw_table).location())
    output = Folder.at(spark, output_root)
    bookmark = (
        Bookmark.resume(Folder.at(spark, progress_root), output)
        if progress_root
        else None
    )
    filter_new_files = bookmark.unseen if bookmark else lambda inputs: inputs
    files = (
        probe_files(tree.root, filter_new_files(list_files(tree.root)), tree.quoting)
        if files is None
        else filter_new_files(files)
    )
    contents = tree.inspect(files).require_readable()

    staged = output.staging()
    if contents.has_rows:
        if (output / run_folder_name(run_time)).exists():
            raise FileExistsError(f"{output} already holds a run of {run_time}")
        source_columns = {name.lower() for name in contents.columns}
        columns = merge_names(
            [name for name in feed.columns if name.lower() in source_columns],
            contents.columns,
        )
        output_columns = [
            f"raw_{name}" if RESERVED_COLUMN_PATTERN.fullmatch(name) else name
            for name in columns
        ]
        for batch in tree.waves(files, wave_files):
            rows = read_columns(tree, batch, columns, keep=LINEAGE_COLUMNS).toDF(
                *LINEAGE_COLUMNS, *output_columns
            )
            write_run_folder(
                feed.flag(rows.select(*map(named, output_columns), *LINEAGE_COLUMNS)),
                staged,
                run_time,
            )
    return PendingRun(staged, output, files if contents.has_files else None, bookmark)
