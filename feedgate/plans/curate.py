"""Curate the processed zone's valid rows into a typed table partitioned by processing date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.sinks.bookmark import Bookmark, PendingRun
from feedgate.sinks.published import PublishedPartitions
from feedgate.sinks.swap import complete_pending_swaps
from feedgate.sinks.zones import append_by_day
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.manifest import create_paths_df
from feedgate.sources.rows import LINEAGE_COLUMNS, LINEAGE_SCHEMA
from feedgate.sources.zones import RUN_COLUMN, scan_runs, list_zone_entries
from feedgate.storage import Folder, Location, collect_at_most

MAX_RUNS = 1_000_000


def curate(
    spark: SparkSession,
    processed_table: str,
    output_root: Location,
    processing_date: date,
    progress_root: Location | None = None,
    feed: Feed = EMPLOYEE_FEED,
    keep: Sequence[str] = (),
    curated_table: str | None = None,
) -> bool:
    """Append the valid rows of the zone registered as ``processed_table`` to the ``processing_date`` partition.

    With ``progress_root`` the load is incremental: runs already consumed are skipped, even after
    compaction. Returns whether any rows were written.
    Lineage columns are preserved, and ``keep`` can also retain ``run_folder`` or raw columns. Filters on the
    validation flags are pushed down to the scan, and there is no shuffle. If the output is published as
    ``curated_table``, the append is atomic for readers of that table, even when the partition already has rows.
    """
    args = (
        spark,
        processed_table,
        output_root,
        processing_date,
        progress_root,
        feed,
        keep,
        curated_table,
    )
    return stage_curation(*args).commit()


def stage_curation(
    spark: SparkSession,
    processed_table: str,
    output_root: Location,
    processing_date: date,
    progress_root: Location | None = None,
    feed: Feed = EMPLOYEE_FEED,
    keep: Sequence[str] = (),
    curated_table: str | None = None,
) -> PendingRun:
    """Stage the output of ``curate`` without committing, so that callers can inspect it before publishing."""
    zone = CatalogTable(spark, processed_table).location()
    output_dir = Folder.at(spark, output_root)
    publish = PublishedPartitions(
        CatalogTable(spark, curated_table) if curated_table else None
    ).add
    bookmark = (
        Bookmark.resume(Folder.at(spark, progress_root), output_dir, publish)
        if progress_root
        else None
    )
    for folder in (zone, output_dir):
        complete_pending_swaps(folder)

    def filter_unconsumed(names: list[str]) -> list[str]:
        if not bookmark or not names:
            return names
        return [
            row[0]
            for row in collect_at_most(
                bookmark.unseen(create_paths_df(spark, names)), MAX_RUNS, "new runs"
            )
        ]

    entries = list_zone_entries(zone)
    staging_dir = output_dir.staging()
    new_names = filter_unconsumed(list(entries))
    if not new_names:
        return PendingRun(staging_dir, output_dir, None, bookmark)
    processed_df = scan_runs(
        zone, new_names, f"{feed.processed_schema}, {LINEAGE_SCHEMA}"
    )
    if bookmark and (root_files := [name for name in new_names if not entries[name]]):
        # A new file in the root may contain runs that were already consumed before compaction.
        compacted_runs_df = (
            scan_runs(zone, root_files, feed.processed_schema)
            .select(RUN_COLUMN)
            .distinct()
        )
        new_runs = filter_unconsumed(
            [
                row[0]
                for row in collect_at_most(
                    compacted_runs_df, MAX_RUNS, "compacted runs"
                )
            ]
        )
        new_names = sorted({*new_names, *new_runs})
        processed_df = processed_df.filter(F.col(RUN_COLUMN).isin(new_names))
    append_by_day(
        feed.curate(
            processed_df,
            processing_date,
            list(dict.fromkeys([*keep, *LINEAGE_COLUMNS])),
        ),
        staging_dir,
    )
    return PendingRun(
        staging_dir, output_dir, create_paths_df(spark, new_names), bookmark, publish
    )
