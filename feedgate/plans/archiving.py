"""Archive landed files as tables for downstream reports, merges and streams.

Runs are incremental and append only files not yet archived. Streams consume ``emp_rows`` and
``deliveries`` and use the other two tables as lookups, so the lookups are published first. Rows and
lines are partitioned by landing date, so that batches and backfills read only the dates they need.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.functions.columns import find_positions
from feedgate.functions.csv import is_blank, split_fields
from feedgate.functions.dates import timestamp_literal
from feedgate.functions.text import empty_as_null
from feedgate.sinks.bookmark import Bookmark, PendingRun
from feedgate.sources.csv_files import CsvTree, raw_zone_tree
from feedgate.sources.deliveries import LANDED_ON
from feedgate.sources.manifest import list_files, probe_files
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.storage import Folder, Location, scratch_scope

PROGRESS_FOLDER = "_progress"

Tables = dict[str, DataFrame]


def archive_feed(
    spark: SparkSession, raw_root: Location, archive_root: Location
) -> bool:
    """Append new employee files to ``emp_files`` and ``emp_rows``, and return whether any were found.

    Paths are ``<feed date>/<site>/...``. A file's landing time is when this job first discovers it. Fields
    in columns unknown to the feed, and extra fields beyond the header, are kept in order in ``other_values``.
    """
    tree = raw_zone_tree(Folder.at(spark, raw_root))
    now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None))

    def build_tables(files_df: DataFrame) -> Tables:
        tree.inspect(files_df).require_readable()
        metadata_df = files_df.select(
            "file_path",
            F.regexp_extract("file_path", "^[^/]*/([^/]*)/", 1).alias("site"),
            now.alias("landed_at"),
            F.col("landed_at").alias("modified_at"),
            F.col("header").alias("header_names"),
            "crlf",
        )
        positions = find_positions(
            F.transform("header", lambda name: F.lower(name)),
            F.lit(list(EMPLOYEE_FEED.columns)),
        )
        positions_df = files_df.withColumn("positions", positions)
        line = F.col("line_text")
        lines_df = tree.lines(positions_df, ["file_path", "positions"])
        rows_df = (
            lines_df.filter(~is_blank(line))
            .withColumn("fields", split_fields(line, tree.quoting))
            .select(
                *LINEAGE_COLUMNS,
                *(
                    empty_as_null(F.get("fields", F.col("positions")[i])).alias(name)
                    for i, name in enumerate(EMPLOYEE_FEED.columns)
                ),
                F.filter(
                    "fields", lambda _, i: ~F.array_contains("positions", i)
                ).alias("other_values"),
                F.to_date(now).alias(LANDED_ON),
            )
        )
        return {
            "emp_rows": rows_df.withColumn(
                "other_values", F.transform("other_values", empty_as_null)
            ),
            "emp_files": metadata_df,
        }

    return _archive_new_files(
        tree, Folder.at(spark, archive_root), "emp_files", build_tables
    )


def archive_deliveries(
    spark: SparkSession, inbox: Location, archive_root: Location
) -> bool:
    """Append new vendor files to ``deliveries`` and ``delivery_lines``, and return whether any were found.

    An unreadable file is recorded with its detected ``codec`` and its ``read_error``, but no lines.
    """
    tree = CsvTree(Folder.at(spark, inbox))

    def build_tables(files_df: DataFrame) -> Tables:
        files_df = files_df.withColumn(LANDED_ON, F.to_date("landed_at"))
        header_line = F.when(
            ~F.col("is_empty"), F.coalesce("header_line", F.lit(""))
        ).alias("header_line")
        metadata_df = files_df.select(
            "file_path", "landed_at", "codec", header_line, "crlf", "read_error"
        )
        return {
            "delivery_lines": tree.lines(files_df, ["file_path", LANDED_ON]),
            "deliveries": metadata_df,
        }

    return _archive_new_files(
        tree, Folder.at(spark, archive_root), "delivery_lines", build_tables
    )


@scratch_scope()
def _archive_new_files(
    tree: CsvTree, archive: Folder, first: str, tables: Callable[[DataFrame], Tables]
) -> bool:
    publish = partial(Folder.move_contents_to, first=f"{first}.parquet")
    bookmark = Bookmark.resume(archive / PROGRESS_FOLDER / first, archive, publish)
    new_files_df = probe_files(
        tree.root, bookmark.unseen(list_files(tree.root)), tree.quoting
    )
    if new_files_df.isEmpty():
        return False
    staging_dir = archive.staging()
    for name, df in (
        table
        for batch_df in tree.waves(new_files_df)
        for table in tables(batch_df).items()
    ):
        # Keep an unpartitioned table unpartitioned, or Spark would ignore its existing files.
        is_partitioned = LANDED_ON in df.columns and not (
            archive / f"{name}.parquet"
        ).holds("*.parquet")
        df.write.mode("append").partitionBy(*[LANDED_ON] * is_partitioned).parquet(
            (staging_dir / f"{name}.parquet").path
        )
    return PendingRun(staging_dir, archive, new_files_df, bookmark, publish).commit()
