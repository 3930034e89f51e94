"""Rebuild daily partitions of the curated table from archived rows, using the landing date as the processing date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.operators.skew import skew_aware_join
from feedgate.plans.discovery import publish_curated
from feedgate.sinks.swap import REPLACED, complete_pending_swaps
from feedgate.sinks.zones import append_by_day, list_day_partitions
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.deliveries import LANDED_ON, filter_by_landing_date
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.storage import Folder, Location

LINES_PER_BLOCK = 100_000


def backfill(
    rows_df: DataFrame,
    files_df: DataFrame,
    output_root: Location,
    table_name: str,
    first_day: date = date.min,
    last_day: date = date.max,
    feed: Feed = EMPLOYEE_FEED,
) -> DataFrame:
    """Overwrite the partitions from ``first_day`` to ``last_day``, then publish and return the table.

    Other partitions are unchanged. All new partitions are staged before any is swapped in, and a
    swap never appends, so the backfill is safe to rerun after a failure. The previous contents of
    each partition are kept under ``_replaced``.
    """
    spark = rows_df.sparkSession
    output_dir = Folder.at(spark, output_root)
    valid_df = get_valid_rows_in_date_range(
        rows_df, files_df, first_day, last_day, feed
    )
    # Rebalance by day to avoid small files. Large input files are split into blocks; AQE handles any remaining skew.
    block_id = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    rebalanced_df = valid_df.withColumn("_block", block_id).hint(
        "rebalance", "landing_day", "_block"
    )

    staging_dir = output_dir.staging()
    append_by_day(
        feed.curate(
            feed.flag(rebalanced_df), F.col("landing_day"), keep=LINEAGE_COLUMNS
        ),
        staging_dir,
    )
    complete_pending_swaps(output_dir)
    _replace_day_partitions(staging_dir, output_dir, first_day, last_day)
    staging_dir.discard()

    publish_curated(spark, output_dir, table_name, feed)
    return CatalogTable(spark, table_name).read()


def get_valid_rows_in_date_range(
    rows_df: DataFrame, files_df: DataFrame, first_day: date, last_day: date, feed: Feed
) -> DataFrame:
    """Return the valid rows that landed in the date range, with ``landing_day``. Other partitions are pruned."""
    bounds = (first_day.isoformat(), last_day.isoformat())
    landing_day = F.to_date("landed_at")
    if LANDED_ON in rows_df.columns:
        rows_df = filter_by_landing_date(rows_df, F.col(LANDED_ON).between(*bounds))
    file_dates_df = files_df.filter(landing_day.between(*bounds)).select(
        "file_path", landing_day.alias("landing_day")
    )
    return skew_aware_join(
        rows_df.filter(feed.is_valid()),
        file_dates_df,
        "file_path",
        spread_by=F.col("line_no"),
    )


def _replace_day_partitions(
    staging_dir: Folder, output_dir: Folder, first_day: date, last_day: date
) -> None:
    """Back up each daily partition and swap in the rebuilt one, or an empty folder if it has no rows."""
    days = {
        _parse_partition_date(values)
        for root in (output_dir, staging_dir)
        for values, _ in list_day_partitions(root)
    }
    for day in sorted(day for day in days if first_day <= day <= last_day):
        path = f"year={day.year}/month={day.month}/day={day.day}"
        (staging_dir / path).create()
        if (output_dir / path).exists():
            (output_dir / path).rename_to(
                output_dir / REPLACED / staging_dir.name / path
            )
        (staging_dir / path).rename_to(output_dir / path)


def _parse_partition_date(partition_values: dict[str, str]) -> date:
    return date(*(int(partition_values[column]) for column in PARTITION_COLUMNS))
