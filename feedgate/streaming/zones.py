"""Continuous validation and curation, as two streaming queries with separate checkpoints.

Both use Spark's file sink, whose metadata log provides exactly-once output. Readers only see
files committed by the sink, so scheduled batch jobs must not write to the same folders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.functions.columns import named
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.sources.zones import stream_parquet
from feedgate.storage import Folder
from feedgate.streaming.runner import start


def start_validation(
    stream_df: DataFrame,
    processed: Folder,
    checkpoint: Folder,
    feed: Feed = EMPLOYEE_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Add validation flags to a stream and write every row to the processed zone."""
    flagged_df = feed.flag(
        feed.without_empty_values(stream_df.select(*map(named, feed.columns)))
    )
    return start(
        flagged_df.writeStream.format("parquet").option("path", processed.path),
        checkpoint,
        interval,
    )


def start_curation(
    processed: Folder,
    curated: Folder,
    checkpoint: Folder,
    processed_on: date | None = None,
    feed: Feed = EMPLOYEE_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid processed rows to the curated zone, partitioned by ``processed_on`` (default: the batch date)."""
    processed_df = stream_parquet(
        processed.spark, processed.pattern, feed.processed_schema
    )
    writer = feed.curate(
        processed_df, processed_on or F.current_date()
    ).writeStream.partitionBy(*PARTITION_COLUMNS)
    return start(
        writer.format("parquet").option("path", curated.path), checkpoint, interval
    )
