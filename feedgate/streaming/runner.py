"""Shared helpers for starting streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedgate.storage import Folder, scratch_scope, write_once


def start(
    writer: DataStreamWriter, checkpoint: Folder, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, e.g. ``"1 minute"``. If None, process available data and stop."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint.path).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: Folder,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. The checkpoint is stored under ``root``, alongside its output."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(process_batch)
    )
    return start(writer, root / "checkpoint", interval)


def batch_folder(table: Folder, batch_id: int) -> Folder:
    return table / f"batch-{batch_id:010d}"


def append_batch(
    df: DataFrame, table: Folder, batch_id: int, consume_on_replay: bool = False
) -> DataFrame:
    """Write a batch to an append-only Parquet table unless it already exists, then read it back.

    Stateful queries must set ``consume_on_replay``, because their state is only committed
    when the batch is evaluated.
    """
    folder = batch_folder(table, batch_id)
    if (
        not write_once(
            folder, lambda staging_folder: df.write.parquet(staging_folder.path)
        )
        and consume_on_replay
    ):
        df.write.format("noop").mode("append").save()
    return read_batches(folder, df.schema)


def read_batches(table: Folder, schema: StructType | str) -> DataFrame:
    """Read all rows written by ``append_batch``. The result is empty before the first batch."""
    table.create()
    return (
        table.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(table.pattern)
    )
