"""Tables maintained from a stream of employee rows. A row's file must be in ``files`` when the row arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.functions.columns import named, quoted
from feedgate.functions.text import empty_as_null
from feedgate.operators.employees import (
    RECORD_VALUES,
    counts_by_file,
    get_records_with_landing_time,
    latest_by_arrival,
)
from feedgate.session import by_default
from feedgate.sinks.versioned import VersionedTable
from feedgate.storage import Folder
from feedgate.streaming.runner import append_batch, read_batches, start_foreach_batch

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Called for every micro-batch to pick up newly landed files.
FilesTable = Callable[[], DataFrame]


class QualityWindows:
    """Counts failed data quality checks per site and landing-time window.

    The stored table is the only state. There is no watermark, so late rows are always counted.
    """

    COUNTS = ("row_count", "bad_names", "bad_dates", "valid_rows")
    SCHEMA = "site string, window_start timestamp_ntz, " + ", ".join(
        f"{name} bigint" for name in COUNTS
    )

    def __init__(self, root: Folder, window: str = "6 hours"):
        self.root, self.window = root, window
        self.table = VersionedTable(root / "table", self._add_up, self.SCHEMA)

    def start(
        self, stream_df: DataFrame, files: FilesTable, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = counts_by_file(batch_df).withColumn(
                "bad_names", F.col("bad_names") + F.col("blank_names")
            )
            window_start = F.window("landed_at", self.window).start.alias(
                "window_start"
            )
            self.table.merge(
                counts_df.join(files(), "file_path").select(
                    "site", window_start, *self.COUNTS
                ),
                batch_id,
            )

        return start_foreach_batch(
            stream_df.select("file_path", "emp_name", "dob"),
            process_batch,
            self.root,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("site", "window_start").agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )


class LatestRecords:
    """Maintains the latest valid record per employee. Ordering comes from the data, not from processing order."""

    SCHEMA = (
        "employee_id string, landed_at timestamp_ntz, file_path string, line_no bigint, "
        "employee_name string, date_of_birth date, salary double, rows_seen bigint"
    )

    def __init__(self, root: Folder):
        self.root = root
        self.table = VersionedTable(root / "table", self._keep_last, self.SCHEMA)

    def start(
        self, stream_df: DataFrame, files: FilesTable, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(
                get_records_with_landing_time(batch_df, files()).withColumn(
                    "rows_seen", F.lit(1).cast("bigint")
                ),
                batch_id,
            )

        return start_foreach_batch(stream_df, process_batch, self.root, interval)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "employee_id", *RECORD_VALUES, "landed_at", "rows_seen"
        )

    @staticmethod
    def _keep_last(records_df: DataFrame) -> DataFrame:
        latest_df = records_df.groupBy("employee_id").agg(
            latest_by_arrival(*RECORD_VALUES).alias("last"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        return latest_df.select("employee_id", "last.*", "rows_seen")


class DistinctRecords:
    """Deduplicates a stream on the string ``columns``, appending each combination when it is first seen.

    State never expires, so it is kept on disk in RocksDB unless the session configures another state
    store provider. An aggregation is used instead of ``dropDuplicates`` because partial aggregation
    before the shuffle avoids sending every duplicate of a record to a single task.
    """

    def __init__(self, root: Folder, columns: Sequence[str]):
        self.root, self.columns = root, columns

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
        key_columns = [empty_as_null(named(name)).alias(name) for name in self.columns]
        timestamped_df = stream_df.select(
            *key_columns, F.current_timestamp().alias("_seen")
        )
        seen_df = timestamped_df.groupBy(*map(named, self.columns)).agg(
            F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_records_df = batch_df.filter("_first_seen = _last_seen").select(
                *map(named, self.columns)
            )
            append_batch(
                new_records_df, self.root / "table", batch_id, consume_on_replay=True
            )

        # A streaming query copies the session config when it starts.
        with by_default(
            stream_df.sparkSession, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
        ):
            return start_foreach_batch(seen_df, process_batch, self.root, interval)

    def read(self) -> DataFrame:
        return read_batches(
            self.root / "table",
            ", ".join(f"{quoted(name)} string" for name in self.columns),
        )
