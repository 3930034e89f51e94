"""Streaming jobs for vendor deliveries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.contracts import Contracts
from feedgate.functions.dates import seconds_between
from feedgate.operators.gate import ACCEPTED, validate_files
from feedgate.operators.row_checks import RowChecks
from feedgate.operators.skew import skew_aware_join
from feedgate.plans.intake import MARKS, Annotation
from feedgate.sinks.vendor_output import append_error_log
from feedgate.sinks.versioned import VersionedTable
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.sources.zones import scan_run_folders
from feedgate.storage import Folder, materialize, write_once
from feedgate.streaming.runner import (
    append_batch,
    batch_folder,
    read_batches,
    start_foreach_batch,
)


class ContinuousIntake:
    """Ingests each delivery as it lands, without waiting for an intake request.

    Writes three tables under ``root``: ``rows`` (annotated rows of accepted files), ``error_log`` (one line
    per file) and ``files`` (one summary per file). Each gets one atomically written folder per batch, so
    replays are idempotent. A file never spans batches, so no other state is needed.
    """

    SCHEMA = (
        "file_path string, contract_id bigint, accepted boolean, rows_written bigint, incomplete_rows bigint, "
        "duplicate_rows boolean, duplicate_keys boolean"
    )

    def __init__(self, root: Folder, contracts: Contracts):
        self.root = root
        self.checks = RowChecks(contracts)

    def start(
        self,
        stream_df: DataFrame,
        load_deliveries: Callable[[DataFrame], Deliveries],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``load_deliveries`` returns the manifest and lines for a micro-batch of ``stream_df``."""
        return start_foreach_batch(
            stream_df,
            lambda df, batch_id: self._take_in(load_deliveries(df), batch_id),
            self.root,
            interval,
        )

    def read(self) -> DataFrame:
        return read_batches(self.root / "files", self.SCHEMA)

    def _take_in(self, deliveries: Deliveries, batch_id: int) -> None:
        contracts = self.checks.contracts
        is_accepted = F.col("outcome") == ACCEPTED
        files_df = materialize(
            validate_files(deliveries.files, contracts), "gated-files"
        )
        accepted_df = files_df.filter(is_accepted)
        annotation = Annotation.of(
            deliveries.narrowed_to(accepted_df), accepted_df, self.checks
        )

        append_batch(annotation.rows(LINEAGE_COLUMNS), self.root / "rows", batch_id)
        write_once(
            batch_folder(self.root / "error_log", batch_id),
            lambda folder: append_error_log(files_df, folder),
        )
        summaries_df = annotation.files.drop("contract_id").withColumnRenamed(
            "row_count", "rows_written"
        )
        outcomes_df = files_df.join(summaries_df, "file_path", "left").select(
            "file_path",
            "contract_id",
            is_accepted.alias("accepted"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("rows_written", "incomplete_rows")
            ),
            *(F.coalesce(name, F.lit(False)).alias(name) for name in MARKS),
        )
        append_batch(outcomes_df, self.root / "files", batch_id)


class PickupMonitor:
    """Tracks whether intake was requested within ``deadline`` of each delivery's landing time.

    Either stream can be arbitrarily late, which rules out a watermarked stream-stream join. Both are
    appended to an event log instead, and each batch recomputes only the deliveries it can affect. The
    log is partitioned by day, and a batch reads only the partitions within the deadline of its events.
    """

    SCHEMA = "file_path string, timely_requests bigint, wait_seconds bigint"
    EVENTS = "file_path string, at timestamp_ntz, request_id bigint"

    def __init__(self, root: Folder, deadline: timedelta = timedelta(hours=24)):
        self.root, self.deadline = root, deadline
        self.table = VersionedTable(root / "table", self._keep_fullest, self.SCHEMA)

    def start(
        self,
        deliveries_df: DataFrame,
        requests_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        landing_events_df = deliveries_df.select(
            "file_path", F.col("landed_at").alias("at")
        )
        request_events_df = requests_df.select(
            "file_path", F.col("requested_at").alias("at"), "request_id"
        )
        events_df = landing_events_df.unionByName(
            request_events_df, allowMissingColumns=True
        )
        return start_foreach_batch(events_df, self._update, self.root, interval)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("alert", F.col("timely_requests") == 0)

    def events_on(self, days: Iterable[date]) -> DataFrame:
        """Read the landing and request events for ``days`` without listing any other partition."""
        folders = [
            folder
            for day in days
            if (folder := self.root / "events" / f"day={day}").exists()
        ]
        return scan_run_folders(folders, self.EVENTS)

    def _log(self, events_df: DataFrame, batch_id: int) -> list[date]:
        """Idempotently append a batch to the event log's daily partitions and return the partition dates."""
        event_log = self.root / "events"
        staging_folder = (self.root / "events").staging()
        partitioned_df = events_df.withColumn("day", F.to_date("at")).hint(
            "rebalance", "day"
        )
        partitioned_df.write.partitionBy("day").parquet(staging_folder.path)
        partitions = staging_folder.subfolders()
        for partition in partitions:
            if not (
                target := batch_folder(event_log / partition.name, batch_id)
            ).exists():
                partition.rename_to(target)
        staging_folder.discard()
        return [
            date.fromisoformat(partition.name.removeprefix("day="))
            for partition in partitions
        ]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = materialize(batch_df, "new-events")
        days = self._log(new_events_df, batch_id)
        if not days:
            return
        day_offsets = range(-(-self.deadline // timedelta(days=1)) + 1)
        landing_days = {
            day - timedelta(days=offset) for day in days for offset in day_offsets
        }
        event_time = F.col("at")
        landed_at = F.col("landed_at")
        is_request = F.col("request_id").isNotNull()
        landings_df = (
            self.events_on(landing_days)
            .filter(~is_request)
            .select("file_path", event_time.alias("landed_at"))
        )
        landings_df = materialize(
            landings_df.join(
                new_events_df.select("file_path").distinct(), "file_path", "left_semi"
            ),
            "affected",
        )

        requests_df = self.events_on(
            {
                day + timedelta(days=offset)
                for day in landing_days
                for offset in day_offsets
            }
        ).filter(is_request)
        joined_df = skew_aware_join(
            requests_df, landings_df, "file_path", spread_by=F.col("request_id")
        )
        on_time_df = joined_df.filter(
            event_time.between(landed_at, landed_at + F.lit(self.deadline))
        )
        metrics_df = on_time_df.groupBy("file_path").agg(
            F.count_distinct("request_id").alias("timely_requests"),
            F.min(seconds_between(landed_at, event_time)).alias("wait_seconds"),
        )
        defaults_df = landings_df.select(
            "file_path", F.lit(0).cast("bigint").alias("timely_requests")
        )
        self.table.merge(
            metrics_df.unionByName(defaults_df, allowMissingColumns=True), batch_id
        )

    @staticmethod
    def _keep_fullest(metrics_df: DataFrame) -> DataFrame:
        """Keep each delivery's highest request count and shortest wait, which are current as requests are append-only."""
        return metrics_df.groupBy("file_path").agg(
            F.max("timely_requests").alias("timely_requests"),
            F.min("wait_seconds").alias("wait_seconds"),
        )
