"""Roll back files sent in error from a workflow's zones, using row-level lineage."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.operators.employees import ARRIVAL_ORDER, RECORD_VALUES
from feedgate.operators.flags import filter_valid
from feedgate.operators.skew import skew_aware_join
from feedgate.plans.revalidate import read_curated
from feedgate.plans.workflow import VALIDATED
from feedgate.sinks.bookmark import Bookmark
from feedgate.sinks.parts import PART_COLUMN, ParquetPartFiles
from feedgate.sinks.swap import complete_pending_swaps, replace_entries
from feedgate.sinks.versioned import VersionedTable
from feedgate.sources.rows import LINEAGE_SCHEMA
from feedgate.sources.zones import require_lineage, scan_run_folders
from feedgate.storage import Folder, materialize, scratch_scope


@dataclass(frozen=True)
class CurrentRecords:
    """A ``table`` of each employee's latest valid row and its ``source_file``, falling back to their ``master`` row.

    ``arrivals`` has the ``file_path`` and ``landed_at`` of each file. Files missing from it are treated as the oldest.
    """

    table: VersionedTable
    arrivals: DataFrame
    master: DataFrame

    def rebuild(self, curated: Folder) -> None:
        require_lineage(curated)
        self.table.replace(
            self._latest(read_curated(curated, EMPLOYEE_FEED), self.master)
        )

    def revert(self, curated: Folder, recalled: DataFrame) -> None:
        """Recompute only the employees whose current record came from a ``recalled`` file."""
        records = self.table.read()
        source_files = recalled.select(F.col("file_path").alias("source_file"))
        affected_ids = materialize(
            skew_aware_join(records, source_files, "source_file", "left_semi").select(
                "employee_id"
            ),
            "reverted-ids",
        )
        if not affected_ids.isEmpty():
            rows = skew_aware_join(
                read_curated(curated, EMPLOYEE_FEED),
                affected_ids,
                "employee_id",
                "left_semi",
                F.col("line_no"),
            )
            reverted = self._latest(
                rows, self.master.join(affected_ids, "employee_id", "left_semi")
            )
            self.table.replace(
                records.join(affected_ids, "employee_id", "left_anti").unionByName(
                    reverted
                )
            )

    def _latest(self, rows: DataFrame, master: DataFrame) -> DataFrame:
        arrivals = self.arrivals.select("file_path", "landed_at")
        timestamped = skew_aware_join(
            rows.filter(F.col("employee_id") != ""),
            arrivals,
            "file_path",
            "left",
            F.col("line_no"),
        )
        # Master rows have null arrival columns, so they sort before all feed rows.
        records = timestamped.unionByName(
            master.select("employee_id", *RECORD_VALUES), allowMissingColumns=True
        )
        latest = records.groupBy("employee_id").agg(
            F.max(F.struct(*ARRIVAL_ORDER, *RECORD_VALUES)).alias("last")
        )
        value_columns = [f"last.{name}" for name in RECORD_VALUES]
        return latest.select(
            "employee_id", *value_columns, F.col("last.file_path").alias("source_file")
        )


@scratch_scope()
def recall_files(
    files: DataFrame,
    processed: Folder,
    curated: Folder,
    withdrawn: Folder,
    progress_root: Folder,
    current: CurrentRecords | None = None,
) -> None:
    """Roll back the zones and the ``current`` records as if no ``file_path`` in ``files`` had been ingested.

    The files' processed rows move to the ``withdrawn`` table. No raw files are read, only affected run folders and
    day partitions are rewritten, and later workflow runs skip the files, including any that have not landed yet.
    Fails before making any changes if a zone has no lineage columns. Call this inside ``workflow.upkeep``.

    Each step checks the stored state, so the recall is idempotent and can be rerun after an interruption.
    """
    for folder in (processed, curated, withdrawn):
        complete_pending_swaps(folder)
        require_lineage(folder)
    recalled = materialize(
        files.select("file_path").dropna().distinct(), "recalled-files"
    )
    bookmark = Bookmark(progress_root / VALIDATED)
    if not (unseen := bookmark.unseen(recalled)).isEmpty():
        bookmark.record(f"recall-{uuid.uuid4().hex}", unseen)

    _recall_processed(processed, recalled, withdrawn)
    _recall_curated(curated, recalled)
    if current:
        current.revert(curated, recalled)


def read_recalled_rows(withdrawn: Folder) -> DataFrame:
    withdrawn.create()
    return scan_run_folders(
        [withdrawn], f"{EMPLOYEE_FEED.processed_schema}, {LINEAGE_SCHEMA}"
    )


def describe_recall(
    before: DataFrame, after: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Label employees in ``before`` as ``kept``, ``reverted`` or ``removed``, with their record and count of valid rows withdrawn."""
    valid_by_employee = filter_valid(withdrawn, EMPLOYEE_FEED.rules).groupBy(
        F.col("emp_id").alias("employee_id")
    )
    change_type = (
        F.when(F.col("stays").isNull(), "removed")
        .when(F.col("source_file").eqNullSafe(F.col("former_source")), "kept")
        .otherwise("reverted")
    )
    return (
        before.select("employee_id", F.col("source_file").alias("former_source"))
        .join(after.withColumn("stays", F.lit(True)), "employee_id", "left")
        .join(
            valid_by_employee.agg(F.count("*").alias("rows_withdrawn")),
            "employee_id",
            "left",
        )
        .select(
            "employee_id",
            change_type.alias("change"),
            *RECORD_VALUES,
            "source_file",
            "rows_withdrawn",
        )
        .fillna({"rows_withdrawn": 0})
    )


def _recall_processed(zone: Folder, recalled: DataFrame, withdrawn: Folder) -> None:
    runs = ParquetPartFiles(zone, of_runs=True)
    if not (part_names := _find_recalled_parts(recalled, runs)):
        return
    # Archive the rows in the withdrawn table before removing them, so that an interruption loses no data.
    archived_files = _read_origins(withdrawn).select("file_path").distinct()
    files_to_archive = materialize(
        recalled.join(archived_files, "file_path", "left_anti"), "unsaved-files"
    )
    rows_to_archive = _filter_by_files(
        scan_run_folders([zone / name for name in part_names]),
        files_to_archive,
        "left_semi",
    )
    if not rows_to_archive.isEmpty():
        replace_entries(
            withdrawn, [], lambda staged: rows_to_archive.write.parquet(staged.path)
        )
    runs.rewrite(part_names, lambda rows: _filter_by_files(rows, recalled, "left_anti"))


def _recall_curated(zone: Folder, recalled: DataFrame) -> None:
    partitions = ParquetPartFiles(zone, PARTITION_COLUMNS)
    partitions.rewrite(
        _find_recalled_parts(recalled, partitions),
        lambda rows: _filter_by_files(rows, recalled, "left_anti"),
    )


def _find_recalled_parts(recalled: DataFrame, parts: ParquetPartFiles) -> list[str]:
    """Return the parts that contain recalled rows, scanning only the lineage columns."""
    parts.root.create()
    files_by_part = (
        parts.read(schema=LINEAGE_SCHEMA).select("file_path", PART_COLUMN).distinct()
    )
    return parts.holding(files_by_part.join(recalled, "file_path", "left_semi"))


def _read_origins(zone: Folder) -> DataFrame:
    zone.create()
    return scan_run_folders([zone], LINEAGE_SCHEMA)


def _filter_by_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(rows, files, "file_path", how, spread_by=F.col("line_no"))
