"""Erase the given employees from stored Parquet zones and write an audit report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import named
from feedgate.operators.skew import skew_aware_join
from feedgate.sinks.parts import PART_COLUMN, ParquetPartFiles
from feedgate.sinks.swap import REPLACED, complete_pending_swaps
from feedgate.sources.zones import require_lineage
from feedgate.storage import STAGING, Folder, materialize, scratch_scope, write_once


@dataclass(frozen=True)
class ErasableZone:
    """A Parquet dataset, optionally partitioned, with a ``file_path`` lineage column.

    ``employee`` evaluates to a row's employee id, and ``searchable`` to whether its source file had an id column.
    """

    name: str
    root: Folder
    employee: Column
    searchable: Column | None = None
    partition_by: tuple[str, ...] = ()

    def parts(self) -> ParquetPartFiles:
        return ParquetPartFiles(
            self.root, self.partition_by, of_runs=bool(self.root.subfolders())
        )


@scratch_scope()
def erase_employees(
    zones: Sequence[ErasableZone], ids: DataFrame, audit: Folder, to_destroy: Folder
) -> DataFrame:
    """Remove rows whose id is in the single-column ``ids``, ignoring surrounding spaces and leading zeros.

    Returns the before, erased and after row counts per zone and source file, and writes them to ``audit``
    without any ids. An interrupted erasure loses no other rows; rerun it with the same folders. Fails up front
    if a zone has no ``file_path`` lineage. For a workflow's zones, call this inside ``workflow.upkeep``.

    Only run folders, partitions and standalone files with matching rows are rewritten, and the remaining rows
    stay in their folders. Afterwards no file under a zone contains an erased row. The original files, along with
    the zone's older versions and uncommitted output, are moved to ``to_destroy``, which must be on the same file
    system. This library never deletes an earlier run's output, so the erasure is complete only once the owner
    has deleted that folder.
    """
    for zone in zones:
        complete_pending_swaps(zone.root)
        require_lineage(zone.root, ["file_path"])
    ids_to_erase = materialize(
        ids.select(_normalize_employee_id(named(ids.columns[0])).alias("_id"))
        .dropna()
        .distinct(),
        "erased-ids",
    )
    reports = [
        _erase(zone, ids_to_erase, audit / zone.name, to_destroy / zone.name)
        for zone in zones
    ]
    return reduce(DataFrame.union, reports)


def _normalize_employee_id(employee_id: Column) -> Column:
    return F.nullif(F.ltrim(F.trim(employee_id), F.lit("0")), F.lit(""))


def _erase(
    zone: ErasableZone, ids_to_erase: DataFrame, audit: Folder, to_destroy: Folder
) -> DataFrame:
    root, spark = zone.root, zone.root.spark
    if root.entries():
        _remove_rows(zone, ids_to_erase, audit / "found")
    for stale_folder in (root / REPLACED, root / STAGING):
        stale_folder.move_contents_to(to_destroy / stale_folder.name)

    def read_parquet(folder: Folder, schema: str) -> DataFrame:
        folder.create()
        return spark.read.schema(schema).parquet(
            folder.pattern, recursiveFileLookup=True
        )

    counts_schema = "rows_before long, rows_erased long"
    counts_before = read_parquet(
        audit / "found",
        f"file_path string, searchable boolean, {counts_schema}, erased_employees long",
    )
    counts_after = (
        read_parquet(root, "file_path string")
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_after"))
    )
    report = counts_before.join(counts_after, "file_path", "left").fillna(
        {"rows_after": 0}
    )
    columns = [
        F.lit(zone.name).alias("zone"),
        *counts_before.columns[:-1],
        "rows_after",
        "erased_employees",
    ]
    result = report.select(*columns)
    write_once(audit / "result", lambda staged: result.write.parquet(staged.path))
    return spark.read.schema(result.schema).parquet((audit / "result").pattern)


def _remove_rows(
    zone: ErasableZone, ids_to_erase: DataFrame, counts_folder: Folder
) -> None:
    """Remove matching rows, using one scan to both compute the audit counts and find the parts to rewrite."""

    def flag_for_erasure(rows: DataFrame) -> DataFrame:
        rows_with_id = rows.withColumn("_id", _normalize_employee_id(zone.employee))
        return skew_aware_join(
            rows_with_id, ids_to_erase.withColumn("_erased", F.lit(True)), "_id", "left"
        )

    parts = zone.parts()
    all_rows = parts.read()
    flagged_rows = flag_for_erasure(all_rows)

    def drop_erased_rows(rows: DataFrame) -> DataFrame:
        # A long id list tends to affect every part; reuse the join in that case to avoid repeating hot key detection.
        joined = (
            flagged_rows
            if set(rows.inputFiles()) == set(all_rows.inputFiles())
            else flag_for_erasure(rows)
        )
        return joined.filter("_erased IS NULL").select(*map(named, rows.columns))

    part_counts = materialize(
        _count_rows_by_part(zone, flagged_rows), "erasure-tallies"
    )
    # Write the counts once, before modifying any data, so that a rerun produces the same report.
    write_once(
        counts_folder,
        lambda staged: _summarize_counts_by_file(part_counts).write.parquet(
            staged.path
        ),
    )
    parts.rewrite(
        parts.holding(part_counts.filter("erased_id IS NOT NULL")), drop_erased_rows
    )


def _count_rows_by_part(zone: ErasableZone, flagged_rows: DataFrame) -> DataFrame:
    """Count ``rows`` per part, source file and ``erased_id``, which is null for retained rows."""
    searchable = F.lit(True) if zone.searchable is None else zone.searchable
    erased_id = F.when(F.col("_erased"), F.col("_id")).alias("erased_id")
    return flagged_rows.groupBy(PART_COLUMN, "file_path", erased_id).agg(
        F.max(searchable).alias("searchable"), F.count("*").alias("rows")
    )


def _summarize_counts_by_file(part_counts: DataFrame) -> DataFrame:
    return part_counts.groupBy("file_path").agg(
        F.max("searchable").alias("searchable"),
        F.sum("rows").alias("rows_before"),
        F.sum(F.when(F.isnotnull("erased_id"), F.col("rows")).otherwise(0)).alias(
            "rows_erased"
        ),
        F.count_distinct("erased_id").alias("erased_employees"),
    )
