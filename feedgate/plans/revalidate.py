"""Apply changed validation rules to the processed zone and reconcile the curated table with the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.feeds import Feed
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.sinks.parts import ParquetPartFiles
from feedgate.sinks.swap import complete_pending_swaps, replace_entries
from feedgate.sinks.zones import append_by_day
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.sources.zones import require_lineage, scan_runs, list_zone_entries
from feedgate.storage import Folder, materialize, scratch_scope

WITHDRAWN_ON = "withdrawn_on"


@scratch_scope()
def revalidate(
    processed: Folder,
    curated: Folder,
    withdrawn: Folder,
    feed: Feed,
    processed_on: date,
) -> None:
    """Recompute the flags with ``feed``'s rules, add the rows that now pass and withdraw those that now fail.

    Rows are joined on ``file_path`` and ``line_no``; if a zone lacks them, the job fails before writing anything.
    Retained rows keep their partition, and added rows are dated ``processed_on``. Withdrawn rows move to
    the ``withdrawn`` table. For a workflow's zones, call this inside ``workflow.upkeep``.

    Each step checks the stored data against the rules and commits atomically, so the job is
    idempotent for the same rules and can be rerun after an interruption.
    """
    for folder in (processed, curated, withdrawn):
        complete_pending_swaps(folder)
        require_lineage(folder)
    if not (part_names := list(list_zone_entries(processed))):
        return
    _recompute_flags(processed, part_names, feed)

    passing = feed.curate(
        scan_runs(processed, list(list_zone_entries(processed))),
        processed_on,
        keep=LINEAGE_COLUMNS,
    )
    existing = read_curated(curated, feed)
    passing_keys = passing.select(*LINEAGE_COLUMNS)
    failing = materialize(
        existing.join(passing_keys, list(LINEAGE_COLUMNS), "left_anti").select(
            existing.columns
        ),
        "failing-rows",
    )
    added = materialize(
        passing.join(
            existing.select(*LINEAGE_COLUMNS), list(LINEAGE_COLUMNS), "left_anti"
        ).select(existing.columns),
        "added-rows",
    )

    # Archive withdrawn rows before removing them from the curated table, so that an interruption loses no data.
    archived_rows = read_withdrawn(withdrawn, feed).filter(
        F.col(WITHDRAWN_ON) == processed_on
    )
    rows_to_archive = failing.join(
        archived_rows, list(LINEAGE_COLUMNS), "left_anti"
    ).select(*existing.columns, F.lit(processed_on).alias(WITHDRAWN_ON))
    if not rows_to_archive.isEmpty():
        replace_entries(
            withdrawn, [], lambda staged: rows_to_archive.write.parquet(staged.path)
        )
    _rewrite_affected_days(curated, existing, failing, added)


def read_curated(root: Folder, feed: Feed) -> DataFrame:
    """Read a curated table, including its ``file_path`` and ``line_no`` lineage columns."""
    root.create()
    schema = feed.curated_schema(root.spark)
    rows = root.spark.read.schema(
        schema.add("file_path", "string").add("line_no", "long")
    ).parquet(root.pattern)
    return rows.select(
        *(name for name in rows.columns if name not in PARTITION_COLUMNS),
        *PARTITION_COLUMNS,
    )


def read_withdrawn(root: Folder, feed: Feed) -> DataFrame:
    root.create()
    schema = (
        feed.curated_schema(root.spark)
        .add("file_path", "string")
        .add("line_no", "long")
        .add(WITHDRAWN_ON, "date")
    )
    return root.spark.read.schema(schema).parquet(root.pattern)


def _recompute_flags(zone: Folder, part_names: list[str], feed: Feed) -> None:
    """Rewrite the runs in which a flag value changes, or all runs if the set of flag columns has changed."""
    parts = ParquetPartFiles(zone, of_runs=True)
    rows = parts.read(part_names)
    existing_flags = [name for name in rows.columns if name.endswith("_check_flag")]
    if set(existing_flags) == set(feed.flags):
        flag_matches = [
            F.col(rule.flag).eqNullSafe(rule.passes().cast("int"))
            for rule in feed.rules
        ]
        part_names = parts.holding(
            rows.filter(F.array_contains(F.array(F.lit(True), *flag_matches), False))
        )
    parts.rewrite(
        part_names, lambda stale_rows: feed.flag(stale_rows.drop(*existing_flags))
    )


def _rewrite_affected_days(
    curated: Folder, existing: DataFrame, failing: DataFrame, added: DataFrame
) -> None:
    """Rewrite only the day partitions with added or removed rows."""
    days = [
        row[0]
        for row in failing.union(added).select("processed_date").distinct().collect()
    ]
    if not days:
        return
    is_affected = F.make_date(*PARTITION_COLUMNS).isin(days)
    retained = (
        existing.filter(is_affected)
        .join(failing, list(LINEAGE_COLUMNS), "left_anti")
        .select(existing.columns)
    )
    partition_paths = [
        f"year={day.year}/month={day.month}/day={day.day}" for day in days
    ]
    paths_to_replace = [path for path in partition_paths if (curated / path).exists()]
    replace_entries(
        curated,
        paths_to_replace,
        lambda staged: append_by_day(retained.union(added), staged),
    )
