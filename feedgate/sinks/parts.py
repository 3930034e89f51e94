"""Apply copy-on-write updates to a stored zone by rewriting only the parts that contain affected rows.

A *part* is a partition folder, a run folder, or a file directly under the root. Folder names are preserved
because the catalog and downstream job bookmarks reference them. A folder left with no rows is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import optional_column
from feedgate.sinks.swap import replace_entries
from feedgate.sources.zones import RUN_COLUMN, path_prefix_column, scan_run_folders
from feedgate.storage import Folder, collect_at_most

PART_COLUMN = "stored_in_part"
MAX_REWRITTEN_PARTS = 1_000_000


@dataclass(frozen=True)
class ParquetPartFiles:
    """The Parquet files under ``root``. If ``of_runs`` is set, rewritten root-level files record each row's run."""

    root: Folder
    partition_by: tuple[str, ...] = ()
    of_runs: bool = False

    def read(self, parts: Sequence[str] = (), schema: str | None = None) -> DataFrame:
        """Read ``parts`` (all by default) and add ``PART_COLUMN``. Pass ``schema`` to skip schema inference."""
        folders = [self.root / part for part in parts] or [self.root]
        if self.partition_by and not schema:
            reader = self.root.spark.read.options(
                basePath=self.root.path, mergeSchema=True
            )
            rows = reader.parquet(*(folder.pattern for folder in folders))
        else:
            rows = scan_run_folders(folders, schema)
        return rows.withColumn(
            PART_COLUMN, path_prefix_column(self.root, len(self.partition_by) or 1)
        )

    def holding(self, rows: DataFrame) -> list[str]:
        """Return the parts that contain ``rows``, which must come from ``read``."""
        distinct_parts = collect_at_most(
            rows.select(PART_COLUMN).distinct(),
            MAX_REWRITTEN_PARTS,
            f"parts of {self.root} to rewrite",
        )
        return sorted(unquote(row[PART_COLUMN]) for row in distinct_parts)

    def rewrite(
        self, parts: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to ``parts`` and replace them in one commit. It must preserve ``PART_COLUMN``."""

        def write_parts(staging: Folder) -> None:
            if self.partition_by:
                transform(self.read(parts)).drop(PART_COLUMN).write.partitionBy(
                    *self.partition_by
                ).parquet(staging.path)
                return
            is_folder = dict(self.root.entries())
            if folders := [part for part in parts if is_folder[part]]:
                transform(self.read(folders)).write.partitionBy(PART_COLUMN).parquet(
                    staging.path
                )
                for folder in staging.subfolders():
                    # Decode twice: the name is URI-encoded, then escaped again as a partition value.
                    folder.rename_to(
                        staging / unquote(unquote(folder.name.partition("=")[2]))
                    )
            if files := [part for part in parts if not is_folder[part]]:
                rows = transform(self.read(files))
                if self.of_runs:
                    rows = rows.withColumn(
                        RUN_COLUMN,
                        F.coalesce(optional_column(rows, RUN_COLUMN), PART_COLUMN),
                    )
                rows.drop(PART_COLUMN).write.mode("append").parquet(staging.path)

        if parts:
            replace_entries(self.root, parts, write_parts)
