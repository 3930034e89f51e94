"""Write-audit-publish: each run's rows are audited in staging, then published as one table version.

Each version's rows are stored in their own immutable folder. Registering that folder as a catalog
partition publishes it atomically, and version n consists of all partitions up to n.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.functions.columns import named
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.operators.skew import can_broadcast, skew_aware_join
from feedgate.plans.validate import stage_validation
from feedgate.sinks.bookmark import PendingRun
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.rows import LINEAGE_COLUMNS, LINEAGE_SCHEMA
from feedgate.sources.zones import RUN_COLUMN
from feedgate.storage import Folder, materialize, scratch_scope

VERSION, SITE = "version_no", "site"
ROWS, HELD, PROGRESS = "rows", "held", "_progress"


@dataclass(frozen=True)
class AuditedTable:
    """A curated table registered in the catalog as ``name``, with quarantined batches in ``<name>_held``.

    A *batch* is one site's rows in one run. If its fraction of valid rows is below ``min_valid_share``, the
    whole batch is permanently quarantined with its validation flags. Otherwise its valid rows are published.
    """

    root: Folder
    name: str
    feed: Feed = EMPLOYEE_FEED
    min_valid_share: float = 0.75

    def run(self, raw_table: str, sites_df: DataFrame, run_time: datetime) -> int:
        """Process all new files in ``raw_table`` and return the resulting table version.

        ``sites_df`` has one row of ``file_path`` and ``site`` per file; unmatched files form one batch with a
        null site. A run that adds no rows creates no version. Safe to rerun after a failure at any step.
        """
        with scratch_scope():
            self.stage(raw_table, sites_df, run_time).commit()
        return self.current_version()

    def stage(
        self, raw_table: str, sites_df: DataFrame, run_time: datetime
    ) -> PendingRun:
        """Stage the output of ``run`` without committing it."""
        pending = stage_validation(
            self.root.spark,
            raw_table,
            self.root,
            run_time,
            self.root / PROGRESS,
            self.feed,
        )
        self._register()
        for run_dir in pending.staged.subfolders():
            # Use a hidden folder so that the commit skips it.
            unaudited_dir = pending.staged / "_unaudited"
            run_dir.rename_to(unaudited_dir)
            quarantined_df, valid_df = self._audit(
                self.root.spark.read.parquet(unaudited_dir.pattern), sites_df, run_time
            )
            if quarantined_df is not None:
                quarantined_df.write.parquet(
                    (pending.staged / HELD / f"{RUN_COLUMN}={run_dir.name}").path
                )
            if valid_df is not None:
                valid_df.write.parquet(
                    (
                        pending.staged
                        / ROWS
                        / f"{VERSION}={self.current_version() + 1}"
                    ).path
                )
        return replace(pending, publish=self._publish)

    def current_version(self) -> int:
        """Return the latest published version, or 0 if no run has added rows yet."""
        table = self._table(ROWS)
        return len(table.partitions()) if table.exists() else 0

    def version(self, version_no: int) -> DataFrame:
        """Return a snapshot of the table as of the given version."""
        if not 0 <= version_no <= self.current_version():
            raise LookupError(f"{self.name} has no version {version_no}")
        return self._table(ROWS).read(F.col(VERSION) <= version_no)

    def held(self) -> DataFrame:
        """Return all quarantined rows with their validation flags, site and ``run_folder``."""
        return self._table(HELD).read()

    def _audit(
        self, flagged_df: DataFrame, sites_df: DataFrame, run_time: datetime
    ) -> tuple[DataFrame | None, ...]:
        """Return the rows to quarantine and the curated rows to publish, each None if empty."""
        is_valid = reduce(
            operator.and_, (named(flag) == 1 for flag in self.feed.flags), F.lit(True)
        )
        files_df = flagged_df.groupBy("file_path").agg(
            F.count("*").alias("total"), F.count_if(is_valid).alias("valid")
        )
        files_df = files_df.join(
            sites_df.select("file_path", SITE), "file_path", "left"
        ).withColumn("batch", F.struct(SITE))
        batches_df = files_df.groupBy("batch").agg(
            (F.sum("valid") / F.sum("total") < self.min_valid_share).alias("_held")
        )
        audit_df = materialize(
            files_df.join(batches_df, "batch").select(
                "file_path", SITE, "_held", "valid"
            ),
            "audited-files",
        )
        is_quarantined = F.col("_held")
        is_publishable = ~F.col("_held") & (F.col("valid") > 0)
        has_quarantined, has_publishable = audit_df.agg(
            F.max(is_quarantined), F.max(is_publishable)
        ).first()

        def get_file_rows(file_filter: Column) -> DataFrame:
            """Return the rows of the files matching ``file_filter``.

            Spark's size estimate ignores the filter, so materializing a short file list lets it be
            broadcast and avoids shuffling the rows.
            """
            selected_df = audit_df.filter(file_filter).select("file_path", SITE)
            selected_df = (
                selected_df
                if can_broadcast(selected_df)
                else materialize(selected_df, "chosen-files")
            )
            rows_df = flagged_df.withColumnRenamed(SITE, f"raw_{SITE}")
            return skew_aware_join(
                rows_df, selected_df, "file_path", spread_by=F.col("line_no")
            )

        quarantined_df = get_file_rows(is_quarantined) if has_quarantined else None
        if not has_publishable:
            return quarantined_df, None
        return quarantined_df, self.feed.curate(
            get_file_rows(is_publishable),
            run_time.date(),
            keep=[SITE, *LINEAGE_COLUMNS],
        ).drop(*PARTITION_COLUMNS)

    def _publish(self, staging_dir: Folder, root: Folder) -> None:
        staging_dir.move_contents_to(root)
        self._register()

    def _register(self) -> None:
        """Register committed partitions that are missing from the catalog, oldest first."""
        curated_fields = [
            field
            for field in self.feed.curated_schema(self.root.spark)
            if field.name not in PARTITION_COLUMNS
        ]
        processed_fields = StructType.fromDDL(self.feed.processed_schema).fields
        for dataset, fields, key, key_type in (
            (HELD, processed_fields, RUN_COLUMN, "string"),
            (ROWS, curated_fields, VERSION, "int"),
        ):
            table, folder = self._table(dataset), self.root / dataset
            if not table.exists():
                folder.create()
                metadata_fields = StructType.fromDDL(
                    f"{SITE} string, {LINEAGE_SCHEMA}, {key} {key_type}"
                ).fields
                table.register(folder, "parquet", fields + metadata_fields, [key])
            registered = set(table.partitions())
            new_values = sorted(
                int(subdir.name.partition("=")[2])
                for subdir in folder.subfolders()
                if subdir.name not in registered
            )
            table.add_partitions(
                ({key: value}, folder / f"{key}={value}") for value in new_values
            )

    def _table(self, dataset: str) -> CatalogTable:
        return CatalogTable(
            self.root.spark, self.name if dataset == ROWS else f"{self.name}_{dataset}"
        )
