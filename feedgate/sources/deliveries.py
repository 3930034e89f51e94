"""Delivered files as a manifest and a table of lines, read from the archive or directly from a folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.csv import Quoting, is_blank, split_fields
from feedgate.operators.skew import skew_aware_join
from feedgate.sources.csv_files import CsvTree
from feedgate.storage import Folder

LINE_COLUMNS = ("line_no", "line_text")
MAX_NAMED_FILES = 500
# The partition column of archived lines and rows. It is null if the archive is not partitioned by day.
LANDED_ON = "landed_on"


def filter_by_landing_date(df: DataFrame, predicate: Column) -> DataFrame:
    """Prune partitions using a ``predicate`` on ``LANDED_ON``, then drop that column. Null dates are kept."""
    return df.filter(F.col(LANDED_ON).isNull() | predicate).drop(LANDED_ON)


def has_header() -> Column:
    """Return a predicate for files with a header. Only readable files have one, and files without one have no rows."""
    return F.col("header_line") != ""


@dataclass(frozen=True)
class Deliveries:
    """A manifest, and the ``file_path``, ``line_no`` and ``line_text`` of the lines after each header."""

    files: DataFrame
    lines: DataFrame
    quoting: Quoting = Quoting.BACKSLASH

    @classmethod
    def in_folder(cls, root: Folder) -> Deliveries:
        tree = CsvTree(root)
        manifest_df = tree.manifest()
        return cls(manifest_df, tree.lines(manifest_df))

    def readable_files(self) -> DataFrame:
        """Return the files that have a header, whose lines count as data rows."""
        return self.files.filter(has_header())

    def narrowed_to(self, files: DataFrame) -> Deliveries:
        """Return a copy whose lines are pruned to ``files`` where possible.

        Filters by landing date if the archive is partitioned by day, and by path for up to ``MAX_NAMED_FILES`` files.
        """
        lines_df = self.lines
        if LANDED_ON in lines_df.columns:
            landing_dates = files.agg(F.collect_set(F.to_date("landed_at"))).first()[0]
            lines_df = filter_by_landing_date(
                lines_df, F.col(LANDED_ON).isin(landing_dates)
            )
        paths = [
            row.file_path for row in files.select("file_path").take(MAX_NAMED_FILES + 1)
        ]
        return replace(
            self,
            lines=(
                lines_df
                if len(paths) > MAX_NAMED_FILES
                else lines_df.filter(F.col("file_path").isin(paths))
            ),
        )

    def filled_lines(self) -> DataFrame:
        return self.lines.filter(~is_blank(F.col("line_text")))

    def row_counts(self) -> DataFrame:
        """Return ``row_count`` for each file with non-blank lines, whether or not it is readable."""
        return (
            self.filled_lines()
            .groupBy("file_path")
            .agg(F.count("*").alias("row_count"))
        )

    def fields(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Parse lines into ``fields`` (see ``RowSource``). ``keep`` may also include ``line_no`` and ``line_text``."""
        manifest_columns = dict.fromkeys(
            ["file_path", *(name for name in keep if name not in LINE_COLUMNS)]
        )
        readable_df = files.filter(has_header()).select(*manifest_columns)
        lines_df = skew_aware_join(
            self.filled_lines(), readable_df, "file_path", spread_by=F.col("line_no")
        )
        return lines_df.select(
            *keep, split_fields(F.col("line_text"), self.quoting).alias("fields")
        )
