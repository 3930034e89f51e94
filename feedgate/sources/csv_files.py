"""Read CSV files whose headers may differ.

A single read over many files maps columns by position, regardless of their headers. Each row is
therefore read as a ``fields`` array, alongside its file's manifest columns, and mapped to column
names afterwards (see ``sources.rows``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedgate.functions.csv import Quoting, is_blank, split_fields
from feedgate.operators.numbering import add_row_index
from feedgate.sources.layouts import read_lines_after_header
from feedgate.sources.manifest import ProbeDepth, list_files, probe_files
from feedgate.sources.rows import read_columns
from feedgate.storage import Folder, collect_at_most

MAX_COLUMNS = 10_000
# Spark's file sources hold the path of every input file in driver memory.
MAX_FILES_PER_READ = 2_000_000
# Jobs stay well below that limit by reading files in batches (waves) of this size.
WAVE_FILES = 100_000


@dataclass(frozen=True)
class CsvTreeSummary:
    """Summary of a CSV manifest.

    ``columns`` is ordered by average header position. ``unreadable`` is a sample unreadable file, if any.
    """

    columns: list[str]
    has_files: bool
    has_rows: bool
    unreadable: Row | None

    def require_readable(self) -> CsvTreeSummary:
        """Raise ``OSError`` if a file is unreadable, since its rows would otherwise be silently dropped."""
        if self.unreadable:
            path, cause = self.unreadable
            raise OSError(
                f"Cannot read {path}: {cause or 'it is gzip, but not named .gz'}"
            )
        return self


class CsvReader:
    """Reads each file in a manifest once, plain or gzip, using the same parser regardless of size or name.

    ``keep`` may include ``file_path``, ``line_no`` and low-cardinality manifest columns.
    """

    def __init__(self, quoting: Quoting = Quoting.BACKSLASH):
        self.quoting = quoting

    def fields(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``fields`` of each row. ``line_no`` orders a file's rows but may have gaps."""
        nonblank_df = read_lines_after_header(files, keep, MAX_FILES_PER_READ).filter(
            ~is_blank(F.col("line_text"))
        )
        return nonblank_df.select(
            *keep, split_fields(F.col("line_text"), self.quoting).alias("fields")
        )

    def lines(
        self, files: DataFrame, keep: Sequence[str] = ("file_path",)
    ) -> DataFrame:
        """Return the ``keep`` columns, exact ``line_no`` and ``line_text`` of the lines after each header.

        Exact line numbers require an extra pass over uncompressed files that are large enough to be split.
        """
        lines_df = read_lines_after_header(
            files, keep, MAX_FILES_PER_READ, consecutive=True
        )
        return lines_df.select(*keep, "line_no", "line_text")

    def waves(self, files: DataFrame, size: int | None = None) -> Iterator[DataFrame]:
        """Split a manifest, in path order, into batches of at most ``size`` rows (default ``WAVE_FILES``)."""
        size = min(size or WAVE_FILES, MAX_FILES_PER_READ)
        if files.coalesce(1).limit(size + 1).count() <= size:
            yield files
            return
        indexed_df, file_count = add_row_index(files, "_place", "file_path")
        for offset in range(0, file_count, size):
            yield indexed_df.filter(
                F.col("_place").between(offset, offset + size - 1)
            ).drop("_place")


class CsvTree(CsvReader):
    """Reader for the CSV files under ``root``."""

    def __init__(self, root: Folder, quoting: Quoting = Quoting.BACKSLASH):
        super().__init__(quoting)
        self.root = root

    def manifest(
        self,
        depth: ProbeDepth = ProbeDepth.TEXT,
        written_by_spark: bool = False,
        folders: Column | None = None,
    ) -> DataFrame:
        """Build a manifest of the files under ``root``. See ``list_files`` for the filter options."""
        return probe_files(
            self.root,
            list_files(self.root, written_by_spark, folders),
            self.quoting,
            depth,
        )

    def inspect(self, files: DataFrame) -> CsvTreeSummary:
        """Summarize a manifest in a single job. Column names are compared case-insensitively."""
        unreadable = F.when(
            ~F.col("readable") & ~F.col("is_empty"), F.struct("file_path", "read_error")
        )
        headers_df = files.select(
            "has_rows",
            unreadable.alias("bad"),
            F.posexplode_outer("header").alias("place", "name"),
        )
        stats_df = headers_df.groupBy(F.lower("name")).agg(
            F.avg("place").alias("place"),
            *(F.max(name).alias(name) for name in ("name", "has_rows", "bad")),
        )
        column_stats = collect_at_most(
            stats_df, MAX_COLUMNS, f"column names below {self.root}"
        )
        return CsvTreeSummary(
            columns=[
                name
                for _, name in sorted(
                    (row.place, row.name)
                    for row in column_stats
                    if row.name is not None
                )
            ],
            has_files=bool(column_stats),
            has_rows=any(row.has_rows for row in column_stats),
            unreadable=next((row.bad for row in column_stats if row.bad), None),
        )


def raw_zone_tree(root: Folder) -> CsvTree:
    """Return a reader for a feed's raw zone, whose files escape quotes by doubling them (RFC 4180)."""
    return CsvTree(root, Quoting.DOUBLED)


def scan_csv_tree(
    root: Folder, known_columns: Sequence[str] = (), folders: Column | None = None
) -> DataFrame:
    """Read the CSV files under ``root``, optionally filtered by the ``folders`` predicate.

    The result has ``file_path`` and the union of all files' columns, as strings.
    """
    tree = raw_zone_tree(root)
    manifest_df = tree.manifest(folders=folders)
    columns = merge_names(
        known_columns, tree.inspect(manifest_df).require_readable().columns
    )
    return read_columns(tree, manifest_df, columns, keep=["file_path"])


def merge_names(
    known_columns: Sequence[str], discovered_columns: Sequence[str]
) -> list[str]:
    """Return ``known_columns`` followed by any new names in ``discovered_columns``, ignoring case."""
    existing_columns = {name.lower() for name in known_columns}
    return [
        *known_columns,
        *(name for name in discovered_columns if name.lower() not in existing_columns),
    ]
