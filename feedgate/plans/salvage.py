"""Load gzip deliveries and recover the complete rows from archives truncated in transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.csv import is_blank
from feedgate.operators.skew import skew_aware_join
from feedgate.sources.csv_files import CsvTree
from feedgate.sources.file_tasks import FileAccess
from feedgate.sources.manifest import fetch_as_blocks
from feedgate.sources.text_files import explode_blocks
from feedgate.storage import Folder, materialize, scratch_scope, write_once

LOADED = "loaded"
SALVAGED = "salvaged"
LOG = "log"
_LINES_SCHEMA = "file_path string, line_no long, line_text string"
_LOG_SCHEMA = "file_path string, codec string, read_error string"


@scratch_scope()
def load_archives(inbox: Folder, output: Folder) -> bool:
    """Atomically write three tables to the new folder ``output``. Returns False if it already exists.

    ``loaded`` has the rows of intact archives and ``salvaged`` the complete rows of corrupt ones, both as
    numbered lines. ``log`` lists every archive with its detected codec and, if it is corrupt, the read error.
    Corruption is detected from content alone. Files that are not gzip by both extension and content are skipped.
    """

    def write_tables(staged: Folder) -> None:
        tree = CsvTree(inbox)
        archives = tree.manifest().filter(
            F.col("file_path").endswith(".gz") & (F.col("codec") == "gzip")
        )
        _drop_blank_lines(tree.lines(archives)).write.parquet((staged / LOADED).path)
        _recover_rows(inbox, archives.filter("NOT readable")).write.parquet(
            (staged / SALVAGED).path
        )
        archives.select("file_path", "codec", "read_error").write.parquet(
            (staged / LOG).path
        )

    return write_once(output, write_tables)


def describe_load(output: Folder) -> DataFrame:
    """Return each archive's ``status``, loaded and salvaged row counts, and last line."""
    reader = output.spark.read

    def summarize_by_file(table: str) -> DataFrame:
        lines = (
            reader.schema(_LINES_SCHEMA)
            .parquet((output / table).pattern)
            .groupBy("file_path")
        )
        return lines.agg(
            F.count("*").alias(f"rows_{table}"),
            F.max_by("line_text", "line_no").alias(f"last_{table}"),
        )

    log = reader.schema(_LOG_SCHEMA).parquet((output / LOG).pattern)
    return (
        log.join(summarize_by_file(LOADED), "file_path", "left")
        .join(summarize_by_file(SALVAGED), "file_path", "left")
        .select(
            "file_path",
            F.when(F.isnull("read_error"), "intact").otherwise("cut").alias("status"),
            *(
                F.coalesce(f"rows_{table}", F.lit(0)).alias(f"rows_{table}")
                for table in (LOADED, SALVAGED)
            ),
            F.coalesce(f"last_{LOADED}", f"last_{SALVAGED}").alias("last_line"),
        )
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line_text")))


def _recover_rows(inbox: Folder, corrupt_files: DataFrame) -> DataFrame:
    """Decompress as much of each corrupt file as possible in tasks, since Spark's text source would fail on it."""
    blocks = fetch_as_blocks(inbox, corrupt_files, FileAccess.salvage)
    lines = materialize(_drop_blank_lines(explode_blocks(blocks)), "salvaged-lines")
    headers = lines.groupBy("location").agg(F.min("line_no").alias("header_no"))
    files = materialize(
        corrupt_files.select("location", "file_path").join(headers, "location"),
        "salvaged-files",
    )
    rows = skew_aware_join(lines, files, "location", spread_by=F.col("line_no")).filter(
        "line_no > header_no"
    )
    return rows.select("file_path", "line_no", "line_text")
