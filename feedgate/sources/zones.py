"""Readers for the processed zone: one folder of flagged Parquet per validate run, plus root-level files.

Root-level files are written by a stream or by compaction. Compacted rows store their run in a ``run_folder`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import named, optional_column
from feedgate.sources.rows import LINEAGE_COLUMNS, LINEAGE_SCHEMA
from feedgate.storage import Folder

RUN_COLUMN = "run_folder"
STREAM_LOG = "_spark_metadata"

# By default, the file stream source ignores files much older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Caps the micro-batch size when a stream has a large backlog, which limits reprocessing after a failure.
MAX_BATCH_BYTES = 256 << 30


class UntraceableRows(ValueError):
    """Raised when a zone contains rows without source file lineage."""


def require_lineage(root: Folder, columns: Sequence[str] = LINEAGE_COLUMNS) -> None:
    """Raise if any row in the zone has a null lineage column. Parquet null counts let the scan skip other rows."""
    if root.entries():
        lineage_df = scan_run_folders([root], LINEAGE_SCHEMA)
        if not lineage_df.filter(
            " OR ".join(f"{name} IS NULL" for name in columns)
        ).isEmpty():
            raise UntraceableRows(
                f"{root} has rows without {' or '.join(columns)}; load it again from its raw files"
            )


def scan_run_folders(folders: Sequence[Folder], schema: str | None = None) -> DataFrame:
    """Read the given run folders. Columns missing from a folder are null.

    If ``schema`` is omitted, the file schemas are merged, which requires inspecting every file.
    """
    reader = folders[0].spark.read.option("recursiveFileLookup", True)
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
    return reader.parquet(*(folder.pattern for folder in folders))


def scan_parquet_tree(root: Folder) -> DataFrame:
    """Read all run folders under ``root``."""
    return scan_run_folders([root])


def list_zone_entries(root: Folder) -> dict[str, bool]:
    """Map each zone entry's name to whether it is a folder. For streaming output, list only committed files."""
    if not (root / STREAM_LOG).exists():
        return dict(root.entries())
    committed_files = (
        root.spark.read.schema("unread int").parquet(root.path).inputFiles()
    )
    return {unquote(uri.rpartition("/")[2]): False for uri in sorted(committed_files)}


def scan_runs(
    root: Folder, names: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read the named zone entries with a leading ``run_folder`` column, derived from the path if not stored."""
    df = scan_run_folders(
        [root / name for name in names], schema and f"{schema}, {RUN_COLUMN} string"
    )
    run_folder = F.coalesce(optional_column(df, RUN_COLUMN), run_folder_column(root))
    return df.select(
        run_folder.alias(RUN_COLUMN),
        *(named(name) for name in df.columns if name != RUN_COLUMN),
    )


def stream_parquet(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Stream the Parquet files at or below ``pattern``, reading each file once regardless of its age."""
    options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": MAX_BATCH_BYTES,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def run_folder_column(root: Folder) -> Column:
    """Return the name of the folder directly under ``root`` that each row was read from."""
    return path_prefix_column(root, levels=1)


def path_prefix_column(root: Folder, levels: int) -> Column:
    """Return the first ``levels`` segments of each row's file path relative to ``root``, percent-encoded."""
    depth = root.path.rstrip("/").count("/") + 1
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", depth + levels), "/", -levels
    )
