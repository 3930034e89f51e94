"""Read plain text files with line numbers in a single pass over Spark's file sources.

File sources do not expose line numbers. A file too small to split is therefore read as one *block* whose lines
are numbered as it is exploded; Spark still packs many such files into a task. A larger file gets one task per
split, so a line's position in the partition is also its position in the split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.operators.numbering import ROW_BITS
from feedgate.operators.skew import skew_aware_join
from feedgate.storage import Folder, materialize

MAX_BLOCK_BYTES = 8 << 20
# Spark's default of 4 MB would create a task for every few tiny files.
OPEN_COST_BYTES = 8 << 10
MIN_TASK_BYTES = 4 << 20
# Up to this many local files, serial listing is faster than launching a parallel listing job.
MAX_SERIAL_LOCAL_FILES = 10_000
# The text source creates a Hadoop reader per file, which takes longer than reading a small file. Above this
# file count, whole files are read with the binaryFile source, which returns the same bytes.
MAX_BLOCKS_BY_TEXT_SOURCE = 200

# File names that Spark's sources skip, cannot resolve, or decompress based on their extension.
SPARK_UNSUPPORTED_PATH_PATTERN = r"/[_.][^/]*\z|:[^/]*\z|\._COPYING_\z|\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# File sizes in bytes, keyed by location.
FileSizes = Mapping[str, int]


def max_block_bytes(spark: SparkSession) -> int:
    return min(MAX_BLOCK_BYTES, _max_split_bytes(spark))


def estimate_task_count(spark: SparkSession, size: int, n_files: int) -> int:
    """Return the number of tasks to use: one per core, or fewer for small inputs."""
    return min(
        spark.sparkContext.defaultParallelism,
        math.ceil((size + OPEN_COST_BYTES * n_files) / MIN_TASK_BYTES),
    )


def whole_file_scan_settings(spark: SparkSession, files: FileSizes) -> dict[str, int]:
    """Return the settings that control how a whole-file scan packs files into partitions."""
    n_tasks = estimate_task_count(spark, sum(files.values()), len(files))
    return {"openCostInBytes": OPEN_COST_BYTES, "minPartitionNum": n_tasks}


def read_as_blocks(spark: SparkSession, files: FileSizes) -> DataFrame:
    """Read each file as one row of ``location``, ``first_line_no`` and ``text``.

    Line endings are normalized to LF, and the BOM and trailing newline are stripped.
    """
    return (
        _scan_text(spark, files, True, **whole_file_scan_settings(spark, files))
        .selectExpr(
            "location",
            "1L AS first_line_no",
            r"if(startswith(stored, '\uFEFF'), substr(stored, 2), stored) AS unmarked",
            r"replace(replace(unmarked, '\r\n', '\n'), '\r', '\n') AS fed",
            r"if(endswith(fed, '\n'), left(fed, length(fed) - 1), fed) AS text",
        )
        .drop("unmarked", "fed")
    )


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with ``line_no`` and ``line_text`` after the block's other columns."""
    lines_df = blocks_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line_text")
    )
    return lines_df.withColumn(
        "line_no", F.col("first_line_no") + F.col("line_no")
    ).drop("first_line_no", "text")


def read_in_splits(
    spark: SparkSession, files: FileSizes, min_split_bytes: int, consecutive: bool
) -> DataFrame:
    """Read files in splits, returning ``location``, ``line_no`` and ``line_text`` for every line.

    Line numbers are exact in a file's first split. Later splits are numbered from their byte offset, so numbers
    increase monotonically but have gaps. ``consecutive`` removes the gaps with an extra pass to count lines per split.
    """
    bytes_per_task = max(
        sum(files.values()) // spark.sparkContext.defaultParallelism, MIN_TASK_BYTES
    )
    split_bytes = max(min(_max_split_bytes(spark), bytes_per_task), min_split_bytes)
    # Setting the open cost to the split size gives each split its own task.
    scan_df = _scan_text(
        spark, files, False, openCostInBytes=split_bytes, maxPartitionBytes=split_bytes
    )
    lines_df = scan_df.withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) + 1
    )
    split_keys = ["location", "split_start"]
    split_start = F.col("split_start")
    position = F.col("place")
    # A split also reads a line starting exactly at its end, so the first split may have one more line than bytes.
    line_no = F.when(split_start > 0, split_start + 1).otherwise(0) + position
    if consecutive:
        line_offset = F.sum("count").over(
            Window.partitionBy("location").orderBy(split_start)
        ) - F.col("count")
        splits_df = materialize(
            lines_df.groupBy(*split_keys).count().withColumn("before", line_offset),
            "splits",
        )
        lines_df = skew_aware_join(
            lines_df, splits_df, split_keys, "left", spread_by=position
        )
        line_no = F.when(
            position <= F.col("count"), F.col("before") + position
        ).otherwise(file_changed_error())
    return lines_df.select(
        "location", line_no.alias("line_no"), F.col("stored").alias("line_text")
    )


def file_changed_error() -> Column:
    return F.raise_error(
        F.concat(F.lit("Files changed while they were read, such as "), "location")
    )


def _max_split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _scan_text(
    spark: SparkSession, files: FileSizes, whole: bool, **packing: int
) -> DataFrame:
    if whole and len(files) > MAX_BLOCKS_BY_TEXT_SOURCE:
        scan_df = scan_files(spark, files, "binaryFile", {}, **packing).withColumn(
            "value", F.expr("string(content)")
        )
    else:
        scan_df = scan_files(spark, files, "text", {"wholetext": whole}, **packing)
    return scan_df.selectExpr(
        "location", "split_start", "make_valid_utf8(value) AS stored"
    )


def scan_files(
    spark: SparkSession, files: FileSizes, source: str, options: Mapping, **packing: int
) -> DataFrame:
    """Read files with a Spark file source, adding each row's ``location`` and ``split_start``.

    The scan is bound to a cloned session and keeps its settings, so it is partitioned the same way on every run.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    settings = {f"files.{name}": value for name, value in packing.items()}
    settings |= {
        "sources.useV1SourceList": "text,parquet",
        "parser.escapedStringLiterals": False,
    }
    settings["sources.parallelPartitionDiscovery.parallelism"] = (
        spark.sparkContext.defaultParallelism
    )
    if all(location.startswith("file:") for location in files):
        settings["sources.parallelPartitionDiscovery.threshold"] = (
            MAX_SERIAL_LOCAL_FILES
        )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for name, value in settings.items():
        scan_session.conf.set(f"spark.sql.{name}", value)

    reader = scan_session.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    reader = reader.format(source).options(recursiveFileLookup=True, **options)
    # Pass the paths as one string, since a Python list would need one Py4J call per path.
    joined_paths = "\0".join(
        Folder(scan_session, location).pattern for location in sorted(files)
    )
    java_paths = (
        getattr(spark._jvm, "java.util.regex.Pattern").compile("\0").split(joined_paths)
    )
    return DataFrame(reader._jreader.load(java_paths), scan_session).selectExpr(
        "_metadata.file_path AS uri",
        "if(contains(uri, '%'), url_decode(replace(uri, '+', '%2B')), uri) AS location",
        "_metadata.file_block_start AS split_start",
        "*",
    )
