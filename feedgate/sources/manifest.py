"""Build manifests: one row per file, holding the metadata available without parsing its rows.

=============  ==========================================================================
``file_path``  path relative to the root, or the full path or URI that was requested
``exists``     false if the requested path is missing
``is_empty``   true for a zero-byte file
``codec``      compression codec: ``gzip`` or ``none``
``readable``   non-empty, not corrupt, and gzip-compressed if and only if its name ends in ``.gz``
``read_error`` why the read failed; null for gzip without a ``.gz`` extension, which decodes as garbage
``header``     column names parsed from ``header_line``; none unless the file is readable
``landed_at``  arrival time
=============  ==========================================================================

Truncation can only be detected at the end of an archive, so every gzip file, regardless of size, is decompressed
once while the manifest is built. That pass validates the file and, if rows will be read, stores the text as small
blocks that can be parsed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from enum import Enum, auto
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedgate.functions.columns import optional_column, with_pushdown_barrier
from feedgate.functions.csv import Quoting, header_names
from feedgate.functions.dates import timestamp_literal
from feedgate.operators.skew import repartition_by_hash
from feedgate.sources.connector import (
    TaskFunction,
    list_through_connector,
    map_files,
    map_files_in_batches,
)
from feedgate.sources.file_tasks import (
    BLOCK_SCHEMA,
    ENTRY_SCHEMA,
    PROBE_SCHEMA,
    FileAccess,
)
from feedgate.sources.text_files import (
    SPARK_UNSUPPORTED_PATH_PATTERN,
    estimate_task_count,
)
from feedgate.storage import (
    STORE_PATTERN,
    Folder,
    collect_at_most,
    find_connector_stores,
    build_file_access,
    materialize,
    scratch_table,
)

# Number of folder levels whose entries are repartitioned before each task lists its subtrees recursively.
FAN_OUT_LEVELS = 3
MAX_STORES = 1000
COMPRESSED_BYTES_PER_TASK = 64 << 20
# Keep row groups of decompressed blocks small: readers load a whole row group, and splits cannot divide one.
BLOCKS_PER_ROW_GROUP = 128
FOLDER_COLUMN = "partition_0"
# Success markers and uncommitted output from Spark's writers.
INTERNAL_PATH_PATTERN = r"(^|/)(_SUCCESS|_temporary/.*|_staging/.*)\z"
EPOCH = datetime(1970, 1, 1)


class ProbeDepth(Enum):
    """How much of each gzip file to read when building a manifest.

    ``HEADER`` reads only the header, ``VERDICT`` validates the whole file, and ``TEXT`` also stores its text.
    """

    HEADER = auto()
    VERDICT = auto()
    TEXT = auto()


def create_paths_df(
    spark: SparkSession, paths: Sequence[str], numbered_as: str | None = None
) -> DataFrame:
    """Create a DataFrame with a ``file_path`` column and, optionally, a 1-based index column named ``numbered_as``."""
    index_column = (
        {numbered_as: pa.array(range(1, len(paths) + 1), pa.int64())}
        if numbered_as
        else {}
    )
    return spark.createDataFrame(
        pa.table({**index_column, "file_path": pa.array(paths, pa.string())})
    )


def list_files(
    root: Folder, written_by_spark: bool = False, folders: Column | None = None
) -> DataFrame:
    """Return the ``file_path`` of every file under ``root``, including empty files and names starting with ``_``.

    Spark's internal files are excluded only if ``written_by_spark`` is set. ``folders`` is a predicate on
    ``FOLDER_COLUMN``, which holds the top-level folder name, or null for a file directly under ``root``.
    Folders that do not match are pruned without being listed.
    """
    if not root.exists():
        raise FileNotFoundError(f"{root} does not exist")

    def filter_top_level(entries_df: DataFrame) -> DataFrame:
        if folders is None:
            return entries_df
        with_folder_df = entries_df.withColumn(
            FOLDER_COLUMN, F.when(F.col("is_folder"), F.col("file_path"))
        )
        return with_folder_df.where(folders).drop(FOLDER_COLUMN)

    list_fn = (
        list_through_connector
        if find_connector_stores(root.spark, [root.path])
        else _list_in_tasks
    )
    paths_df = list_fn(root, filter_top_level)
    return (
        paths_df.where(~F.col("file_path").rlike(INTERNAL_PATH_PATTERN))
        if written_by_spark
        else paths_df
    )


def resolve_location(root: Folder) -> Column:
    """Resolve ``file_path`` against ``root``, returning null for a path that is invalid or escapes ``root``."""
    path = F.col("file_path")
    return F.when(
        ~path.rlike(r"(^|/)\.{0,2}(/|\z)|\x00"),
        F.concat(F.lit(f"{root.path.rstrip('/')}/"), path),
    )


def probe_files(
    root: Folder,
    paths: DataFrame,
    quoting: Quoting = Quoting.BACKSLASH,
    depth: ProbeDepth = ProbeDepth.TEXT,
    by_content: bool = False,
) -> DataFrame:
    """Build a manifest by probing each ``file_path`` in ``paths``.

    The result also has ``location``, ``size``, ``header_no``, ``has_rows`` and ``crlf``, and ``landed_at`` is the
    modification time in UTC. It is materialized so that downstream steps see the same files and none is probed twice.
    ``by_content`` detects the codec from the content, so a wrong extension does not make a file unreadable.
    """
    locations_df = _repartition_paths(
        paths.select("file_path", resolve_location(root).alias("location"))
    )
    return _apply_probe_depth(
        _probed(locations_df, [root.path], quoting, by_content), depth
    )


def probe_named_files(
    paths: DataFrame, root: Folder | None = None, depth: ProbeDepth = ProbeDepth.TEXT
) -> DataFrame:
    """Like ``probe_files``, but ``file_path`` may also be an absolute path or a URI in any store.

    Paths are literal, not percent-encoded. Files on a file system the session does not support are reported missing.
    """
    spark = paths.sparkSession
    path = F.col("file_path")
    store = F.when(
        path.rlike(f"{STORE_PATTERN}|^/"), F.regexp_extract(path, STORE_PATTERN, 0)
    )
    store_rows = collect_at_most(
        paths.select(store.alias("store")).dropna().distinct(), MAX_STORES, "stores"
    )
    roots = {
        row.store: store_root
        for row in store_rows
        if (store_root := _get_store_root(spark, row.store))
    }

    parsed_df = paths.select(path.alias("name"), store.alias("store"))
    parsed_df = parsed_df.withColumn(
        "file_path", F.regexp_replace("name", f"{STORE_PATTERN}/+|^/+", "")
    )
    store_locations = [
        F.when(F.col("store") == name, resolve_location(store_root))
        for name, store_root in roots.items()
    ]
    default_location = (
        F.when(F.col("store").isNull(), resolve_location(root))
        if root
        else F.lit(None).cast("string")
    )
    locations_df = parsed_df.select(
        F.col("name").alias("file_path"),
        F.coalesce(default_location, *store_locations).alias("location"),
    )
    root_paths = [
        store_root.path for store_root in (root, *roots.values()) if store_root
    ]
    return _apply_probe_depth(
        _probed(_repartition_paths(locations_df), root_paths, Quoting.BACKSLASH, False),
        depth,
    )


def needs_unpacking() -> Column:
    """Return a predicate for files that a task must unpack because Spark's file sources cannot split or open them."""
    return (F.col("codec") == "gzip") | F.col("location").rlike(
        SPARK_UNSUPPORTED_PATH_PATTERN
    )


def validate_gzip_files(
    files: DataFrame, keep_text: Column, file_filter: Column | None = None
) -> DataFrame:
    """Validate the gzip files in a header-only manifest, optionally restricted by ``file_filter``.

    A corrupt archive is marked unreadable without affecting other files. Where ``keep_text`` is true, the same
    pass writes the file's text to a scratch table and records the table's path in ``unpacked_in``.
    """
    spark = files.sparkSession
    should_unpack = (
        F.col("readable") & needs_unpacking() & (keep_text | (F.col("codec") == "gzip"))
    )
    should_unpack = (
        should_unpack if file_filter is None else should_unpack & file_filter
    )
    pending_df = files.where(should_unpack).select(
        "file_no", "location", keep_text.alias("keep_text"), "size"
    )
    stores = F.collect_set(
        F.concat(F.regexp_extract("location", STORE_PATTERN, 0), F.lit("/"))
    )
    total_bytes, n_files, roots = pending_df.agg(
        F.sum("size"), F.count("*"), stores
    ).first()
    if not total_bytes:
        return files

    n_tasks = max(
        math.ceil(total_bytes / COMPRESSED_BYTES_PER_TASK),
        estimate_task_count(spark, total_bytes, n_files),
    )
    repartitioned_df = repartition_by_hash(pending_df.drop("size"), n_tasks, "file_no")
    table = scratch_table(spark, "unpacked")
    for blocks_df in map_files_in_batches(
        repartitioned_df, roots, FileAccess.unpack, from_arrow_schema(BLOCK_SCHEMA)
    ):
        blocks_df.write.option(
            "parquet.block.row.count.limit", BLOCKS_PER_ROW_GROUP
        ).parquet(table.path, mode="append")

    corrupt_df = read_decompressed_blocks(table).select("file_no", "damage").dropna()
    is_valid = F.col("damage").isNull()
    column_updates = {
        **{name: F.col(name) & is_valid for name in ("readable", "has_rows", "crlf")},
        "read_error": F.coalesce("damage", "read_error"),
        "header_line": F.when(is_valid, F.col("header_line")),
        "header": F.when(is_valid, F.col("header")).otherwise(F.array()),
        "unpacked_in": F.when(should_unpack & keep_text, table.path),
    }
    return (
        files.join(corrupt_df, "file_no", "left")
        .withColumns(column_updates)
        .select(files.columns)
    )


def read_decompressed_blocks(table: Folder) -> DataFrame:
    return table.spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
        table.pattern
    )


def fetch_as_blocks(
    root: Folder, files: DataFrame, fetch: TaskFunction = FileAccess.fetch
) -> DataFrame:
    """Read files under ``root`` with ``fetch``, returning ``location``, ``first_line_no`` and ``text`` per block."""
    repartitioned_df = repartition_by_hash(
        files.select("location"), root.spark.sparkContext.defaultParallelism, "location"
    )
    return map_files(
        repartitioned_df,
        [root.path],
        fetch,
        "location string, first_line_no long, text string",
    )


def manifest_from_listing(deliveries: DataFrame) -> DataFrame:
    """Build a manifest from a stored listing with ``file_path``, ``landed_at``, ``codec`` and ``header_line``.

    The listing may also have a ``read_error`` column for corrupt files.
    """
    has_bytes = F.col("header_line").isNotNull()
    read_error = optional_column(deliveries, "read_error")
    has_gz_extension = F.col("file_path").endswith(".gz")
    is_gzip = F.col("codec") == "gzip"
    readable = has_bytes & (has_gz_extension == is_gzip) & read_error.isNull()
    manifest_df = deliveries.select(
        "file_path",
        F.lit(True).alias("exists"),
        (~has_bytes).alias("is_empty"),
        "codec",
        readable.alias("readable"),
        F.coalesce(
            read_error,
            F.when(has_bytes & has_gz_extension & ~is_gzip, "Not a gzipped file"),
        ).alias("read_error"),
        F.when(readable, F.col("header_line")).alias("header_line"),
        "landed_at",
    )
    return with_pushdown_barrier(
        manifest_df, "header", header_names(F.col("header_line"))
    )


def _list_in_tasks(
    root: Folder, keep_top: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    expand = partial(
        build_file_access(root.spark, [root.path]).expand, root.path.rstrip("/")
    )
    schema = from_arrow_schema(ENTRY_SCHEMA)
    root_df = root.spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"), F.lit(True).alias("is_folder")
    )
    entries_df = keep_top(root_df.mapInArrow(partial(expand, False), schema))
    for level in range(1, FAN_OUT_LEVELS + 1):
        entries_df = _repartition_paths(entries_df).mapInArrow(
            partial(expand, level == FAN_OUT_LEVELS), schema
        )
    return entries_df.select("file_path")


def _apply_probe_depth(probed_df: DataFrame, depth: ProbeDepth) -> DataFrame:
    manifest_df = materialize(probed_df, "manifest")
    validated_df = (
        manifest_df
        if depth is ProbeDepth.HEADER
        else validate_gzip_files(manifest_df, F.lit(depth is ProbeDepth.TEXT))
    )
    return (
        manifest_df
        if validated_df is manifest_df
        else materialize(validated_df, "manifest")
    )


def _probed(
    located: DataFrame, roots: Sequence[str], quoting: Quoting, by_content: bool
) -> DataFrame:
    schema = StructType(located.schema.fields + from_arrow_schema(PROBE_SCHEMA).fields)
    probed_df = map_files(
        located,
        roots,
        lambda access, batches: access.probe(by_content, batches),
        schema,
        openings=True,
    )
    return probed_df.select(
        "file_path",
        "location",
        F.col("size").isNotNull().alias("exists"),
        F.col("size").eqNullSafe(0).alias("is_empty"),
        F.when(F.col("stored_gzip"), "gzip").otherwise("none").alias("codec"),
        F.col("header_line").isNotNull().alias("readable"),
        "read_error",
        "header_line",
        header_names(F.col("header_line"), quoting).alias("header"),
        F.timestamp_add(
            "MICROSECOND", "modified_micros", timestamp_literal(EPOCH)
        ).alias("landed_at"),
        "size",
        "header_no",
        "header_offset",
        F.col("has_rows").eqNullSafe(True).alias("has_rows"),
        F.col("crlf").eqNullSafe(True).alias("crlf"),
        F.monotonically_increasing_id().alias("file_no"),
        F.lit(None).cast("string").alias("unpacked_in"),
    )


def _get_store_root(spark: SparkSession, store: str) -> Folder | None:
    try:
        return Folder.at(spark, f"{store}/")
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            != "UnsupportedFileSystemException"
        ):
            raise
        return None


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths to parallelize file I/O. Spark would otherwise coalesce these small rows into one task."""
    return repartition_by_hash(
        paths, paths.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
