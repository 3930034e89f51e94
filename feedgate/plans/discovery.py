"""Discover a zone's schema and partitions and register it as a catalog table.

Discovery is additive: rerunning it registers new columns and partitions and keeps existing ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.functions.text import first_folder
from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.sinks.published import PublishedPartitions
from feedgate.sinks.swap import complete_pending_swaps
from feedgate.sinks.zones import list_day_partitions, partition_path, day_values
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.csv_files import CsvTree, raw_zone_tree, merge_names
from feedgate.sources.manifest import FOLDER_COLUMN, ProbeDepth
from feedgate.sources.rows import LINEAGE_COLUMNS
from feedgate.sources.zones import scan_run_folders, list_zone_entries
from feedgate.storage import Folder, Location, collect_at_most

MAX_PARTITIONS = 1_000_000
# Partition value for files stored directly in the root of the processed zone.
ROOT_PARTITION = "_root"

_FOLDER_FIELD = StructField(FOLDER_COLUMN, StringType())


def register_raw(
    spark: SparkSession, root: Location, table_name: str, columns: Sequence[str]
) -> None:
    """Register a CSV tree without reading its files, or add ``columns`` to its existing table."""
    fields = [*(StructField(name, StringType()) for name in columns), _FOLDER_FIELD]
    CatalogTable(spark, table_name).register(
        Folder.at(spark, root), "csv", fields, [FOLDER_COLUMN]
    )


def discover_raw(
    spark: SparkSession,
    root: Location,
    table_name: str,
    known_columns: Sequence[str] = (),
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Register a CSV tree with the union of its header columns and its top-level folders as partitions.

    ``manifest_df`` restricts discovery, for example to new files. If it is omitted, only headers are read.
    Returns the manifest used.
    """
    tree = raw_zone_tree(Folder.at(spark, root))
    table = CatalogTable(spark, table_name)
    manifest_df = (
        tree.manifest(ProbeDepth.HEADER) if manifest_df is None else manifest_df
    )
    columns = merge_names(known_columns, tree.inspect(manifest_df).columns)
    if columns or table.exists():
        register_raw(spark, tree.root, table_name, columns)
        folders_df = (
            manifest_df.select(first_folder(F.col("file_path"))).dropna().distinct()
        )
        folder_names = [
            row[0]
            for row in collect_at_most(
                folders_df, MAX_PARTITIONS, f"folders in {tree.root}"
            )
        ]
        table.add_partitions(
            ({FOLDER_COLUMN: name}, tree.root / name) for name in folder_names
        )
    return manifest_df


def describe_columns(manifest_df: DataFrame) -> DataFrame:
    """Return file counts, first and last folder, and position range for each header column in a manifest."""
    with_header_df = manifest_df.filter(F.size("header") > 0)
    columns_df = with_header_df.select(
        first_folder(F.col("file_path")).alias("folder"),
        F.posexplode("header").alias("index", "column_name"),
    )
    return columns_df.groupBy("column_name").agg(
        F.lit("string").alias("data_type"),
        F.count("*").alias("files"),
        (with_header_df.agg(F.count("*")).scalar() - F.count("*")).alias(
            "files_without"
        ),
        F.min("folder").alias("first_folder"),
        F.max("folder").alias("last_folder"),
        (F.min("index") + 1).alias("min_position"),
        (F.max("index") + 1).alias("max_position"),
    )


def describe_partitions(tree: CsvTree, manifest_df: DataFrame) -> DataFrame:
    """Return the file count, row count, column names and distinct header count for each top-level folder."""
    manifest_df = manifest_df.withColumn(
        FOLDER_COLUMN, first_folder(F.col("file_path"))
    )
    layouts_df = manifest_df.groupBy(FOLDER_COLUMN, "header").agg(
        F.count("*").alias("files")
    )
    file_counts_df = layouts_df.groupBy(FOLDER_COLUMN).agg(
        F.sum("files").alias("files"), F.count_if(F.size("header") > 0).alias("layouts")
    )
    header_names_df = layouts_df.select(
        FOLDER_COLUMN, F.explode("header").alias("name")
    )
    columns_df = header_names_df.groupBy(FOLDER_COLUMN).agg(
        F.sort_array(F.collect_set("name")).alias("column_names")
    )
    row_counts_df = (
        tree.fields(manifest_df, [FOLDER_COLUMN])
        .groupBy(FOLDER_COLUMN)
        .agg(F.count("*").alias("row_count"))
    )
    return (
        file_counts_df.join(row_counts_df, FOLDER_COLUMN, "left")
        .join(columns_df, FOLDER_COLUMN, "left")
        .select(
            FOLDER_COLUMN,
            "files",
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.coalesce("column_names", F.array()).alias("column_names"),
            "layouts",
        )
    )


def publish_processed(
    spark: SparkSession, root: Location, table_name: str, feed: Feed = EMPLOYEE_FEED
) -> None:
    """Register the processed zone with one partition per run folder, plus one for any files in its root.

    Only new folders and root files are scanned. Partitions replaced by compaction are dropped.
    As in the curated zone, lineage columns stay in the data files but are excluded from the table schema.
    """
    root, table = Folder.at(spark, root), CatalogTable(spark, table_name)
    complete_pending_swaps(root)
    entries = list_zone_entries(root)
    registered = (
        {unquote(name.partition("=")[2]) for name in table.partitions()}
        if table.exists()
        else set()
    )
    paths_to_scan = [
        root / name
        for name, is_folder in entries.items()
        if not is_folder or name not in registered
    ]
    fields = {
        field.name.lower(): field for field in StructType.fromDDL(feed.processed_schema)
    }
    for field in scan_run_folders(paths_to_scan).schema if paths_to_scan else []:
        if field.name not in LINEAGE_COLUMNS:
            fields.setdefault(field.name.lower(), field)
    root.create()
    table.register(root, "parquet", [*fields.values(), _FOLDER_FIELD], [FOLDER_COLUMN])
    partitions = dict(
        (name, root / name) if is_folder else (ROOT_PARTITION, root)
        for name, is_folder in entries.items()
    )
    table.drop_partitions(
        {FOLDER_COLUMN: name} for name in registered - partitions.keys()
    )
    table.add_partitions(
        ({FOLDER_COLUMN: name}, partitions[name])
        for name in partitions.keys() - registered
    )


def publish_curated(
    spark: SparkSession, root: Location, table_name: str, feed: Feed = EMPLOYEE_FEED
) -> None:
    """Register the curated zone and its daily partitions, and drop partitions that no longer exist."""
    root, table = Folder.at(spark, root), CatalogTable(spark, table_name)
    root.create()
    table.register(
        root, "parquet", feed.curated_schema(spark).fields, PARTITION_COLUMNS
    )
    PublishedPartitions(table).settle(root)
    registered = set(table.partitions())
    partitions = {
        partition_path(values): (values, folder)
        for values, folder in list_day_partitions(root)
    }
    table.drop_partitions(map(day_values, registered - partitions.keys()))
    table.add_partitions(partitions[path] for path in partitions.keys() - registered)
