"""Restore archived files to a folder so they can be replayed through file-based jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import has_column, map_elements, named, find_positions
from feedgate.functions.csv import format_field, join_fields
from feedgate.operators.skew import repartition_by_hash, skew_aware_join
from feedgate.storage import Folder, build_file_access, scratch_table

LINES_PER_BLOCK = 5000
# Keep row groups of stored blocks small, since a reader loads an entire row group into memory.
BLOCKS_PER_ROW_GROUP = 256


def restore_deliveries(root: Folder, manifest: DataFrame, lines: DataFrame) -> None:
    """Write each file in ``manifest`` from its ``header_line``, ``crlf``, ``codec`` and ``lines``.

    A null header produces a zero-byte file, and an empty header a single line terminator. Lines are
    concatenated into blocks in parallel, so the only serial work per file is a single task
    appending those blocks.
    """
    _write_files(root, _build_delivery_chunks(manifest, lines))


def restore_feed_files(
    root: Folder, files: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> None:
    """Write each of ``files`` as CSV: its ``header_names`` followed by its ``rows``, quoted where needed.

    Header names are matched to ``columns`` case-insensitively. Each unmatched name takes the next entry in the
    row's ``other_values``, and any remaining entries are appended as extra fields.
    """
    _write_files(root, _build_feed_chunks(files, rows, columns))


def restore_feed_in_batches(
    root: Folder,
    files: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    batch_column: Column,
) -> Callable[[int], None]:
    """Prepare a batched ``restore_feed_files`` and return a function that writes the files for a given batch ID.

    ``rows`` are read and joined to their files only once, then stored in a scratch table partitioned by
    ``batch_column``. Files with a null batch ID are never written.
    """
    batched_files = files.withColumn("turn", batch_column.cast("int")).dropna(
        subset="turn"
    )
    chunks = _build_feed_chunks(batched_files, rows, columns, ["turn"])
    table = scratch_table(root.spark, "turns")
    chunks.write.option("parquet.block.row.count.limit", BLOCKS_PER_ROW_GROUP).parquet(
        table.path, partitionBy="turn"
    )
    stored_chunks = root.spark.read.schema(chunks.schema).parquet(table.pattern)
    return lambda batch_id: _write_files(
        root, stored_chunks.filter(F.col("turn") == batch_id).drop("turn")
    )


def restore_documents(root: Folder, documents: DataFrame) -> None:
    """Write each row's ``text``, unchanged, to its ``file_path``."""
    _write_files(
        root,
        documents.select(
            "file_path", F.lit(0).alias("block"), F.lit(False).alias("gzip"), "text"
        ),
    )


def _build_delivery_chunks(
    manifest: DataFrame, lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build text chunks for each file's header and blocks, retaining ``extra_columns``, which both inputs must have."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    file_keys = ["file_path", *extra_columns]
    partitioned = lines if "block" in lines.columns else _repartition_by_block(lines)
    blocks = partitioned.groupBy(*file_keys, "block").agg(
        F.array_join(sorted_lines["line_text"], "\n").alias("text")
    )
    files = manifest.withColumn(
        "gzip", (F.col("codec") == "gzip") & F.col("header_line").isNotNull()
    )
    body_chunks = blocks.join(files.filter(F.col("header_line") != ""), file_keys)
    chunks = files.withColumn("text", F.col("header_line")).unionByName(
        body_chunks, allowMissingColumns=True
    )

    text = F.coalesce(F.concat("text", F.lit("\n")), F.lit(""))
    with_line_endings = F.when(
        F.col("crlf"), F.replace(text, F.lit("\n"), F.lit("\r\n"))
    ).otherwise(text)
    return chunks.select(*file_keys, "block", "gzip", with_line_endings.alias("text"))


def _build_feed_chunks(
    files: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Serialize rows to CSV chunks via ``_build_delivery_chunks``, retaining ``extra_columns`` from ``files``."""
    header = F.col("header_names")
    file_keys = ["file_path", *extra_columns]
    manifest = files.select(
        *file_keys,
        "crlf",
        F.when(F.col("file_path").endswith(".gz"), "gzip")
        .otherwise("none")
        .alias("codec"),
        F.when(
            F.size(header) > 0, join_fields(F.transform(header, format_field))
        ).alias("header_line"),
    )
    known_positions = find_positions(
        F.lit([name.lower() for name in columns]),
        F.transform(header, lambda name: F.lower(name)),
    )
    layouts = files.select(*file_keys, known_positions.alias("known"))
    unmatched_offsets = F.transform(
        "known",
        lambda _, i: F.size(F.filter(F.slice("known", 1, i), lambda pos: pos < 0)),
    )
    layouts = layouts.select(
        *file_keys,
        F.zip_with(
            "known",
            unmatched_offsets,
            lambda pos, offset: F.when(pos < 0, len(columns) + offset).otherwise(pos),
        ).alias("positions"),
        F.size(F.filter("known", lambda pos: pos < 0)).alias("named_others"),
    )
    partitioned = _repartition_by_block(
        skew_aware_join(rows, layouts, "file_path", spread_by=F.col("line_no"))
    )

    # Avoid higher-order functions where possible: even one disables whole-stage codegen for the projection.
    values = F.array(*(format_field(named(name)) for name in columns))
    max_fields = files.agg(F.max(F.size(header))).first()[0]
    fields = map_elements(
        F.col("positions"), lambda pos: F.get("values", pos), max_fields
    )
    if has_column(rows, "other_values"):
        values = F.concat(
            values, F.transform(F.coalesce("other_values", F.array()), format_field)
        )
        fields = F.concat(
            fields,
            F.slice(
                "values", len(columns) + F.col("named_others") + 1, F.size("values")
            ),
        )
    formatted = partitioned.withColumn("values", values).withColumn("fields", fields)
    lines = formatted.select(
        *file_keys, "block", "line_no", join_fields(F.col("fields")).alias("line_text")
    )
    return _build_delivery_chunks(manifest, lines, extra_columns)


def _repartition_by_block(lines: DataFrame) -> DataFrame:
    """Repartition by file and block. The shuffle is needed anyway, and doing it early balances skewed input."""
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    return blocks.repartition("file_path", "block")


def _write_files(root: Folder, chunks: DataFrame) -> None:
    """Write chunks to files, staging them next to ``root`` so that partial files never appear under it."""
    staging = root.parent.staging()
    for folder in (root, staging):
        folder.create()
    write = partial(
        build_file_access(root.spark, [root.path]).write, root.path, staging.path
    )
    sorted_chunks = repartition_by_hash(
        chunks, root.spark.sparkContext.defaultParallelism, "file_path"
    ).sortWithinPartitions("file_path", "block")
    sorted_chunks.mapInArrow(write, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    staging.discard()
