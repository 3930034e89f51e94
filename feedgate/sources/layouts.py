"""Read lines from many files and attach per-file metadata without joining lines to the manifest.

The metadata a reader needs, such as column positions, has low cardinality. Its distinct values, called
*layouts*, are embedded in the query plan as a literal lookup table. A small file looks up its layout once, using
the header in its own text. Large files get one scan per layout, since most splits do not contain the header. This
avoids shuffling lines or doing per-line lookups, regardless of the number of files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedgate.functions.columns import constant, with_pushdown_barrier
from feedgate.sources import text_files
from feedgate.sources.manifest import needs_unpacking, read_decompressed_blocks
from feedgate.storage import STORE_PATTERN, Folder, collect_at_most

BASE_COLUMNS = ("file_path", "line_no", "line_text")
# Capped because each file does a linear search over the headers in its scan.
MAX_HEADERS_PER_SCAN = 2000


def read_lines_after_header(
    files: DataFrame, keep: Sequence[str], max_files: int, consecutive: bool = False
) -> DataFrame:
    """Return ``BASE_COLUMNS`` and the manifest columns in ``keep`` for the lines after each file's header.

    The header is skipped by position, so later lines identical to it are kept. ``line_no`` is 1-based and
    has gaps between the splits of a large file unless ``consecutive`` is set.
    """
    spark = files.sparkSession
    metadata_cols = [name for name in dict.fromkeys(keep) if name not in BASE_COLUMNS]
    # location and file_path share a suffix, so the path can be rebuilt from a prefix and length common to many files.
    path = F.col("file_path")
    suffix_length = F.length(
        F.regexp_replace("file_path", f"{STORE_PATTERN}/+|^/+", "")
    )
    path_cols = [
        F.left(path, F.length(path) - suffix_length).alias("prefix"),
        (F.length("location") - suffix_length).alias("root_length"),
    ]
    layouts_df = files.filter("has_rows").withColumn(
        "layout", F.struct("header_no", *path_cols, *metadata_cols)
    )
    read_plan_df = layouts_df.select(
        *("location", "size", "header_offset", "file_no", "unpacked_in"),
        needs_unpacking().alias("needs_unpacking"),
        _header_key(F.col("header_no"), F.col("header_line")).alias("head"),
        F.to_json("layout").alias("layout"),
    )
    read_plan = collect_at_most(read_plan_df, max_files, "files in one read")
    layout_ids = {
        layout: layout_id
        for layout_id, layout in enumerate(
            dict.fromkeys(file.layout for file in read_plan)
        )
    }
    layout_schema = layouts_df.schema["layout"].dataType.toNullable()

    def flatten_layout(df: DataFrame) -> DataFrame:
        file_path = F.concat(
            "layout.prefix", F.substr("location", F.col("layout.root_length") + 1)
        )
        return df.select(
            file_path.alias("file_path"),
            "layout.*",
            *df.drop("location", "layout").columns,
        )

    decompressed_files, small_files, large_files = _split_by_read_strategy(
        read_plan, text_files.max_block_bytes(spark)
    )
    # Starting the union from an empty DataFrame also keeps the result in the caller's session.
    empty_df = spark.sql(
        "SELECT '' AS location, 0L AS first_line_no, '' AS text, 0 AS layout WHERE false"
    )
    blocks_df = reduce(
        DataFrame.union,
        [
            empty_df,
            *_scan_small_files(spark, small_files, layout_ids),
            *_scan_decompressed_files(spark, decompressed_files, layout_ids),
        ],
    )
    layout_lookup = F.from_json(
        F.lit(f"[{','.join(layout_ids)}]"), ArrayType(layout_schema)
    )
    line_dfs = [
        text_files.explode_blocks(
            flatten_layout(
                with_pushdown_barrier(
                    blocks_df, "layout", F.get(layout_lookup, "layout")
                )
            )
        )
    ]
    for layout, group in _group_files(large_files, lambda file: file.layout):
        lines_df = text_files.read_in_splits(
            spark,
            _sizes_by_location(group),
            max(file.header_offset for file in group),
            consecutive,
        )
        line_dfs.append(
            flatten_layout(
                lines_df.withColumn("layout", F.from_json(F.lit(layout), layout_schema))
            )
        )
    return (
        reduce(DataFrame.union, line_dfs)
        .filter("line_no > header_no")
        .select(*BASE_COLUMNS, *metadata_cols)
    )


def _split_by_read_strategy(
    read_plan: list[Row], max_block_bytes: int
) -> tuple[list[Row], list[Row], list[Row]]:
    decompressed_files = []
    small_files = []
    large_files = []
    for file in read_plan:
        if file.needs_unpacking and not file.unpacked_in:
            raise ValueError(
                f"The manifest was taken without the text of {file.location}"
            )
        # Decoders may handle invalid UTF-8 differently, so a header containing it cannot be a lookup key.
        is_small = file.size <= max_block_bytes and "\ufffd" not in file.head
        (
            decompressed_files
            if file.needs_unpacking
            else small_files if is_small else large_files
        ).append(file)
    return decompressed_files, small_files, large_files


def _scan_small_files(
    spark: SparkSession, files: list[Row], numbers: dict[str, int]
) -> Iterator[DataFrame]:
    """Yield blocks tagged with their layout ID. Files with the same header but different layouts get separate scans."""
    seen_headers: dict[str, tuple[int, dict[str, int]]] = {}

    def assign_scan_key(file: Row) -> tuple[int, int]:
        header_index, variants = seen_headers.setdefault(
            file.head, (len(seen_headers), {})
        )
        return header_index // MAX_HEADERS_PER_SCAN, variants.setdefault(
            file.layout, len(variants)
        )

    leading_lines = F.split(F.regexp_extract("text", r"\A[ \n]*+[^\n]*+", 0), "\n")
    header_key = _header_key(F.size("opening"), F.element_at("opening", -1))
    for _, group in _group_files(files, assign_scan_key):
        layout_ids_by_header = {file.head: numbers[file.layout] for file in group}
        position = F.array_position(
            constant(list(layout_ids_by_header), "array<string>"), header_key
        ).cast("int")
        layout_id = F.get(
            constant(list(layout_ids_by_header.values()), "array<int>"), position - 1
        )
        layout = F.coalesce(layout_id, text_files.file_changed_error())
        blocks_df = text_files.read_as_blocks(spark, _sizes_by_location(group))
        yield blocks_df.withColumn("opening", leading_lines).select(
            *blocks_df.columns, layout
        )


def _scan_decompressed_files(
    spark: SparkSession, files: list[Row], numbers: dict[str, int]
) -> Iterator[DataFrame]:
    """Yield the stored decompressed blocks of the given files. The broadcast side is only 12 bytes per file."""
    for table_path, group in _group_files(files, lambda file: file.unpacked_in):
        file_layouts = dict.fromkeys(
            (file.file_no, numbers[file.layout]) for file in group
        )
        lookup_table = pa.table(
            list(zip(*file_layouts, strict=True)),
            schema=pa.schema({"file_no": "int64", "layout": "int32"}),
        )
        blocks_df = read_decompressed_blocks(Folder(spark, table_path)).filter(
            "text IS NOT NULL"
        )
        matched_df = blocks_df.join(
            F.broadcast(spark.createDataFrame(lookup_table)), "file_no"
        )
        yield matched_df.select("location", "first_line_no", "text", "layout")


def _header_key(header_no: Column, header_line: Column) -> Column:
    return F.concat_ws(":", header_no.cast("string"), header_line)


def _sizes_by_location(files: list[Row]) -> dict[str, int]:
    return {file.location: file.size for file in files}


def _group_files(
    files: list[Row], key: Callable[[Row], Hashable]
) -> Iterable[tuple[Hashable, list[Row]]]:
    groups = defaultdict(list)
    for file in files:
        groups[key(file)].append(file)
    return groups.items()
