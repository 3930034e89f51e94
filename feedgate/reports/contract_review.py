"""Review a configuration: contract coverage, change impact, and rules inferred from the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import MAX_CONTRACTS, Contract, Contracts, is_valid_pattern
from feedgate.functions.columns import with_pushdown_barrier
from feedgate.functions.dates import parse_date
from feedgate.operators.gate import (
    get_accepted_files,
    file_name,
    passes_file_checks,
    route_files,
)
from feedgate.operators.skew import (
    repartition_by_hash,
    skew_aware_join,
    shuffle_partitions,
)
from feedgate.sources.config import parse_configurations
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import read_rows_by_contract, read_rows_by_header
from feedgate.storage import collect_at_most, materialize

CANDIDATE_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM",
    "dd/MM/yyyy",
    "dd-MM-yyyy",
)
MANDATORY_MAX_NULL_PERCENT = 2
KEY_MIN_DISTINCT_PERCENT = 95
DATE_MIN_FIT_PERCENT = 90
# A distinct count uses about 300 bytes of task memory per value.
CELLS_PER_TASK = 250_000
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def summarize_contract_coverage(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Count the files matched by and routed to each contract, and list the earlier contracts that shadow it."""
    matches = with_pushdown_barrier(
        files.select("file_path"), "matches", contracts.all_matches(file_name())
    )
    exploded_matches = matches.select(
        F.get("matches", 0).alias("winner"), F.explode("matches").alias("contract_id")
    )
    is_first_match = F.col("winner") == F.col("contract_id")
    totals = exploded_matches.groupBy("contract_id").agg(
        F.count("*").alias("matched_files"),
        F.count_if(is_first_match).alias("won_files"),
        F.sort_array(F.collect_set(F.when(~is_first_match, F.col("winner")))).alias(
            "lost_to"
        ),
    )
    status = (
        F.when(F.col("matched_files") == 0, "unused")
        .when(F.col("won_files") == 0, "shadowed")
        .when(F.col("won_files") < F.col("matched_files"), "overlapping")
        .otherwise("clear")
    )
    coverage = (
        contracts.id_table(files.sparkSession)
        .join(totals, "contract_id", "left")
        .fillna(0)
    )
    return coverage.withColumns(
        {"lost_to": F.coalesce("lost_to", F.array()), "status": status}
    )


def parse_valid_drafts(documents: DataFrame) -> dict[str, Contracts]:
    """Return the drafts complete enough to validate files, keyed by path. Entry numbers serve as contract ids."""
    entries = documents.select("config_path").join(
        parse_configurations(documents), "config_path", "left"
    )
    collected = collect_at_most(
        entries.withColumn("contract_id", F.col("entry_no")),
        MAX_CONTRACTS,
        "draft entries",
    )
    entries_by_path = defaultdict(list)
    for entry in sorted(collected, key=lambda entry: entry.entry_no or 0):
        entries_by_path[entry.config_path] += [] if entry.entry_no is None else [entry]

    def is_valid(entry) -> bool:
        is_complete = (
            entry.file_name_pattern is not None and entry.expected_headers is not None
        )
        return is_complete and is_valid_pattern(
            documents.sparkSession, entry.file_name_pattern
        )

    return {
        path: Contracts(map(Contract.from_row, rows))
        for path, rows in entries_by_path.items()
        if all(map(is_valid, rows))
    }


def analyze_change_impact(
    deliveries: Deliveries, live_contracts: Contracts, drafts: dict[str, Contracts]
) -> DataFrame:
    """Return the files that a draft would accept and the live configuration rejects, or vice versa."""
    validated = route_files(deliveries.files, live_contracts).withColumns(
        {
            "live_contract_id": F.col("contract_id"),
            "was": passes_file_checks(live_contracts),
        }
    )
    result_columns = []
    for path, draft in drafts.items():
        result_columns.append(f"verdict_{len(result_columns)}")
        draft_result = F.struct(
            F.lit(path), F.col("contract_id"), passes_file_checks(draft)
        )
        validated = route_files(validated, draft).withColumn(
            result_columns[-1], draft_result
        )

    draft_results = F.array(*result_columns).cast(
        "array<struct<config_path:string,draft_entry_no:int,now:boolean>>"
    )
    changed = validated.select(
        "file_path", "live_contract_id", "was", F.inline(draft_results)
    ).filter("now != was")
    return changed.join(deliveries.row_counts(), "file_path", "left").select(
        "config_path",
        "file_path",
        F.when(F.col("now"), "newly_accepted")
        .otherwise("newly_rejected")
        .alias("change"),
        "live_contract_id",
        "draft_entry_no",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def infer_rules(
    deliveries: Deliveries, date_formats: Sequence[str] = CANDIDATE_DATE_FORMATS
) -> DataFrame:
    """Infer whether each column of each file layout is mandatory, a candidate key, or a date."""
    value = F.col("col")
    date_checks = {
        f"fits_{index}": parse_date(value, fmt).isNotNull()
        for index, fmt in enumerate(date_formats)
    }
    file_stats = _compute_column_stats_by_file(
        deliveries, {"null_rows": value.isNull(), **date_checks}
    )
    layout_stats = file_stats.groupBy(
        F.array_join(F.sort_array("header"), ",").alias("layout"),
        F.get("header", "pos").alias("column_name"),
    ).agg(
        *(F.sum(name).alias(name) for name in file_stats.drop("header", "pos").columns)
    )

    non_null_rows = F.col("row_count") - F.col("null_rows")
    is_mandatory = 100 * F.col("null_rows") <= MANDATORY_MAX_NULL_PERCENT * F.col(
        "row_count"
    )
    formats = [
        F.when(100 * F.col(name) >= DATE_MIN_FIT_PERCENT * non_null_rows, fmt)
        for name, fmt in zip(date_checks, date_formats)
    ]
    return layout_stats.select(
        "layout",
        "column_name",
        "row_count",
        "null_rows",
        is_mandatory.alias("mandatory"),
        (
            is_mandatory
            & (
                100 * F.col("distinct_values")
                >= KEY_MIN_DISTINCT_PERCENT * non_null_rows
            )
        ).alias("key_candidate"),
        F.when(
            non_null_rows > 0, F.coalesce(*formats, F.lit(None).cast("string"))
        ).alias("date_format"),
    )


def _compute_column_stats_by_file(
    deliveries: Deliveries, checks: dict[str, Column]
) -> DataFrame:
    """Run ``_compute_column_stats`` on all files, in tasks of about ``CELLS_PER_TASK`` values or fewer.

    A small file goes to a single partition, where its values are counted without another shuffle. A file larger
    than half the average partition is split across partitions and shuffled on a numeric id instead of its long path.
    """

    def get_partition_count(cell_count: int) -> int:
        return max(
            shuffle_partitions(deliveries.files.sparkSession),
            math.ceil(cell_count / CELLS_PER_TASK),
        )

    files = materialize(_get_files_with_cell_counts(deliveries), "file-sizes")
    total_cells = _count_cells(files)
    is_large = F.col("cells") > total_cells / get_partition_count(total_cells) / 2
    small_files = files.filter(~is_large)
    file_no = F.dense_rank().over(Window.orderBy("file_path"))
    large_files = materialize(
        files.filter(is_large).withColumn("file_no", file_no), "large-files"
    )
    large_file_cells = _count_cells(large_files)

    small_lines = skew_aware_join(
        deliveries.lines,
        large_files.select("file_path"),
        "file_path",
        "left_anti",
        F.col("line_no"),
    )
    small_lines = small_lines.repartition(
        get_partition_count(total_cells - large_file_cells), "file_path"
    )
    small_rows = read_rows_by_header(
        replace(deliveries, lines=small_lines), small_files, ["file_path"]
    )
    large_rows = read_rows_by_header(
        deliveries.narrowed_to(large_files), large_files, ["file_no", "line_no"]
    )
    large_rows = repartition_by_hash(
        large_rows, get_partition_count(large_file_cells), *large_rows.columns
    )
    return _compute_column_stats(small_rows, small_files, "file_path", checks).union(
        _compute_column_stats(large_rows, large_files, "file_no", checks)
    )


def _get_files_with_cell_counts(deliveries: Deliveries) -> DataFrame:
    """Return the manifest for paths that have lines, adding ``cells`` (lines times columns) without reading any text.

    Unlisted and unreadable files count as one column, since their lines are shuffled before they are dropped.
    """
    files = (
        deliveries.lines.groupBy("file_path")
        .count()
        .join(deliveries.files, "file_path", "left")
    )
    cell_count = F.col("count") * F.greatest(F.size("header"), F.lit(1))
    # Duplicate manifest entries for a path must get the same cell count.
    return files.withColumn(
        "cells", F.max(cell_count).over(Window.partitionBy("file_path"))
    ).drop("count")


def _count_cells(files: DataFrame) -> int:
    return files.agg(F.sum("cells")).first()[0] or 0


def _compute_column_stats(
    rows: DataFrame, files: DataFrame, key: str, checks: dict[str, Column]
) -> DataFrame:
    """Count rows, distinct values and rows passing each check, per file and column (``header`` and ``pos``).

    Checks run once per distinct value, and the file's header is joined only after aggregation.
    """
    value_counts = (
        rows.select(key, F.posexplode("values")).groupBy(key, "pos", "col").count()
    )
    column_stats = value_counts.groupBy(key, "pos").agg(
        F.sum("count").alias("row_count"),
        F.count("col").alias("distinct_values"),
        *(
            F.sum(F.when(check, F.col("count")).otherwise(0)).alias(name)
            for name, check in checks.items()
        ),
    )
    return column_stats.join(files.select(key, "header"), key).drop(key)


def estimate_column_cardinality(
    deliveries: Deliveries, contracts: Contracts
) -> DataFrame:
    """Return the non-null count and HyperLogLog distinct estimate of each contract's columns in accepted files."""
    rows = read_rows_by_contract(
        deliveries, get_accepted_files(deliveries.files, contracts), contracts, []
    )
    sketches = (
        rows.select("contract_id", F.posexplode("values"))
        .groupBy("contract_id", "pos")
        .agg(
            F.count("col").alias("filled_values"),
            F.hll_sketch_agg("col", SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.select(
        "contract_id",
        F.get(contracts.expected_headers(), "pos").alias("column_name"),
        "filled_values",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
    )
