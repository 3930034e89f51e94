"""Load deliveries that intake rejected only for formatting issues, without waiting for a resend.

Four issues are repaired on read; the source file is never modified:

===============  ===========================================================================
``compression``  the file extension does not match the content or the contract
``separator``    the header has semicolons and no commas
``names``        a header name differs from the contract in surrounding spaces or ASCII case
``surplus``      the header has extra columns, which are dropped
===============  ===========================================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import (
    matching_labels,
    find_positions,
    with_pushdown_barrier,
)
from feedgate.functions.csv import split_fields
from feedgate.functions.text import ascii_folded
from feedgate.operators import gate
from feedgate.operators.row_checks import RowChecks
from feedgate.plans.intake import Annotation, rows_of_waves
from feedgate.sinks.bookmark import Bookmark, PendingRun
from feedgate.sources.csv_files import CsvReader
from feedgate.sources.manifest import (
    ProbeDepth,
    list_files,
    probe_files,
    validate_gzip_files,
)
from feedgate.storage import Folder, materialize

ROWS, LOG, PROGRESS = "rows", "log", "_progress"
LOG_SCHEMA = "file_path string, contract_id bigint, repairs array<string>, error string"


class _CommaOrSemicolonSplitter(CsvReader):
    """CSV reader that uses the delimiter (comma or semicolon) recorded in each file's manifest row."""

    def fields(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        lines = super().fields(files, [*keep, "semicolons", "line_text"])
        return lines.select(
            *keep, _split_by_delimiter(F.col("line_text")).alias("fields")
        )


def reload_rejected(
    inbox: Folder, contracts: Contracts, output: Folder, enforce_format: bool = False
) -> DataFrame:
    """Repair and load the rejected files under ``inbox`` that have a contract and that no earlier run has processed.

    Rows go through the intake checks and are appended to ``output/rows`` in the intake format. ``output/log``
    records every rejected file with its ``repairs``, or its ``error`` if it is unrepairable; such a file does
    not block the others. Both outputs are committed together with the bookmark, so no row is loaded twice.
    Returns the rows of this run: ``file_path``, ``repairs``, ``contract_id``, ``values`` and ``exception``.
    """
    bookmark = Bookmark.resume(output / PROGRESS, output)
    routed = gate.route_files(bookmark.unseen(list_files(inbox)), contracts).dropna(
        subset="contract_id"
    )
    probed = gate.route_files(
        probe_files(inbox, routed, depth=ProbeDepth.HEADER, by_content=True), contracts
    )
    diagnosed = materialize(_diagnose(probed, contracts), "diagnosed-files")
    files = materialize(
        validate_gzip_files(diagnosed, F.col("misshapen") & F.col("lacks").isNull()),
        "manifest",
    )

    read_error = F.when(
        F.col("read_error").isNotNull(),
        F.concat_ws(": ", gate.check_readable(), "read_error"),
    )
    error = F.coalesce(gate.check_size(), read_error, "lacks")
    rejected = files.filter("misshapen OR NOT readable").withColumn("error", error)
    repairable = rejected.filter("error IS NULL")
    reader = _CommaOrSemicolonSplitter()
    checks = RowChecks(contracts, enforce_format)
    batches = [
        Annotation.of(reader, batch, checks, ["repairs"])
        for batch in reader.waves(repairable)
    ]

    staged = output.staging()
    for batch in batches:
        batch.append_to(staged / ROWS)
    if not files.isEmpty():
        log = rejected.selectExpr(
            "file_path",
            "contract_id",
            "if(error IS NULL, repairs, NULL) AS repairs",
            "error",
        )
        log.hint("rebalance").write.parquet((staged / LOG).path)
        PendingRun(staged, output, files, bookmark).commit()
    return rows_of_waves(batches, ["file_path", "repairs"])


def read_reload_log(output: Folder) -> DataFrame:
    (output / LOG).create()
    return output.spark.read.schema(LOG_SCHEMA).parquet((output / LOG).pattern)


def _diagnose(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Add ``misshapen`` (fails intake's format checks), ``repairs`` and ``lacks`` (headers missing after repair).

    ``header`` is replaced with the expected name of each matched field, and null for unmatched fields.
    """
    header_line = F.coalesce("header_line", F.lit(""))
    expected_headers = contracts.expected_headers()
    extension_mismatch = F.col("file_path").endswith(".gz") != (
        F.col("codec") == "gzip"
    )
    compression_mismatch = (
        extension_mismatch | gate.check_compression(contracts).isNotNull()
    )
    diagnosed = files.withColumns(
        {
            "misshapen": compression_mismatch | ~gate.headers_match_contract(contracts),
            "semicolons": header_line.contains(";") & ~header_line.contains(","),
        }
    )
    diagnosed = with_pushdown_barrier(
        diagnosed, "sent", _split_by_delimiter(header_line)
    )
    positions = find_positions(
        F.transform("sent", ascii_folded), F.transform(expected_headers, ascii_folded)
    )
    header = F.transform(
        "sent",
        lambda _, index: F.get(
            expected_headers, F.array_position("bound", index).cast("int") - 1
        ),
    )
    diagnosed = with_pushdown_barrier(diagnosed, "bound", positions).withColumn(
        "header", header
    )
    repair_conditions = {
        "compression": compression_mismatch,
        "separator": F.col("semicolons"),
        "names": F.array_contains(
            F.zip_with("sent", "header", lambda actual, expected: actual != expected),
            True,
        ),
        "surplus": F.exists("header", lambda name: name.isNull()),
    }
    diagnostics = {
        "repairs": matching_labels(repair_conditions.items()),
        "lacks": gate.check_missing_headers(contracts),
    }
    return diagnosed.withColumns(diagnostics).drop("sent", "bound")


def _split_by_delimiter(line: Column) -> Column:
    return F.when(F.col("semicolons"), split_fields(line, separator=";")).otherwise(
        split_fields(line)
    )
