"""Validate, gate and curate CSV feeds."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.plans.archiving import archive_deliveries, archive_feed
from feedgate.plans.audit import AuditedTable
from feedgate.plans.backfill import backfill
from feedgate.plans.compact import DEFAULT_FILE_BYTES, compact_in_place, compact_zone
from feedgate.plans.curate import curate
from feedgate.plans.discovery import (
    discover_raw,
    publish_curated,
    publish_processed,
    register_raw,
)
from feedgate.plans.intake import FilesRejected, run_intake
from feedgate.plans.recall import recall_files
from feedgate.plans.reload import reload_rejected
from feedgate.plans.validate import validate
from feedgate.plans.workflow import StageFailed, Zone, run_workflow, upkeep
from feedgate.queries import employees, steps, streams, vendors
from feedgate.session import build_session
from feedgate.sinks.landing import restore_deliveries, restore_feed_files
from feedgate.sources.archive import Archive
from feedgate.sources.catalog import UnknownTableError
from feedgate.sources.config import ConfigError, load_contracts
from feedgate.sources.manifest import create_paths_df
from feedgate.sources.zones import UntraceableRows
from feedgate.storage import Folder, scratch_scope

log = logging.getLogger("feedgate")

Arguments = argparse.Namespace
JOB_ERRORS = (
    ConfigError,
    FilesRejected,
    StageFailed,
    UnknownTableError,
    UntraceableRows,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return 0 on success, or 1 for an error that the user can fix."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(
                spark
                or build_session(
                    f"feedgate {args.command}", args.master, dict(args.conf)
                ),
                args,
            )
    except (*JOB_ERRORS, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (steps, employees, vendors, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _discover(spark: SparkSession, args: Arguments) -> None:
    if args.zone == "raw":
        discover_raw(spark, args.root, args.table, args.feed.columns)
    else:
        publish = publish_processed if args.zone == "processed" else publish_curated
        publish(spark, args.root, args.table, args.feed)


def _validate(spark: SparkSession, args: Arguments) -> None:
    if args.raw:
        register_raw(spark, args.raw, args.raw_table, args.feed.columns)
    run_folder = validate(
        spark, args.raw_table, args.output, args.run_time, args.progress, args.feed
    )
    log.info("Wrote %s", run_folder or "nothing, as there are no new rows")


def _curate(spark: SparkSession, args: Arguments) -> None:
    if args.processed:
        publish_processed(spark, args.processed, args.processed_table, args.feed)
    wrote_rows = curate(
        spark,
        args.processed_table,
        args.output,
        args.run_time.date(),
        args.progress,
        args.feed,
    )
    log.info(
        "Wrote %s",
        (
            f"to {args.output}"
            if wrote_rows
            else "nothing, as there are no new valid rows"
        ),
    )


def _workflow(spark: SparkSession, args: Arguments) -> None:
    raw = Zone(args.raw, f"{args.database}.raw")
    processed = Zone(args.processed, f"{args.database}.processed")
    curated = Zone(args.curated, f"{args.database}.curated") if args.curated else None
    run_workflow(
        spark, raw, processed, args.progress, args.run_time, curated, args.feed
    )
    log.info("Published %s", (curated or processed).table)


def _intake(spark: SparkSession, args: Arguments) -> None:
    path_args = (args.input_root, args.paths, args.config, args.output, args.error_log)
    result = run_intake(
        spark, *path_args, args.enforce_format, args.fail, progress_root=args.progress
    )
    for outcome, count in sorted(result.runs.groupBy("outcome").count().collect()):
        log.info("%s: %d", outcome, count)


def _reload(spark: SparkSession, args: Arguments) -> None:
    input_root, output, config = (
        Folder.at(spark, path) for path in (args.input_root, args.output, args.config)
    )
    log.info(
        "Loaded %d rows",
        reload_rejected(
            input_root, load_contracts(config), output, args.enforce_format
        ).count(),
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    register_raw(spark, args.raw, f"{args.table}_raw", args.feed.columns)
    table = AuditedTable(
        Folder.at(spark, args.output), args.table, args.feed, args.min_valid_share
    )
    version = table.run(
        f"{args.table}_raw", spark.read.parquet(args.sites), args.run_time
    )
    log.info("%s is at version %d", args.table, version)


def _recall(spark: SparkSession, args: Arguments) -> None:
    zones = Zone(args.processed, f"{args.database}.processed"), Zone(
        args.curated, f"{args.database}.curated"
    )
    withdrawn = Folder.at(spark, args.withdrawn)
    progress = Folder.at(spark, args.progress)
    with upkeep(spark, *zones, progress, args.run_time.date(), args.feed) as (
        processed,
        curated,
    ):
        recall_files(
            create_paths_df(spark, args.paths), processed, curated, withdrawn, progress
        )


def _archive(spark: SparkSession, args: Arguments) -> None:
    job = archive_feed if args.kind == "feed" else archive_deliveries
    log.info(
        "Archived %s",
        (
            "the new files"
            if job(spark, args.root, args.archive)
            else "nothing, as no file is new"
        ),
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    archive = Archive(spark, args.archive)
    root = Folder.at(spark, args.root)
    if root.exists():
        raise FileExistsError(f"{root} already exists")
    if args.kind == "feed":
        restore_feed_files(
            root,
            archive.emp_files,
            archive.table("emp_rows", complete=True),
            EMPLOYEE_FEED.columns,
        )
    else:
        restore_deliveries(
            root, archive.table("deliveries"), archive.table("delivery_lines")
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    archive = Archive(spark, args.archive)
    archived_df = archive.table("emp_rows", complete=True)
    backfill(
        archived_df,
        archive.emp_files,
        args.output,
        args.table,
        args.first_day,
        args.last_day,
        args.feed,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    if args.output:
        compact_zone(spark, args.processed, args.output, args.file_bytes)
    else:
        compact_in_place(spark, args.processed, args.file_bytes)


def _query(spark: SparkSession, args: Arguments) -> None:
    result_df = get_named_queries()[args.name](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgate", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master (default: as Spark is configured)"
    )
    parser.add_argument(
        "--conf",
        type=lambda pair: pair.split("=", 1),
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--feed",
        type=lambda path: Feed.from_json(Path(path).read_text()),
        default=EMPLOYEE_FEED,
        help="JSON file with the feed's rules and fields (default: the employee feed)",
    )
    scheduled_parser = argparse.ArgumentParser(add_help=False, parents=[feed_parser])
    scheduled_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now, in UTC",
    )

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        *parents: argparse.ArgumentParser,
        **required: str,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    add_command(
        "discover",
        _discover,
        "Register a zone in the catalog.",
        feed_parser,
        root="the zone's folder",
        table="its name",
    ).add_argument("zone", choices=["raw", "processed", "curated"])
    validate_parser = add_command(
        "validate",
        _validate,
        "Flag raw CSV rows and write them to a run folder.",
        scheduled_parser,
        raw_table="catalog name of the raw zone",
        output="the processed zone",
    )
    validate_parser.add_argument(
        "--raw", help="the raw zone, if the catalog does not have its table yet"
    )
    curate_parser = add_command(
        "curate",
        _curate,
        "Append the valid processed rows, typed, under the day of the run.",
        scheduled_parser,
        processed_table="catalog name of the processed zone",
        output="the curated zone",
    )
    curate_parser.add_argument(
        "--processed",
        help="the processed zone, if the catalog does not have its table yet",
    )
    for job_parser in (validate_parser, curate_parser):
        job_parser.add_argument(
            "--progress",
            help="folder for this job's progress; with it, only new input is read",
        )
    add_command(
        "workflow",
        _workflow,
        "Discover, validate and publish new raw files.",
        scheduled_parser,
        raw="the raw zone",
        processed="the processed zone",
        progress="folder for the progress of all stages",
        database="where the tables raw, processed and curated are published",
    ).add_argument(
        "--curated", help="the curated zone; with it, the rows are curated too"
    )

    intake_parser = add_command(
        "intake",
        _intake,
        "Gate vendor files by their contracts and annotate their rows.",
        config="JSON file with the contracts",
        output="folder for the annotated rows",
        error_log="folder for one line per file",
    )
    intake_parser.add_argument(
        "paths",
        nargs="+",
        help="files, by full path or URI, or relative to the input root",
    )
    intake_parser.add_argument(
        "--input-root", help="the folder that vendors deliver to"
    )
    intake_parser.add_argument(
        "--progress",
        help="folder that records the loaded files, so that none is loaded twice",
    )
    intake_parser.add_argument(
        "--fail-on-reject",
        dest="fail",
        action="store_true",
        help="exit with 1 if any is rejected",
    )
    reload_parser = add_command(
        "reload",
        _reload,
        "Repair and load the vendor files that were rejected only for their form.",
        input_root="the folder that vendors deliver to",
        config="JSON file with the contracts",
        output="folder for the annotated rows, the log and the progress",
    )
    for job_parser in (intake_parser, reload_parser):
        job_parser.add_argument(
            "--enforce-format",
            action="store_true",
            help="require dates in their contract's format",
        )

    add_command(
        "audit",
        _audit,
        "Validate new raw files, hold back bad batches and publish the rest as the table's next version.",
        scheduled_parser,
        raw="the raw zone",
        sites="Parquet table with the file_path and site of each file",
        output="folder for the versions, the held batches and the progress",
        table="the name to publish",
    ).add_argument(
        "--min-valid-share", type=float, default=AuditedTable.min_valid_share
    )
    add_command(
        "recall",
        _recall,
        "Take wrongly sent files back out of the zones of a workflow.",
        scheduled_parser,
        processed="the processed zone",
        curated="the curated zone",
        progress="the workflow's progress",
        database="where the workflow publishes",
        withdrawn="folder for the rows that are taken out",
    ).add_argument("paths", nargs="+", help="files, relative to the raw zone")

    for name, handler, summary, root_help in (
        (
            "archive",
            _archive,
            "Add newly landed files to the archive.",
            "the folder in which they land",
        ),
        (
            "restore",
            _restore,
            "Write archived files out again, to replay them.",
            "a new folder",
        ),
    ):
        transfer_parser = add_command(
            name, handler, summary, root=root_help, archive="folder of archive tables"
        )
        transfer_parser.add_argument("kind", choices=["feed", "deliveries"])

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "Rebuild days of the curated zone from the archive.",
        feed_parser,
        archive="folder of archive tables",
        output="the curated zone",
        table="its catalog name",
    )
    backfill_parser.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min
    )
    backfill_parser.add_argument(
        "--last-day", type=date.fromisoformat, default=date.max
    )
    compact_parser = add_command(
        "compact",
        _compact,
        "Rewrite the processed zone as few files.",
        processed="the zone",
    )
    compact_parser.add_argument(
        "--output", help="a new folder (default: replace the zone's own contents)"
    )
    compact_parser.add_argument("--file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    query_parser = add_command(
        "query",
        _query,
        "Run a named report or job on the archive.",
        archive="folder of archive tables",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser
