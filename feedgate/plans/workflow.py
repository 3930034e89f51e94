"""Orchestrate the pipeline from raw files to catalog tables: discover, validate, publish and optionally curate."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.plans.curate import curate
from feedgate.plans.discovery import discover_raw, publish_curated, publish_processed
from feedgate.plans.validate import validate
from feedgate.sinks.bookmark import Bookmark
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.csv_files import raw_zone_tree
from feedgate.sources.manifest import list_files, probe_files
from feedgate.storage import Folder, Location, scratch_scope

log = logging.getLogger(__name__)

# Bookmark folder names for the validate and curate jobs.
VALIDATED, CURATED = "validate", "curate"


@dataclass(frozen=True)
class Zone:
    root: Location
    table: str


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


def run_workflow(
    spark: SparkSession,
    raw: Zone,
    processed: Zone,
    progress_root: Location,
    run_time: datetime,
    curated: Zone | None = None,
    feed: Feed = EMPLOYEE_FEED,
) -> DataFrame:
    """Process new raw files through all stages and return the last published table.

    Each stage runs only if the previous one succeeded. Each job keeps its own bookmark, so the
    workflow is safe to rerun after a failure and is a no-op when there are no new files.
    Publishing is atomic per table: even after a failure, catalog readers see all of a run's rows or none.
    """
    progress = Folder.at(spark, progress_root)
    with scratch_scope():
        with _stage("discover raw"):
            new_files = _discover_new_files(
                spark, raw, Bookmark(progress / VALIDATED), feed
            )
        with _stage("validate"):
            validate(
                spark,
                raw.table,
                processed.root,
                run_time,
                progress / VALIDATED,
                feed,
                new_files,
            )
    _publish_and_curate(spark, processed, curated, progress, run_time.date(), feed)
    return CatalogTable(spark, (curated or processed).table).read()


@contextmanager
def upkeep(
    spark: SparkSession,
    processed: Zone,
    curated: Zone,
    progress_root: Location,
    today: date,
    feed: Feed = EMPLOYEE_FEED,
) -> Iterator[tuple[Folder, Folder]]:
    """Yield the processed and curated folders for a maintenance rewrite, such as revalidation or erasure.

    Completes any interrupted workflow first so that both zones contain the same runs.
    Republishes both tables on successful exit.
    """
    progress = Folder.at(spark, progress_root)
    zone_roots = [Folder.at(spark, zone.root) for zone in (processed, curated)]
    Bookmark.resume(progress / VALIDATED, zone_roots[0])
    _publish_and_curate(spark, processed, curated, progress, today, feed)
    yield zone_roots[0], zone_roots[1]
    publish_processed(spark, processed.root, processed.table, feed)
    publish_curated(spark, curated.root, curated.table, feed)


def _publish_and_curate(
    spark: SparkSession,
    processed: Zone,
    curated: Zone | None,
    progress: Folder,
    today: date,
    feed: Feed,
) -> None:
    with _stage("publish processed"):
        publish_processed(spark, processed.root, processed.table, feed)
    if curated:
        with _stage("curate"):
            curate(
                spark,
                processed.table,
                curated.root,
                today,
                progress / CURATED,
                feed,
                curated_table=curated.table,
            )
        with _stage("publish curated"):
            publish_curated(spark, curated.root, curated.table, feed)


def _discover_new_files(
    spark: SparkSession, raw: Zone, validated: Bookmark, feed: Feed
) -> DataFrame:
    """Discover files that have not been validated, or all files if the raw table is missing from the catalog."""
    tree = raw_zone_tree(Folder.at(spark, raw.root))
    paths = list_files(tree.root)
    if CatalogTable(spark, raw.table).exists():
        paths = validated.unseen(paths)
    return discover_raw(
        spark,
        tree.root,
        raw.table,
        feed.columns,
        probe_files(tree.root, paths, tree.quoting),
    )


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("Starting stage '%s'", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
