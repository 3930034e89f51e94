"""Folder operations for any Hadoop file system, and scratch storage shared by all executors."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from feedgate.functions.columns import named
from feedgate.sources.file_tasks import FileAccess, ConnectorRequiredError, Store
from feedgate.statuses import list_folder, look_up_files

STAGING = "_staging"
# The driver moves up to this many files per folder itself, since launching tasks would take longer.
MAX_SERIAL_MOVES = 32
# Matches the scheme and authority of a URI.
STORE_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*|(?=/))"
# Session config key: comma-separated URI schemes that tasks must not open directly.
CONNECTOR_SCHEMES = "spark.feedgate.connector.schemes"
# Exceptions that Hadoop connectors raise when a file is missing or access is denied.
INACCESSIBLE_PATH_EXCEPTIONS = (
    "AccessControlException",
    "AccessDeniedException",
    "FileNotFoundException",
    "NoSuchFileException",
)

_scratch_tables: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_tables", default=None
)


@dataclass(frozen=True)
class Folder:
    """A file system location that may not exist yet. ``path`` is fully qualified."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Folder:
        """Resolve a path or URI against the session's default file system."""
        if isinstance(location, Folder):
            return location
        filesystem, path = cls(spark, str(location))._hadoop()
        return cls(spark, filesystem.makeQualified(path).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def store(self) -> str:
        return re.match(STORE_PATTERN, self.path)[0]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._hadoop()[1].getParent().toString())

    @property
    def pattern(self) -> str:
        """``path`` with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        filesystem, path = self._hadoop()
        return filesystem.exists(path)

    def create(self) -> None:
        filesystem, path = self._hadoop()
        filesystem.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        filesystem, path = self._hadoop()
        return filesystem.getContentSummary(path).getLength()

    def file_status(self) -> tuple[int, int] | None:
        """Return ``(size, mtime_ms)``, or None if this location is not an accessible file."""
        filesystem, path = self._hadoop()
        try:
            status = filesystem.getFileStatus(path)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in INACCESSIBLE_PATH_EXCEPTIONS
            ):
                raise
            return None
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def open_file(self) -> io.BufferedReader:
        filesystem, path = self._hadoop()
        return io.BufferedReader(_JavaStream(filesystem.open(path)))

    def holds(self, glob: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        filesystem, pattern = Folder(self.spark, f"{self.pattern}/{glob}")._hadoop()
        return len(filesystem.globStatus(pattern) or ()) > 0

    def subfolders(self) -> list[Folder]:
        """List the immediate non-hidden subfolders, sorted by name."""
        return [self / name for name, is_folder in self.entries() if is_folder]

    def staging(self) -> TemporaryFolder:
        """Return a unique, hidden staging location on the same file system."""
        return TemporaryFolder(self.spark, (self / STAGING / uuid.uuid4().hex).path)

    def rename_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        filesystem, path = self._hadoop()
        destination = target._hadoop()[1]
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(path, destination):
            raise OSError(f"Could not rename {self} to {target}")

    def move_contents_to(self, target: Folder, first: str | None = None) -> None:
        """Merge this tree into ``target``, starting with the entry ``first``. A retry resumes an interrupted move.

        Subfolders missing from ``target`` take a single rename. Bulk moves into existing folders run as Spark tasks.
        """
        if not self.exists():
            return
        filesystem, path = self._hadoop()
        summary = filesystem.getContentSummary(path)
        has_many_files = (
            summary.getDirectoryCount() == 1
            and summary.getFileCount() > MAX_SERIAL_MOVES
        )
        if has_many_files and not find_connector_stores(self.spark, [self.path]):
            self._transfer_files(FileAccess.move, target)
            return
        for name, is_folder in sorted(
            self.entries(), key=lambda entry: entry[0] != first
        ):
            if is_folder and (target / name).exists():
                (self / name).move_contents_to(target / name)
            else:
                (self / name).rename_to(target / name)

    def copy_files_to(self, target: Folder) -> None:
        """Copy this folder's top-level, non-hidden files to ``target``, skipping any that already exist."""
        if not find_connector_stores(self.spark, [self.path]):
            self._transfer_files(FileAccess.copy, target)
            return
        target.create()
        for name, is_folder in self.entries():
            if not is_folder and not (target / name).exists():
                (self / name).copy_to(target / f"_{uuid.uuid4().hex}").rename_to(
                    target / name
                )

    def copy_to(self, target: Folder) -> Folder:
        """Copy this file through the driver to ``target``, which must not exist."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._hadoop(), *target._hadoop(), False, False, _hadoop_conf(self.spark)
        )
        return target

    def _transfer_files(self, transfer: Callable, target: Folder) -> None:
        target.create()
        access = build_file_access(self.spark, [self.path, target.path])
        root_df = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "true AS is_folder"
        )
        entries_df = root_df.mapInArrow(
            partial(access.expand, self.path, False), root_df.schema
        )
        files_df = entries_df.filter("NOT is_folder AND file_path NOT RLIKE '^[_.]'")
        repartitioned_df = files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )
        transferred_df = repartitioned_df.mapInArrow(
            partial(transfer, access, self.path, target.path), root_df.schema
        )
        transferred_df.write.format("noop").mode("append").save()

    def entries(self, hidden: bool = False) -> list[tuple[str, bool]]:
        """Return ``(name, is_folder)`` for each direct child, including hidden entries if ``hidden`` is set."""
        filesystem, path = self._hadoop()
        entries = (
            list_folder(self.spark._jvm, filesystem, path)
            if filesystem.exists(path)
            else []
        )
        return sorted(
            entry for entry in entries if hidden or not entry[0].startswith(("_", "."))
        )

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(_hadoop_conf(self.spark)), path


class TemporaryFolder(Folder):
    """A folder created and owned by the current run, and therefore the only kind it may delete."""

    def discard(self) -> None:
        filesystem, path = self._hadoop()
        filesystem.delete(path, True)


class _JavaStream(io.RawIOBase):
    def __init__(self, stream):
        self.stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self.stream.close()
        super().close()


Location = str | Folder


def file_statuses(
    spark: SparkSession, locations: Sequence[str]
) -> list[tuple[int, int] | None]:
    """Return ``Folder.file_status`` for each location, batching the JVM calls per store."""
    locations_by_store = defaultdict(list)
    status_by_location = {}
    for location in locations:
        locations_by_store[Folder(spark, location).store].append(location)
    for store_locations in locations_by_store.values():
        try:
            statuses = look_up_files(
                spark._jvm,
                Folder(spark, store_locations[0])._hadoop()[0],
                store_locations,
            )
        except Py4JJavaError:
            # Fall back to per-file lookups to distinguish permission errors from a store failure.
            statuses = [
                Folder(spark, location).file_status() for location in store_locations
            ]
        status_by_location.update(zip(store_locations, statuses, strict=True))
    return [status_by_location[location] for location in locations]


def build_file_access(spark: SparkSession, locations: Iterable[str]) -> FileAccess:
    """Build executor-side access to the locations' stores from the session's mounts, endpoints and credentials."""
    conf, stores = _hadoop_conf(spark), []
    for root in {re.match(STORE_PATTERN, location)[0] for location in locations}:
        filesystem = Folder(spark, f"{root}/")._hadoop()[0]
        mounts = {root: f"{root}/"}
        if filesystem.getClass().getSimpleName().startswith("ViewFileSystem"):
            mount_points = filesystem.getMountPoints()
            mounts = {
                root
                + mount.getMountedOnPath()
                .toString(): mount.getTargetFileSystemURIs()[0]
                .toASCIIString()
                for mount in mount_points
            }
        for prefix, uri in mounts.items():
            stores.append(
                Store.configured(
                    prefix.rstrip("/"),
                    uri,
                    lambda key: dict(conf.getPropsWithPrefix(key)),
                )
            )
    return FileAccess(stores)


def find_connector_stores(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    """Return the locations' stores that require, or are configured to use, the session's Hadoop connector."""
    connector_schemes = spark.conf.get(CONNECTOR_SCHEMES, "").replace(",", " ").split()

    def requires_connector(store: str) -> bool:
        try:
            build_file_access(spark, [f"{store}/"])
        except ConnectorRequiredError:
            return True
        return store.partition(":")[0] in connector_schemes

    return sorted(
        filter(
            requires_connector,
            {Folder(spark, location).store for location in locations},
        )
    )


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def write_once(target: Folder, write: Callable[[Folder], None]) -> bool:
    """Call ``write`` with a staging folder, then atomically rename that folder to ``target``.

    Readers never see partial output. The call is idempotent: if ``target`` already exists,
    it writes nothing and returns False.
    """
    if target.exists():
        return False
    staging_folder = target.parent.staging()
    write(staging_folder)
    staging_folder.rename_to(target)
    return True


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``, which outlives any executor."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedgate-"))
        root = sc.getCheckpointDir()
    return TemporaryFolder(
        spark, (Folder.at(spark, root) / f"{label}-{uuid.uuid4().hex}").path
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this scope. They must no longer be in use."""
    tables: list[TemporaryFolder] = []
    token = _scratch_tables.set(tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table in tables:
            table.discard()


def scratch_table(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a scratch folder, registered for cleanup with the enclosing ``scratch_scope`` if there is one."""
    folder = scratch_folder(spark, label)
    if (tables := _scratch_tables.get()) is not None:
        tables.append(folder)
    return folder


def materialize(
    df: DataFrame, label: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics. Outside a
    ``scratch_scope`` the table is not deleted, since a lazy result may depend on it.
    """
    folder = scratch_table(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder.path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder.pattern)
        .select(*map(named, df.columns))
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect configuration or metadata to the driver, raising if there are more than ``limit`` rows."""
    rows = df.coalesce(1).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows
