"""A keyed Parquet table that is updated by atomically adding numbered version folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedgate.storage import Folder, write_once

MAX_CHANGE_SETS = 16

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class VersionedTable:
    """A merge-on-read table made up of the latest snapshot and the change sets after it.

    ``combine`` reduces rows to one per key, and must give the same result however the rows are
    batched. A merge writes only its own changes, so a small batch does not rewrite a large table.
    Change sets are compacted into a new snapshot once they exceed the snapshot's size or reach
    ``MAX_CHANGE_SETS``. An interrupted write leaves the table unchanged. Versions before the latest
    snapshot are no longer read for rows. Concurrent writers are not supported.
    """

    def __init__(
        self,
        root: Folder,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        schema: str | None = None,
    ):
        """If ``schema`` is given, reads before the first write return an empty DataFrame."""
        self.root = root
        self.combine = combine
        self.schema = schema

    def exists(self) -> bool:
        return bool(self.root.subfolders())

    def read(self) -> DataFrame:
        versions = self._current()
        if not versions and self.schema:
            return self.root.spark.createDataFrame([], self.schema)
        if not versions:
            raise FileNotFoundError(f"No table at {self.root}")
        df = self._read(versions, "rows")
        return self.combine(df) if len(versions) > 1 else df

    def sources(self) -> DataFrame:
        """Return all records passed to ``merge`` as ``sources``."""
        return self._read(self._current(), "sources")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        folder = self.root / f"{self._next_version():010d}-{_SNAPSHOT}"
        write_once(
            folder,
            lambda staging_folder: df.write.parquet((staging_folder / "rows").path),
        )

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        sources: DataFrame | None = None,
    ) -> None:
        """Merge ``changes`` into the table and record their ``sources`` in the same commit.

        This is a no-op if the table has already reached ``version``, as with a replayed batch id.
        """
        next_version = self._next_version()
        if version is not None and version < next_version:
            return
        versions = self._current()
        compact = (
            not versions
            or len(versions) > MAX_CHANGE_SETS
            or sum(f.size() for f in versions[1:]) > versions[0].size()
        )
        if compact and versions:
            changes = changes.unionByName(self._read(versions, "rows"))
            sources = None if sources is None else sources.unionByName(self.sources())

        def write_version(staging_folder: Folder) -> None:
            self.combine(changes).write.parquet((staging_folder / "rows").path)
            if sources is not None:
                sources.write.parquet((staging_folder / "sources").path)

        new_version = next_version if version is None else version
        write_once(
            self.root / f"{new_version:010d}-{_SNAPSHOT if compact else _CHANGES}",
            write_version,
        )

    def _next_version(self) -> int:
        return max(
            (
                int(folder.name.partition("-")[0]) + 1
                for folder in self.root.subfolders()
            ),
            default=0,
        )

    def _current(self) -> list[Folder]:
        versions = self.root.subfolders()
        snapshot_indices = [
            index
            for index, folder in enumerate(versions)
            if folder.name.endswith(_SNAPSHOT)
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _read(self, versions: list[Folder], subfolder: str) -> DataFrame:
        return self.root.spark.read.parquet(
            *((folder / subfolder).pattern for folder in versions)
        )
