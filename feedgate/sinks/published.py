"""Append a run to a published table's daily partitions so that catalog readers see the change atomically.

New partitions need no special handling, since they are only registered once complete. Existing partitions receive
files one at a time, so the catalog is first pointed at a mirror (a snapshot of the partition), and pointing it back
is the commit. The mirror is a hidden folder inside the partition. It is retained, so each file is copied at most
once, and only when its partition receives another run. Replacing a partition also removes its mirror.
"""

from __future__ import annotations

from dataclasses import dataclass

from feedgate.sinks.swap import add_entries, complete_pending_swaps
from feedgate.sinks.zones import list_day_partitions, partition_path, day_values
from feedgate.sources.catalog import CatalogTable
from feedgate.storage import Folder

MIRROR = "_mirror"
# Table property listing the partitions whose location may point at their mirror.
MIRRORED_DAYS = "feedgate.mirrored.days"


@dataclass(frozen=True)
class PublishedPartitions:
    """Publishes daily partitions. Skips mirroring if ``table`` is None or unregistered, as no catalog readers exist."""

    table: CatalogTable | None

    def add(self, staged: Folder, root: Folder) -> None:
        """Move the partitions under ``staged`` into ``root``. If interrupted, retry or call ``settle`` to finish."""
        self.settle(root)
        existing_partitions = [
            path
            for values, _ in list_day_partitions(staged)
            if (root / (path := partition_path(values))).exists()
        ]
        if not existing_partitions:
            staged.move_contents_to(root)
            return
        if self._is_registered():
            published = sorted(set(existing_partitions) & set(self.table.partitions()))
            self.table.set_note(MIRRORED_DAYS, " ".join(published))
            for path in published:
                (root / path).copy_files_to(root / path / MIRROR)
                self.table.point_partition(day_values(path), root / path / MIRROR)
        add_entries(root, staged)
        self.settle(root)

    def settle(self, root: Folder) -> None:
        """Complete any pending moves and reset mirrored partitions to their original catalog locations."""
        complete_pending_swaps(root)
        if self._is_registered() and (
            mirrored := self.table.note(MIRRORED_DAYS).split()
        ):
            for path in mirrored:
                self.table.point_partition(day_values(path), root / path)
            self.table.set_note(MIRRORED_DAYS, "")

    def _is_registered(self) -> bool:
        return self.table is not None and self.table.exists()
