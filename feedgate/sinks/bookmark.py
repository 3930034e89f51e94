"""Job bookmarks: track a scheduled job's progress in a table of processed inputs.

A run writes to a hidden staging folder, records its inputs, and then publishes the output. Recording
the inputs is the commit point: a failure before it leaves no visible output, and after a failure past
it the next run finishes publishing. New inputs are found with an anti-join, so late-arriving files are
picked up and no process holds the full list in memory. Runs of the same job must not overlap.

Each run adds a progress subfolder. Once a tier has ``MERGE_FAN_IN`` folders, they are compacted into one
folder in the next tier, which keeps the folder count low while rewriting each path only a few times.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedgate.sinks.swap import complete_pending_swaps, replace_entries
from feedgate.storage import STAGING, Folder, TemporaryFolder, write_once

MERGE_FAN_IN = 16

# Moves a run's staged data into its output folder. A retry must complete an interrupted call.
Publish = Callable[[Folder, Folder], None]


@dataclass(frozen=True)
class Bookmark:
    """Tracks processed inputs. Each ``progress`` folder belongs to exactly one job and one output folder."""

    progress: Folder

    @classmethod
    def resume(
        cls,
        progress: Folder,
        output: Folder,
        publish: Publish = Folder.move_contents_to,
    ) -> Bookmark:
        """Open the bookmark and publish any committed output that is still in staging."""
        for staged in (output / STAGING).subfolders():
            if (progress / staged.name).exists():
                publish(staged, output)
        # Compact only after recovery, since compaction discards the run names that identify staged output.
        bookmark = cls(progress)
        bookmark._merge_runs()
        return bookmark

    def unseen(self, inputs: DataFrame, name: str = "file_path") -> DataFrame:
        """Return the rows of ``inputs`` whose path in column ``name`` has not been processed by a committed run."""
        complete_pending_swaps(self.progress)
        runs = self.progress.subfolders()
        return (
            inputs.join(self._consumed(runs).toDF(name), name, "left_anti")
            if runs
            else inputs
        )

    def record(self, run_name: str, inputs: DataFrame) -> None:
        paths = inputs.select("file_path").hint("rebalance")
        write_once(
            self.progress / run_name, lambda folder: paths.write.parquet(folder.path)
        )

    def _consumed(self, runs: list[Folder]) -> DataFrame:
        return self.progress.spark.read.schema("file_path string").parquet(
            *(run.pattern for run in runs)
        )

    def _merge_runs(self) -> None:
        complete_pending_swaps(self.progress)
        for tier in range(max(map(_tier, self.progress.subfolders()), default=0) + 1):
            runs = [run for run in self.progress.subfolders() if _tier(run) == tier]
            if len(runs) < MERGE_FAN_IN:
                continue
            writer, name = (
                self._consumed(runs).hint("rebalance").write,
                f"tier-{tier + 1}-{uuid.uuid4().hex}",
            )
            replace_entries(
                self.progress,
                [run.name for run in runs],
                lambda staging: writer.parquet((staging / name).path),
            )


@dataclass(frozen=True)
class PendingRun:
    """A run with staged but unpublished output. Abandoning it without a commit is equivalent to a crash."""

    staged: TemporaryFolder
    output: Folder
    inputs: DataFrame | None = None
    bookmark: Bookmark | None = None
    publish: Publish = Folder.move_contents_to

    def commit(self) -> bool:
        """Record the progress and publish the output. Return whether there was any output."""
        has_output = bool(self.staged.subfolders())
        if self.bookmark and self.inputs is not None:
            self.bookmark.record(self.staged.name, self.inputs)
        self.publish(self.staged, self.output)
        self.staged.discard()
        return has_output


def _tier(run: Folder) -> int:
    tier_match = re.match(r"tier-(\d+)-", run.name)
    return int(tier_match[1]) if tier_match else 0
