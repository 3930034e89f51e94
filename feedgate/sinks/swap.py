"""Crash-safe replacement of folder entries: an interruption at any point neither loses nor duplicates data.

The new entries and the names of the old ones are staged in a hidden folder. Renaming that folder
commits the swap, which the next job to open the folder completes if it is still pending. Nothing is
deleted: the old entries are retained under ``_replaced`` for their owner to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from feedgate.storage import Folder

REPLACED = "_replaced"
_COMMITTED, _NEW, _OLD = "_swaps", "new", "old"


def replace_entries(
    folder: Folder, names: Iterable[str], write_fn: Callable[[Folder], None]
) -> None:
    """Replace the entries at the relative paths ``names`` with those ``write_fn`` writes to a staging folder."""
    staging_folder = folder.staging()
    staging_folder.create()
    write_fn(staging_folder / _NEW)
    for name in names:
        (staging_folder / _OLD / f"entry-{quote(name, safe='')}").create()
    staging_folder.rename_to(folder / _COMMITTED / staging_folder.name)
    complete_pending_swaps(folder)


def add_entries(folder: Folder, source_folder: Folder) -> None:
    """Move the contents of ``source_folder`` into ``folder``.

    The source must be fully written and on the same file system. It no longer exists afterwards.
    """
    source_folder.rename_to(folder / _COMMITTED / uuid.uuid4().hex / _NEW)
    complete_pending_swaps(folder)


def complete_pending_swaps(folder: Folder) -> None:
    """Apply all committed swaps that are still pending. Every step is idempotent."""
    for swap in (folder / _COMMITTED).subfolders():
        backup_folder = folder / REPLACED / swap.name
        for name in (
            unquote(marker.name.removeprefix("entry-"))
            for marker in (swap / _OLD).subfolders()
        ):
            if not (backup_folder / name).exists():
                (folder / name).rename_to(backup_folder / name)
        (swap / _NEW).move_contents_to(folder)
        swap.rename_to(backup_folder / _COMMITTED)
