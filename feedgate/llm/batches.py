"""Executor-side helpers for Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes (empty for null), so ``bytes.split`` splits words on ASCII whitespace only."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def with_memory_release(
    task: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterator]:
    """Wrap ``task`` to release unused Arrow memory on completion. An idle Python worker would otherwise retain it."""

    def wrapper(batches: Iterable) -> Iterator:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cumulative = np.cumsum(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized text stays intact in its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in slices_by_weight(sizes, max_bytes):
            yield batch.slice(row_slice.start, row_slice.stop - row_slice.start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
