"""Substring deduplication by sorting the word suffixes of the corpus, partitioned by prefix.

Suffixes are partitioned into groups like the subtrees of a suffix tree, following Mansour et al., "ERA: Efficient
Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011):

1. Count suffixes per prefix, extending any prefix shared by too many of them. Adjacent prefixes
   are then combined into groups that fit in a task's memory.
2. Shuffle each suffix to its group as a *leaf* record and sort each group. No tree is built.
3. Leaves with the same first ``min_words`` words are duplicates. Those outside the earliest document
   are marked, and overlapping marks within a document are merged into maximal repeated passages.

Shuffling the words themselves would move ``min_words`` copies of the corpus. Instead, each suffix is truncated
to that depth and encoded as a *path* of 2-bit letters, one per word, using a different hash at each level.
A leaf also carries a 48-bit fingerprint of its words to resolve path collisions. A false match requires
both the path and the fingerprint to collide: at 13 words, about one pair in 2^73.

Only the number of groups grows with the corpus. The prefix table is bounded, and prefixes that remain
skewed are split by fingerprint. A task writes to at most ``FAN_OUT`` groups. With more groups than that,
leaves are shuffled in multiple hops, and duplicates that are co-located at an intermediate hop are resolved there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import (
    split_batches_by_text_size,
    concat_ranges,
    find_run_starts,
    iter_utf8_bytes,
)
from feedgate.llm.text import unique_column_name, with_fields
from feedgate.operators.skew import shuffle_partitions
from feedgate.session import by_default
from feedgate.storage import materialize

LETTER_BITS = 2
MAX_PATH_WORDS = 16
FINGERPRINT_BITS = 48
FIRST_PREFIX_WORDS = 7
PREFIX_STEP_WORDS = 2
MAX_CROWDED_PREFIXES = 1024
FAN_OUT = 1024
MAX_TASKS = 100_000
BATCH_BYTES = 4 << 20
PACK_SCHEMA = "group long, leaves binary"
SHUFFLE_CONFIG_KEYS = (
    # The leaf shuffle files are over twice the size of the corpus and are never reused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # A retried task may receive its rows in a different order and route its leaves differently.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, max_group_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove from ``text`` each passage of ``min_words`` or more that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``removed`` (the maximal passages as ``[start, end)`` word
    ranges), replacing existing columns with those names. Whitespace in the remaining text is preserved.

    Null texts stay null, and repeats within a single document are kept. Rows with a null id keep their text
    and do not affect other rows. Rows that share an id count as one document and have the same ranges removed.
    Texts are never truncated for the search, and empty input produces empty output.
    """
    marks_col = unique_column_name(docs, "marks")
    starts_df = repeated_windows(docs, min_words, max_group_suffixes).withColumnRenamed(
        "starts", marks_col
    )
    remove_passages_udf = F.arrow_udf(
        lambda texts, starts: _remove_marked_passages(texts, starts, min_words),
        "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )
    return with_fields(
        docs.join(starts_df, "doc_id", "left"), remove_passages_udf("text", marks_col)
    ).drop(marks_col)


def repeated_windows(
    docs: DataFrame, min_words: int, max_group_suffixes: int
) -> DataFrame:
    """Return each ``doc_id`` with the ``starts`` of its ``min_words`` windows that occur in an earlier document."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    groups = plan_suffix_groups(texts, min_words, max_group_suffixes)
    home = ShuffleRoute(0, groups.document_buckets)
    with ExitStack() as stack:
        for config_key in SHUFFLE_CONFIG_KEYS:
            stack.enter_context(by_default(docs.sparkSession, config_key, "true"))
        # Each hop reshuffles the leaves. Splitting the groups into as many passes as hops keeps disk usage constant.
        pass_bounds = (
            np.linspace(0, groups.count, len(ShuffleRoute(0, groups.count).spans) + 1)
            .astype(int)
            .tolist()
        )
        pass_dfs = [
            _find_repeat_positions(
                texts, min_words, groups, ShuffleRoute(first, end - first), home
            )
            for first, end in pairwise(pass_bounds)
        ]
        marks_df = reduce(
            DataFrame.union,
            [materialize(pass_df, "repeat-marks") for pass_df in pass_dfs],
        )
        for span in home.spans[1:]:
            marks_df = _apply_per_group(
                marks_df, home, partial(_relay_marks, home, span)
            )
        starts_df = _apply_per_group(
            marks_df, home, _starts_by_document, "doc_id long, starts binary"
        )
        return materialize(starts_df, "repeated-windows")


@dataclass(frozen=True)
class SuffixGroups:
    """Range partitioning of paths. Range i starts at ``bounds[i]`` and maps to groups ``[firsts[i], firsts[i + 1])``.

    ``document_buckets`` is sized to hold the marks even if every suffix is a duplicate.
    """

    bounds: np.ndarray
    firsts: np.ndarray
    document_buckets: int

    @property
    def count(self) -> int:
        return int(self.firsts[-1])

    def of(self, leaves: Leaves) -> np.ndarray:
        range_idx = np.searchsorted(self.bounds, leaves.path, "right") - 1
        return (
            self.firsts[range_idx]
            + leaves.fingerprint % np.diff(self.firsts)[range_idx]
        )


def plan_suffix_groups(
    texts: DataFrame, min_words: int, max_group_suffixes: int
) -> SuffixGroups:
    """Plan groups of up to roughly ``max_group_suffixes`` suffixes. Each counting pass collects at most 16,384 rows.

    A prefix covers the range of paths that start with it, so adjacent prefixes also form a range.
    Groups are kept small enough to use every core, which affects the plan but not the result.
    """
    depth = min(min_words, MAX_PATH_WORDS)
    prefix_len = min(depth, FIRST_PREFIX_WORDS)
    crowded = None
    counts = {}
    occurrences = 0
    while True:
        shift = LETTER_BITS * (depth - prefix_len)
        partial_counts_df = texts.mapInArrow(
            partial(_count_prefixes, min_words, shift, crowded),
            "prefix long, suffixes long, occurrences long",
        )
        level_counts = (
            partial_counts_df.groupBy("prefix").sum("suffixes", "occurrences").collect()
        )
        counts.update(
            {prefix << shift: n_suffixes for prefix, n_suffixes, _ in level_counts}
        )
        occurrences = occurrences or sum(row[2] for row in level_counts)
        skew_threshold = max(
            max_group_suffixes, sum(counts.values()) // MAX_CROWDED_PREFIXES
        )
        skewed_prefixes = [
            prefix
            for prefix, n_suffixes, _ in level_counts
            if n_suffixes > skew_threshold
        ]
        if not skewed_prefixes or prefix_len == depth:
            break
        for prefix in skewed_prefixes:
            del counts[prefix << shift]
        prefix_len = min(depth, prefix_len + PREFIX_STEP_WORDS)
        crowded = (shift, np.array(skewed_prefixes))

    target_groups = 4 * texts.sparkSession.sparkContext.defaultParallelism
    size_limit = min(max_group_suffixes, sum(counts.values()) // target_groups + 1)
    bounds, sizes = [0], [0]
    for first_path, n_suffixes in sorted(counts.items()):
        if sizes[-1] and sizes[-1] + n_suffixes > size_limit:
            bounds.append(first_path)
            sizes.append(0)
        sizes[-1] += n_suffixes
    offsets = np.cumsum([0, *(max(math.ceil(size / size_limit), 1) for size in sizes)])
    return SuffixGroups(
        np.array(bounds),
        offsets,
        max(math.ceil(occurrences / max_group_suffixes), target_groups),
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Multi-hop shuffle routing to ``count`` groups starting at ``first``, as in a butterfly network.

    Each hop moves a leaf into a smaller block of groups containing its destination, and the sender id selects the
    group within that block. This limits each sender to ``FAN_OUT`` groups and balances the load across them.
    """

    first: int
    count: int

    @property
    def spans(self) -> list[int]:
        """The block size at each hop, ending with a single group."""
        hops = 1
        while FAN_OUT**hops < self.count:
            hops += 1
        fan_out = next(
            candidate
            for candidate in range(1, FAN_OUT + 1)
            if candidate**hops >= self.count
        )
        return [fan_out**remaining_hops for remaining_hops in reversed(range(hops))]

    def leads_to(self, group: np.ndarray) -> np.ndarray:
        return (group >= self.first) & (group < self.first + self.count)

    def next_stop(self, group: np.ndarray, sender_id: int, span: int) -> np.ndarray:
        block_start = (group - self.first) // span * span
        return (
            self.first
            + block_start
            + sender_id % np.minimum(span, self.count - block_start)
        )


@dataclass(frozen=True)
class Leaves:
    """Columnar suffix records: the path and fingerprint of the leading words, the document id and the word offset."""

    path: np.ndarray
    fingerprint: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_words: int) -> Leaves:
        """Build a leaf for every suffix of at least ``min_words`` words, in text order."""
        doc_word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in iter_utf8_bytes(batch["text"])
        ]
        n_words = np.array([len(hashes) for hashes in doc_word_hashes])
        word_hashes = np.concatenate([*doc_word_hashes, np.zeros(min_words, np.uint64)])
        total_words = len(word_hashes) - min_words

        path = np.zeros(total_words, np.uint64)
        fingerprint = np.zeros(total_words, np.uint64)
        for level in range(min_words):
            hashed = word_hashes[level : level + total_words] * np.uint64(
                xxhash.xxh3_64_intdigest(b"", level) | 1
            )
            fingerprint += hashed
            if level < MAX_PATH_WORDS:
                hashed >>= 64 - LETTER_BITS
                path <<= LETTER_BITS
                path |= hashed

        n_suffixes = np.maximum(n_words - min_words + 1, 0)
        start = concat_ranges(n_suffixes)
        idx = start + np.repeat(np.cumsum(n_words) - n_words, n_suffixes)
        fingerprint = (fingerprint[idx] << LETTER_BITS >> 64 - FINGERPRINT_BITS).astype(
            np.int64
        )
        return cls(
            path[idx].astype(np.int64),
            fingerprint,
            np.repeat(batch["doc_id"].to_numpy(), n_suffixes),
            start,
        )

    def __getitem__(self, idx) -> Leaves:
        return Leaves(
            self.path[idx], self.fingerprint[idx], self.doc_id[idx], self.start[idx]
        )

    def places(self) -> Leaves:
        """Return these leaves with path and fingerprint zeroed, since a duplicate mark only needs the position."""
        return Leaves(
            np.zeros_like(self.path), np.zeros_like(self.path), self.doc_id, self.start
        )

    def pack(self) -> bytes:
        """Serialize and compress the columns, split into byte planes because most high bytes are zero."""
        id_deltas = np.diff(self.doc_id, prepend=0)
        start_deltas = np.diff(self.start, prepend=0)
        columns = np.stack(
            [
                self.path,
                self.fingerprint,
                id_deltas,
                np.where(id_deltas == 0, start_deltas, self.start),
            ]
        ).astype("<i8")
        return zstandard.compress(
            columns.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).tobytes(), 1
        )

    def packed_by(self, group: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(group, kind="stable")
        group_starts = find_run_starts(group[order])
        packs = [self[idx].pack() for idx in np.split(order, group_starts)[1:]]
        return pa.record_batch(
            {
                "group": group[order[group_starts]],
                "leaves": pa.array(packs, pa.binary()),
            }
        )

    @classmethod
    def unpack(cls, packs: Iterable[bytes]) -> Leaves:
        parts = []
        for payload in packs:
            planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
                4, 8, -1
            )
            columns = planes.transpose(0, 2, 1).copy().view("<i8").reshape(4, -1)
            doc_id = np.cumsum(columns[2])
            start_cumsum = np.cumsum(columns[3])
            doc_offsets = find_run_starts(doc_id)
            prior_sums = np.repeat(
                (start_cumsum - columns[3])[doc_offsets],
                np.diff(doc_offsets, append=len(doc_id)),
            )
            columns[2], columns[3] = doc_id, start_cumsum - prior_sums
            parts.append(columns)
        return cls(*np.concatenate(parts, axis=1))


def flag_duplicate_leaves(leaves: Leaves) -> np.ndarray:
    """Return a mask of the leaves that start with the same words as a leaf from an earlier document."""
    is_duplicate = np.zeros(len(leaves.path), bool)
    if not len(is_duplicate):
        return is_duplicate
    order = np.lexsort((leaves.fingerprint, leaves.path))
    doc_id = leaves.doc_id[order]
    run_starts = find_run_starts(leaves.path[order], leaves.fingerprint[order])
    is_duplicate[order] = doc_id > np.repeat(
        np.minimum.reduceat(doc_id, run_starts), np.diff(run_starts, append=len(order))
    )
    return is_duplicate


def _count_prefixes(
    min_words: int, shift: int, crowded, batches
) -> Iterator[pa.RecordBatch]:
    """Count distinct and total suffixes per prefix in each batch.

    If given, ``crowded`` is a ``(shift, skewed prefixes)`` pair, and only extensions of those prefixes are counted.
    """
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        leaves = Leaves.of(batch, min_words)
        keys = np.sort(leaves.path << 31 | leaves.fingerprint >> FINGERPRINT_BITS - 31)
        if crowded is not None:
            keys = keys[np.isin(keys >> 31 + crowded[0], crowded[1])]
        prefixes = keys >> 31 + shift
        bounds = np.append(find_run_starts(prefixes), len(keys))
        columns = [
            prefixes[bounds[:-1]],
            np.diff(np.searchsorted(find_run_starts(keys), bounds)),
            np.diff(bounds),
        ]
        yield pa.record_batch(columns, ["prefix", "suffixes", "occurrences"])


def _apply_per_group(
    packs: DataFrame, route: ShuffleRoute, func: Callable, schema: str = PACK_SCHEMA
) -> DataFrame:
    n_partitions = max(
        min(route.count // 2, MAX_TASKS), shuffle_partitions(packs.sparkSession)
    )
    return (
        packs.repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(lambda group: func(group), schema)
    )


def _find_repeat_positions(
    texts: DataFrame,
    min_words: int,
    groups: SuffixGroups,
    route: ShuffleRoute,
    home: ShuffleRoute,
) -> DataFrame:
    """Find the positions of duplicate leaves in the groups covered by ``route``.

    The result is packed for the first hop of ``home``, the route to the document buckets.
    """
    packed_df = texts.mapInArrow(
        partial(_partition_leaves, min_words, groups, route), PACK_SCHEMA
    )
    for span in route.spans[1:]:
        packed_df = _apply_per_group(
            packed_df, route, partial(_relay_leaves, groups, route, span)
        )
    return _apply_per_group(packed_df, route, partial(_mark_repeats, home))


def _partition_leaves(
    min_words: int, groups: SuffixGroups, route: ShuffleRoute, batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        leaves = Leaves.of(batch, min_words)
        sender_id = xxhash.xxh32_intdigest(
            leaves.doc_id[:1].tobytes() + leaves.fingerprint[-1:].tobytes()
        )
        if route.count < groups.count:
            leaves = leaves[route.leads_to(groups.of(leaves))]
        yield from _pack_leaves_for_next_hop(
            leaves, groups, route, sender_id, route.spans[0]
        )


def _relay_leaves(
    groups: SuffixGroups, route: ShuffleRoute, span: int, packs: pa.Table
) -> pa.Table:
    sender_id = packs["group"][0].as_py()
    if sender_id < 0:
        return packs
    return pa.Table.from_batches(
        _pack_leaves_for_next_hop(
            Leaves.unpack(packs["leaves"].to_pylist()), groups, route, sender_id, span
        )
    )


def _pack_leaves_for_next_hop(
    leaves: Leaves, groups: SuffixGroups, route: ShuffleRoute, sender_id: int, span: int
) -> list[pa.RecordBatch]:
    """Pack leaves for the next shuffle hop.

    Local duplicates are resolved here to limit skew: even a passage found in a third of all documents is
    forwarded only once per sender. Resolved duplicates go to separate groups with negative ids.
    """
    is_duplicate = flag_duplicate_leaves(leaves)
    duplicates = leaves[is_duplicate].places()
    unresolved = leaves[~is_duplicate]
    return [
        unresolved.packed_by(route.next_stop(groups.of(unresolved), sender_id, span)),
        duplicates.packed_by(np.full(len(duplicates.start), -1 - sender_id)),
    ]


def _mark_repeats(home: ShuffleRoute, packs: pa.Table) -> pa.Table:
    """Return the positions of a group's duplicate leaves, repacked by document."""
    leaves = Leaves.unpack(packs["leaves"].to_pylist())
    sender_id = packs["group"][0].as_py()
    return _pack_marks_for_next_hop(
        leaves if sender_id < 0 else leaves[flag_duplicate_leaves(leaves)].places(),
        home,
        sender_id,
        home.spans[0],
    )


def _relay_marks(home: ShuffleRoute, span: int, packs: pa.Table) -> pa.Table:
    return _pack_marks_for_next_hop(
        Leaves.unpack(packs["leaves"].to_pylist()),
        home,
        packs["group"][0].as_py(),
        span,
    )


def _pack_marks_for_next_hop(
    marks: Leaves, home: ShuffleRoute, sender_id: int, span: int
) -> pa.Table:
    bucket = (
        marks.doc_id.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    ).astype(np.int64) % home.count
    return pa.Table.from_batches(
        [marks.packed_by(home.next_stop(bucket, sender_id, span))]
    )


def _starts_by_document(group: pa.Table) -> pa.Table:
    """Return one row per document, with the start offsets of its marked windows encoded as uint32."""
    leaves = Leaves.unpack(group["leaves"].to_pylist())
    leaves = leaves[np.lexsort((leaves.start, leaves.doc_id))]
    doc_offsets = find_run_starts(leaves.doc_id)
    starts = [
        part.tobytes() for part in np.split(leaves.start.astype("<u4"), doc_offsets[1:])
    ]
    return pa.table(
        {"doc_id": leaves.doc_id[doc_offsets], "starts": pa.array(starts, pa.binary())}
    )


def _remove_marked_passages(
    texts: pa.Array, marks: pa.Array, min_words: int
) -> pa.Array:
    rows = []
    for text, encoded_starts in zip(texts.cast(pa.large_binary()), marks, strict=True):
        text = text.as_py()
        padded_bytes = np.frombuffer(b" " + (text or b"") + b" ", np.uint8)
        is_space = (padded_bytes == 0x20) | (
            (padded_bytes >= 0x09) & (padded_bytes <= 0x0D)
        )
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        n_words = len(word_starts)

        starts = np.frombuffer(encoded_starts.as_py() or b"", "<u4").astype(np.int64)
        passages = _merge_windows(starts[starts + min_words <= n_words], min_words)
        if passages:
            byte_offsets = [
                0,
                *np.append(word_starts, len(text))[np.ravel(passages)],
                len(text),
            ]
            text = b"".join(
                text[start:end]
                for start, end in zip(
                    byte_offsets[::2], byte_offsets[1::2], strict=True
                )
            )
        rows.append(
            (text, n_words, sum(end - start for start, end in passages), passages)
        )
    passage_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(passage_type),
    }
    return pa.array(rows, pa.struct(fields))


def _merge_windows(starts: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word ranges. ``starts`` must be sorted."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > min_words)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(
        zip(first_starts.tolist(), (last_starts + min_words).tolist(), strict=True)
    )
