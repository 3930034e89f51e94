"""Near-duplicate detection by SimHash, with bit-sliced comparison of fingerprints.

Fingerprints within Hamming distance r match on at least k of r + k blocks, so only those that share
k blocks are compared (Manku et al., 2007). Larger corpora use a larger k, which keeps buckets small
without affecting the result. Each task stores its fingerprints as bit planes:
one 64-bit word holds one bit of 64 fingerprints. A bit-sliced carry-save counter then updates 64
distances with a few bitwise operations, and a word is pruned once all of them exceed the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedgate.llm.batches import (
    concat_ranges,
    with_memory_release,
    find_run_starts,
    slices_by_weight,
    iter_utf8_bytes,
)
from feedgate.llm.text import join_as_struct, document_key
from feedgate.operators.components import connected_components
from feedgate.operators.skew import skew_aware_join, shuffle_partitions
from feedgate.storage import materialize

BITS = LANES = 64
SEED = 42
SHINGLES_PER_STEP = 1 << 15
WORDS_PER_STEP = 1 << 15
PLANES_PER_CHECK = 8
# Rough estimate of how many bit-sliced comparisons cost as much as shuffling one fingerprint.
COMPARISONS_PER_SHUFFLED_ROW = 500
ALL_LANES = np.uint64(2**LANES - 1)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each input row.

    The component id is the smallest id reachable through fingerprints that differ in at most ``max_distance`` bits.
    Only A-Z are lowercased. A text shorter than a shingle counts as one shingle, and a text that is null or has
    no words gets fingerprint zero. A row with a null id takes the component of its fingerprint, or null if no row
    with an id has that fingerprint. Rows that share an id count as one document. Other columns are ignored.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return components_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the rows with the smallest id in each component, leaving their columns unchanged.

    Rows with a null id are dropped if a document with an id has the same fingerprint.
    Identical rows are either all kept or all dropped.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, tile_rows=2048
    )
    is_duplicate = F.col("component_id").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("component_id")
    )
    return join_as_struct(
        docs,
        document_key(),
        components_df.filter(is_duplicate).select("key", "component_id"),
        "left_anti",
    )[0]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), "doc_id", "text")
    schema = StructType(
        [*keyed_df.schema.fields[:2], StructField("fingerprint", LongType())]
    )
    fingerprints = keyed_df.mapInArrow(
        with_memory_release(partial(_compute_fingerprints, shingle_words)), schema
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Deduplicate fingerprints so that each distinct value is a single graph node.
    nodes = (
        fingerprints.filter(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    roots = connected_components(find_spanning_edges(nodes, max_distance, tile_rows))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_aware_join(
        fingerprints,
        materialize(components, "components"),
        "fingerprint",
        "left",
        F.col("doc_id"),
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return a sparse edge set with the same connectivity as all fingerprint pairs within ``max_distance``.

    Buckets with more than ``tile_rows`` rows are split into tiles, and each pair of tiles is compared separately,
    so no bucket is too large for a task and no pair is missed.
    """
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4}")
    fingerprint = F.col("fingerprint")
    masks = _block_masks(max_distance, shared_blocks(nodes.count(), max_distance))
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(F.lit(mask))) for mask in masks
    ]
    bucketed_df = nodes.select(
        "node", "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    bucketed_df = skew_aware_join(
        bucketed_df,
        materialize(tile_counts_df.filter(F.col("tiles") > 1), "large-buckets"),
        "bucket",
        "left",
    )

    n_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64(fingerprint), n_tiles)
    other_tile = F.col("other")
    tiled_df = bucketed_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        F.xxhash64(
            "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
        ).alias("group"),
        "node",
        "fingerprint",
    )
    partitioned_df = tiled_df.repartition(
        shuffle_partitions(nodes.sparkSession), "group"
    ).sortWithinPartitions("group")
    node_type = nodes.schema["node"].dataType.simpleString()
    return partitioned_df.mapInArrow(
        with_memory_release(partial(_link_groups, max_distance)),
        f"node {node_type}, other {node_type}",
    )


def shared_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Choose the number of blocks per bucket key that minimizes the estimated cost.

    More blocks give smaller buckets, but replicate each fingerprint across more of them.
    """

    def estimate_cost(n_shared: int) -> float:
        comparisons_per_row = (
            n_fingerprints / 2 ** (BITS * n_shared / (max_distance + n_shared)) / 2
        )
        return math.comb(max_distance + n_shared, n_shared) * (
            COMPARISONS_PER_SHUFFLED_ROW + comparisons_per_row
        )

    return min(range(2, 9), key=estimate_cost)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the fingerprint as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    normalized = b" ".join(words)
    width = min(shingle_words, len(words))
    word_starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, n_shingles, SHINGLES_PER_STEP):
        offsets = word_starts[batch_start : batch_start + SHINGLES_PER_STEP + width]
        shingles = [
            normalized[start : end - 1]
            for start, end in zip(
                offsets[:-width].tolist(), offsets[width:].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def find_close_pairs(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ``group_ends[i]`` within Hamming distance ``radius``."""
    bits = (
        np.unpackbits(fingerprints.astype("<i8").view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .T
    )
    padded = np.pad(bits, ((0, 0), (0, -len(fingerprints) % LANES)))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )

    probes = np.flatnonzero(np.arange(len(fingerprints)) + 1 < group_ends)
    first_words = (probes + 1) // LANES
    n_words = (group_ends[probes] - 1) // LANES - first_words + 1
    for batch_slice in slices_by_weight(n_words, WORDS_PER_STEP):
        probe = np.repeat(probes[batch_slice], n_words[batch_slice])
        word = np.repeat(
            first_words[batch_slice], n_words[batch_slice]
        ) + concat_ranges(n_words[batch_slice])
        active_lanes = _lane_mask_from(probe + 1 - word * LANES) & ~_lane_mask_from(
            group_ends[probe] - word * LANES
        )

        # Bias the counters so they overflow as soon as a distance exceeds the radius.
        n_digits = radius.bit_length()
        bias = (1 << n_digits) - 1 - radius
        counter = [
            np.full(len(probe), ALL_LANES * np.uint64(bias >> digit & 1))
            for digit in range(n_digits)
        ]
        for plane in range(BITS):
            carry = planes[plane, word] ^ (bits[plane, probe] * ALL_LANES)
            for digit in range(n_digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            active_lanes &= ~carry
            if plane % PLANES_PER_CHECK == PLANES_PER_CHECK - 1:
                active_idx = np.flatnonzero(active_lanes)
                probe, word, active_lanes, counter = (
                    probe[active_idx],
                    word[active_idx],
                    active_lanes[active_idx],
                    [digit[active_idx] for digit in counter],
                )

        row, lane = np.nonzero(
            np.unpackbits(
                active_lanes.astype("<u8").view(np.uint8), bitorder="little"
            ).reshape(-1, LANES)
        )
        yield probe[row], word[row] * LANES + lane


def _compute_fingerprints(shingle_words: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(text, shingle_words) for text in iter_utf8_bytes(batch["text"])],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _lane_mask_from(first: np.ndarray) -> np.ndarray:
    return np.where(
        first < LANES,
        ALL_LANES << np.clip(first, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _block_masks(max_distance: int, n_shared: int) -> list[int]:
    """Return a signed bitmask for each combination of ``n_shared`` out of ``max_distance + n_shared`` blocks."""
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(np.arange(BITS), max_distance + n_shared)
    ]
    return [
        np.uint64(sum(subset)).astype(np.int64).item()
        for subset in combinations(blocks, n_shared)
    ]


def _link_groups(radius: int, batches) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for each group. A batch's last group is buffered, as it may continue in the next batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(rows["group"].to_numpy())[-1]
        pending = rows.slice(last_group_start)
        if last_group_start:
            yield _spanning_forest(rows.slice(0, last_group_start), radius)
    if pending is not None:
        yield _spanning_forest(pending, radius)


def _spanning_forest(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Link each node to the smallest node of its connected component within the batch, using union-find."""
    bounds = np.append(find_run_starts(batch["group"].to_numpy()), len(batch))
    nodes, node_idx = np.unique(
        batch["node"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    root = np.arange(len(nodes))
    for left, right in find_close_pairs(
        batch["fingerprint"].to_numpy(), np.repeat(bounds[1:], np.diff(bounds)), radius
    ):
        left = root[node_idx[left]]
        right = root[node_idx[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            left, right = root[left], root[right]
    has_parent = root != np.arange(len(nodes))
    node_type = batch.schema.field("node").type
    return pa.record_batch(
        {
            "node": pa.array(nodes[has_parent], node_type),
            "other": pa.array(nodes[root[has_parent]], node_type),
        }
    )
