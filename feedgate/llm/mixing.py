"""Mix data sources to target weights by sampling fixed-size blocks.

Each source's documents are shuffled deterministically, concatenated and split into blocks of words. For each
output shard, a multinomial sample determines how many slots each source fills. A source's n-th slot maps to
an epoch and, through that epoch's pseudorandom permutation, to a block index that serves as the join key.
All randomness derives from the seed, so a retried task produces identical output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import concat_ranges
from feedgate.llm.offsets import with_offset
from feedgate.llm.text import join_as_struct, document_key, let, word_count
from feedgate.operators.skew import shuffle_partitions
from feedgate.storage import collect_at_most, materialize

MAX_SOURCES = 100_000
FEISTEL_ROUNDS = 4
WORD_WITH_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

Weights = Mapping[str | None, float] | Callable[[int], float]


@dataclass(frozen=True)
class Mixture:
    """The sampling plan produced by ``mix_sources``.

    ``documents``: each distinct document's ``key``, ``doc_id``, ``size``, ``source_size`` and ``target``.

    ``pieces``: the word range (``start``, ``length``) of a document assigned to a ``slot`` of a ``shard``,
    with its ``block_offset`` and ``epoch``. The pieces in a slot make up one block.

    ``has_repeats``: whether the input contained duplicate rows for any document.
    """

    documents: DataFrame
    pieces: DataFrame
    has_repeats: bool

    def usage(self) -> DataFrame:
        """Return each document with ``taken``, the number of words sampled from it across all epochs."""
        usage_df = self.pieces.groupBy("key").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(usage_df, "key", "left")
            .fillna({"taken": 0})
            .drop("key")
        )

    def select_from(self, docs_df: DataFrame) -> DataFrame:
        """Return one row of ``docs_df`` per sampled document and epoch, with ``text`` sliced to the sampled ranges.

        Rows are deduplicated by document key first, so the result contains exactly the sampled words.
        """
        if self.has_repeats:
            row = F.min_by(F.struct("*"), F.xxhash64(F.struct("*").cast("string")))
            docs_df = (
                docs_df.groupBy(_row_key().alias("key"))
                .agg(row.alias("row"))
                .select("row.*")
            )
        ranges = F.sort_array(F.collect_list(F.struct("start", "length")))
        epochs_df = self.pieces.groupBy("key", "epoch", "size").agg(
            ranges.alias("ranges"), F.sum("length").alias("taken")
        )
        ranges_df = epochs_df.select(
            "key",
            F.when(F.col("taken") < F.col("size"), F.col("ranges")).alias("ranges"),
        )
        joined_df, struct_col = join_as_struct(docs_df, _row_key(), ranges_df, "inner")
        ranges = F.col(struct_col)["ranges"]

        def slice_words(words):
            return F.array_join(
                F.flatten(
                    F.transform(
                        ranges, lambda r: F.slice(words, r["start"] + 1, r["length"])
                    )
                ),
                "",
            )

        sliced = let(
            F.regexp_extract_all("text", F.lit(WORD_WITH_SPACE), 0), slice_words
        )
        return joined_df.withColumn(
            "text", F.when(ranges.isNull(), F.col("text")).otherwise(sliced)
        ).drop(struct_col)


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the word count of ``docs_df``, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights; unlisted sources are not sampled. It may also be a function of
    a source's rank in code point order. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others. Each source contributes exactly its target, rounded to a whole word.

    A null source is valid and ranks last. Null or empty text has size 0 and is never sampled. Rows are
    deduplicated on id, source and text; other columns are ignored. Long texts can span any number of blocks,
    and empty input produces an empty mixture. Raises if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs_df.sparkSession
    sizes_df = docs_df.select(
        _row_key().alias("key"),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
    sizes_df = materialize(
        sizes_df.groupBy(sizes_df.columns).agg((F.count("*") > 1).alias("repeats")),
        "document-sizes",
    )
    source_stats = sizes_df.groupBy("source").agg(
        F.sum("size"), F.count("*"), F.max("repeats")
    )
    source_stats = collect_at_most(source_stats, MAX_SOURCES, "sources")
    source_stats.sort(key=lambda row: (row[0] is None, row[0] or ""))
    names, sizes, doc_counts, duplicate_flags = (
        [row[i] for row in source_stats] for i in range(4)
    )
    source_weights = [
        weights(rank) if callable(weights) else weights.get(name, 0)
        for rank, name in enumerate(names)
    ]
    targets = compute_capped_targets(
        sizes, source_weights, budget * sum(sizes), max_epochs
    )

    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "rank": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "buckets": pa.array(
                [math.isqrt(count) + 1 for count in doc_counts], pa.int64()
            ),
        }
    )
    ranked_df = sizes_df.join(
        F.broadcast(spark.createDataFrame(sources)),
        F.col("source").eqNullSafe(F.col("name")),
    )
    blocks_df = _split_into_blocks(
        ranked_df.filter(F.col("size") > 0), block_words, seed
    )

    quotas = [
        min(round(target), math.floor(max_epochs * size))
        for target, size in zip(targets, sizes, strict=True)
    ]
    schedule = BlockSchedule(
        np.array(sizes, np.int64),
        np.array(quotas, np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    shards_df = spark.range(
        0,
        schedule.n_shards,
        1,
        max(1, min(schedule.n_shards, shuffle_partitions(spark))),
    )
    slots_df = shards_df.mapInArrow(
        partial(_assign_slots, schedule),
        "shard long, slot long, rank long, epoch long, block long, words long",
    )

    length = F.least("length", F.col("words") - F.col("block_offset"))
    pieces_df = (
        slots_df.join(blocks_df.hint("merge"), ["rank", "block"])
        .withColumn("length", length)
        .filter(F.col("length") > 0)
    )
    return Mixture(
        ranked_df.select("key", "doc_id", "source", "size", "source_size", "target"),
        pieces_df.select(
            "shard",
            "slot",
            "block_offset",
            "source",
            "epoch",
            "key",
            "doc_id",
            "size",
            "start",
            "length",
        ),
        any(duplicate_flags),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` in the order they are exhausted."""
    targets = [0.0] * len(sizes)
    cap_order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_weight = sum(weights[i] for i in cap_order)
    for i in cap_order:
        targets[i] = float(
            min(max_epochs * sizes[i], total * weights[i] / remaining_weight)
        )
        total = max(0.0, total - targets[i])
        remaining_weight = remaining_weight - weights[i]
    return targets


@dataclass(frozen=True)
class BlockSchedule:
    """Assigns a block to each slot of each shard, given each source's size and quota in words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def slots(self) -> np.ndarray:
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * -(-self.sizes // self.block_words) + -(
            -remainder // self.block_words
        )

    @property
    def n_shards(self) -> int:
        return -(-int(self.slots.sum()) // self.shard_blocks)

    def draw(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for this shard and cumulative counts for all preceding shards.

        The shard range is repeatedly bisected, and each half samples from its parent's counts. Shards can
        therefore be computed independently while still covering every slot.
        """
        start = 0
        stop = self.n_shards
        counts = self.slots
        offsets = np.zeros_like(self.quotas)
        while stop - start > 1:
            mid = (start + stop) // 2
            rng = np.random.default_rng([self.seed, start, stop])
            left_counts = _bounded_multinomial(
                rng, (mid - start) * self.shard_blocks, counts
            )
            if shard < mid:
                stop, counts = mid, left_counts
            else:
                start = mid
                counts = counts - left_counts
                offsets = offsets + left_counts
        return counts, offsets

    def blocks_of(self, shard: int) -> pa.RecordBatch:
        counts, offsets = self.draw(shard)
        rank = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[rank]
        epoch, index = np.divmod(
            offsets[rank] + concat_ranges(counts), -(-size // self.block_words)
        )
        # A source's partial block stays last in each epoch, so a slot's word offset can be computed directly.
        block = permute(
            index,
            size // self.block_words,
            _splitmix64(
                _splitmix64(_splitmix64(np.full(len(rank), self.seed)) + rank) + epoch
            ),
        )
        word_limit = np.minimum(
            self.quotas[rank] - epoch * size - index * self.block_words,
            self.block_words,
        )
        slot = np.random.default_rng([self.seed, shard]).permutation(len(rank))
        columns = {
            "slot": slot,
            "rank": rank,
            "epoch": epoch,
            "block": block,
            "words": word_limit,
        }
        return pa.record_batch({"shard": np.full(len(rank), shard), **columns})


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation to indices below ``count``, using a Feistel network with cycle walking."""
    half_bits = (np.frexp(count)[1].astype(np.int64) + 1) // 2
    result = index.copy()
    pending = np.flatnonzero(index < count)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(key[pending] + round_index) + right) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= count[pending]]
    return result


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash ``values`` with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)).astype(np.int64)


def _bounded_multinomial(
    rng: np.random.Generator, n_samples: int, capacity: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to ``capacity``, resampling any overflow beyond a source's capacity."""
    counts = np.zeros_like(capacity)
    while shortfall := n_samples - counts.sum():
        remaining = capacity - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _assign_slots(schedule: BlockSchedule, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(schedule.blocks_of, batch["id"].to_pylist())


def _split_into_blocks(docs_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at block boundaries, returning one word range per document and block."""
    shuffled_df = docs_df.withColumn(
        "order", F.struct(F.xxhash64(F.lit(seed), "key").alias("draw"), "key")
    )
    offsets_df = with_offset(
        shuffled_df, "rank", "order", F.col("size"), F.col("buckets")
    )
    first_block = F.expr(f"offset div {block_words}")
    last_block = F.expr(f"(offset + size - 1) div {block_words}")
    exploded_df = offsets_df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + block_words)
    range_cols = {
        "start": start - F.col("offset"),
        "length": end - start,
        "block_offset": start - block_start,
    }
    return exploded_df.withColumns(range_cols).select(
        "rank", "block", "source", "key", "doc_id", "size", *range_cols
    )


def _row_key():
    return document_key(F.col("source").isNull(), F.col("source"))
