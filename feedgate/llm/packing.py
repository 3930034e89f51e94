"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full context windows and one remainder. The packing plan is built from the histogram
of piece lengths alone, whose size is bounded by the window size. Each window starts with the longest remaining
length, subset-sum selects the lengths that best fill the remaining capacity, and the pattern is repeated as often
as the counts allow. Pieces are then assigned to sequences by their rank among pieces of the same length.

Some length distributions pack poorly, such as many pieces just over half a window. Only if they would exceed the
padding limit are those pieces concatenated instead, which splits each remainder at most once more.
"""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import constant
from feedgate.llm.batches import split_batches_by_text_size, with_memory_release
from feedgate.llm.offsets import with_offset
from feedgate.llm.tokens import Encoder, Vocabulary
from feedgate.storage import materialize

BATCH_BYTES = 8 << 20
PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, token_ids binary"
)

# Packing patterns (multisets of piece lengths), each paired with the number of windows that use it.
Plan = list[tuple[Counter, int]]


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens, returning one row per piece.

    The output columns are ``doc_id``; ``start``, ``length`` and ``doc_tokens``, in tokens; ``sequence_id``,
    consecutive from 0; ``offset`` within that sequence; ``token_ids``, as little-endian uint16 if the
    vocabulary allows and uint32 otherwise; and ``ids_crc32``, the CRC-32 of the ids encoded as uint32.
    Excluding the last sequence, total padding is at most ``max_padding`` times the number of tokens.

    ``end_id`` is appended to every document, so a null or empty text yields one token. A long document spans as
    many sequences as needed. Rows with a null id are packed too, and duplicate rows are spread apart. Empty input
    gives an empty result. Other columns are ignored. The output is deterministic regardless of partitioning.

    Only the driver reads ``tokenizer_file``, which defaults to a file in ``$TOKENIZER_DIR``. Special tokens in the
    text are encoded to their special ids, matching the tokenizer's behaviour, unless ``specials_as_text`` is set.
    """
    spark = docs_df.sparkSession
    vocabulary = Vocabulary.read(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(
        (vocabulary.definition, vocabulary.ranks)
    )
    tokenize = partial(
        _tokenize_and_split, broadcast_vocabulary, specials_as_text, window, end_id
    )
    schema = f"doc_id {docs_df.select('doc_id').dtypes[0][1]}, {PIECE_SCHEMA}"
    pieces_df = materialize(
        docs_df.select("doc_id", "text").mapInArrow(
            with_memory_release(tokenize), schema
        ),
        "token-pieces",
    )

    histogram = dict(pieces_df.groupBy("length").count().collect())
    n_buckets = F.lit(
        [math.isqrt(histogram.get(length, 0)) + 1 for length in range(window + 1)]
    )[F.col("length")]
    keyed_df = pieces_df.withColumn(
        "identity", F.struct("doc_id", "start", "ids_crc32", "doc_tokens")
    )
    ranked_df = with_offset(
        keyed_df, "length", "identity", F.lit(1), n_buckets
    ).withColumnRenamed("offset", "rank")
    # Duplicates get adjacent ranks and similar lengths get adjacent sequences, so permute both to spread them out.
    counts = [histogram.get(length, 1) for length in range(window + 1)]
    permutation = constant(
        [(count, _coprime_stride(count)) for count in counts], "array<array<long>>"
    )[F.col("length")]
    ranked_df = ranked_df.withColumn(
        "rank", _permute_position(F.col("rank"), permutation[0], permutation[1])
    )

    # The plan is safe to broadcast: it has only a few entries per possible length, regardless of corpus size.
    plan, overflow = enforce_padding_limit(
        plan_windows(histogram, window), window, max_padding
    )
    placements_df = F.broadcast(
        spark.createDataFrame(_build_placement_table([*plan, (overflow, 1)]))
    )
    rank = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(placements_df, "length").filter(
        (rank >= 0) & (rank < F.col("windows") * F.col("copies"))
    )
    packed_df = assigned_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.expr("(rank - first_rank) div copies")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
        "token_ids",
    )
    sequence_id = F.col("sequence_id")
    n_permuted = max(sum(n_windows for _, n_windows in plan) - 1, 1)
    permuted_id = _permute_position(
        sequence_id, F.lit(n_permuted), F.lit(_coprime_stride(n_permuted))
    )
    packed_df = packed_df.withColumn(
        "sequence_id",
        F.when(sequence_id < n_permuted, permuted_id).otherwise(sequence_id),
    )
    return (
        _split_overflow(packed_df, window)
        if _count_tokens(overflow) > window
        else packed_df
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``token_ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )


def plan_windows(histogram: Mapping[int, int], window: int) -> Plan:
    """Return packing patterns that cover every piece in ``histogram`` exactly once."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter({longest: 1}) + solve_subset_sum(remaining, window - longest)
        remaining[longest] += 1
        n_windows = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        plan.append((pattern, n_windows))
        for length, copies in pattern.items():
            remaining[length] -= n_windows * copies
            if not remaining[length]:
                del remaining[length]
    return plan


def enforce_padding_limit(
    plan: Plan, window: int, max_padding: float
) -> tuple[Plan, Counter]:
    """Drop the least-filled patterns until padding is within ``max_padding``.

    Return the retained patterns and the counts of the piece lengths in the dropped ones.
    """
    retained = sorted(plan, key=lambda entry: -_count_tokens(entry[0]))
    overflow = Counter()
    n_tokens = sum(_count_tokens(pattern) * n_windows for pattern, n_windows in plan)
    padding = window * sum(n_windows for _, n_windows in plan) - n_tokens
    while retained and padding > max_padding * n_tokens:
        pattern, n_windows = retained.pop()
        padding -= (window - _count_tokens(pattern)) * n_windows
        overflow.update(
            {length: copies * n_windows for length, copies in pattern.items()}
        )
    return retained, overflow


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of ``available`` lengths with the largest sum up to ``capacity``, preferring earlier ones.

    ``reachable`` is a bitset in which bit s is set if some subset so far sums to s. Each length's count is split
    into groups of 1, 2, 4 and so on (binary decomposition), which can be combined to form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            history.append((reachable, length, group_size))
            reachable |= (reachable << group_size * length) & capacity_mask
            count -= group_size
            group_size = min(2 * group_size, count)

    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


def _count_tokens(pattern: Counter) -> int:
    return sum(length * copies for length, copies in pattern.items())


def _split_overflow(pieces_df: DataFrame, window: int) -> DataFrame:
    """Split an oversized last sequence into several, dividing any piece that crosses a window boundary."""
    length = F.col("length")
    part_start = F.col("skipped")
    part_length = F.col("taken")
    capacity = window - F.col("offset") % window
    parts_df = pieces_df.withColumn(
        "skipped",
        F.explode(
            F.array_compact(F.array(F.lit(0), F.when(capacity < length, capacity)))
        ),
    )
    parts_df = parts_df.withColumn(
        "taken",
        F.when(part_start == 0, F.least(length, capacity)).otherwise(
            length - part_start
        ),
    )

    byte_width = F.expr("octet_length(token_ids) div length")
    ids = F.substring(
        "token_ids",
        (part_start * byte_width + 1).cast("int"),
        (part_length * byte_width).cast("int"),
    )
    ids_uint32 = F.when(
        byte_width == 2,
        F.unhex(F.regexp_replace(F.hex(ids), "(?<id>.{4})", "${id}0000")),
    ).otherwise(ids)
    updated_columns = {
        "start": F.col("start") + part_start,
        "length": part_length,
        "ids_crc32": F.when(part_length < length, F.crc32(ids_uint32)).otherwise(
            F.col("ids_crc32")
        ),
        "sequence_id": F.col("sequence_id")
        + F.expr(f"(offset + skipped) div {window}"),
        "offset": (F.col("offset") + part_start) % window,
        "token_ids": ids,
    }
    return parts_df.withColumns(updated_columns).select(pieces_df.columns)


def _coprime_stride(count: int) -> int:
    """Return a stride coprime to ``count``, chosen near the golden section to spread adjacent positions apart."""
    return next(
        stride
        for stride in itertools.count(round(0.618 * count))
        if math.gcd(stride, count) == 1
    )


def _permute_position(position: Column, count: Column, stride: Column) -> Column:
    return (position.cast("decimal(17)") * stride % count).cast("long")


def _build_placement_table(plan: Plan) -> pa.Table:
    """Build a lookup table from piece ranks to sequences and offsets, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_windows in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            rows.append(
                (length, copies, n_windows, next_rank[length], sequence_id, offset)
            )
            next_rank[length] += n_windows * copies
            offset += length * copies
        sequence_id += n_windows
    column_names = [
        "length",
        "copies",
        "windows",
        "first_rank",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _tokenize_and_split(
    vocabulary: Broadcast, specials_as_text: bool, window: int, end_id: int, batches
) -> Iterator[pa.RecordBatch]:
    int_fields = dict.fromkeys(
        ["start", "length", "ids_crc32", "doc_tokens"], pa.int64()
    )
    piece_type = pa.struct({**int_fields, "token_ids": pa.binary()})
    encoder = None
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        encoder = encoder or Encoder(Vocabulary(*vocabulary.value), specials_as_text)
        id_dtype = (
            "<u2"
            if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
            else "<u4"
        )
        ids, offsets = encoder.encode(batch["text"])
        row_indices, pieces = [], []
        for row in range(len(batch)):
            tokens = np.append(
                ids[offsets[row] : offsets[row + 1]], np.uint32(end_id)
            ).astype("<u4", copy=False)
            for start in range(0, len(tokens), window):
                piece = tokens[start : start + window]
                row_indices.append(row)
                pieces.append(
                    (
                        start,
                        len(piece),
                        zlib.crc32(piece),
                        len(tokens),
                        piece.astype(id_dtype).tobytes(),
                    )
                )
        piece_batch = pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))
        yield piece_batch.add_column(0, "doc_id", batch["doc_id"].take(row_indices))
