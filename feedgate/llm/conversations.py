"""Repair conversations to match the role grammar: an optional system turn, then user/assistant pairs.

The edit operations are Keep, Rerole, Delete and Insert, and a repair's *audit* string lists their initials in
order. Each repair is a path through a DAG of (row, grammar state) nodes. A path's weight is packed into one big
integer. The high digits hold the cost. Below them, each row has a slot of three octal digits encoding the
insertions before it and its own edit, right-padded with zeros. The minimum weight is therefore the cheapest
repair, with ties broken by the ASCII order of the audit, and the audit can be decoded from its digits.

No task holds more than ``segment_rows`` rows of a conversation. Longer conversations are split into segments,
each reduced to its best move for every pair of states. The reduction is applied recursively, treating segments
as rows, until one remains. A top-down pass then assigns each segment its entry and exit states so that it can
be repaired independently.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedgate.functions.columns import with_pushdown_barrier
from feedgate.llm.text import WORD, let
from feedgate.operators.numbering import add_row_index
from feedgate.operators.skew import skew_aware_join
from feedgate.storage import materialize

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
# The role grammar, as (state, role initial) -> next state.
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# The role assigned to an inserted or reroled turn in each state.
EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}
ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# Audit letters in ASCII order, and the octal digits that encode them.
LETTERS, DIGITS = "DIKR", "1234"
# Up to two insertions plus the row's edit. A third insertion would only return to the state after the first.
SLOT_LETTERS = 3
SLOT_BITS = 3 * SLOT_LETTERS

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_PAIRS = ("su", "ua", "au")
WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "slot": pa.int32(),
        }
    )
)
PLAN_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "sources": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class EditCosts:
    """Non-negative cost of each edit. ``truncated`` is a penalty for a truncated row that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Move(NamedTuple):
    """An edge of the DAG. For moves with the same step and entry state, ``slot`` order matches audit order."""

    entry: int
    exit: int
    cost: int
    slot: int


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 256
) -> DataFrame:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per segment, for use with ``get_repaired_turns`` and ``build_repair_report``: ``conv_id``,
    ``segment`` (increasing within a conversation), ``is_whole`` (the conversation has only one segment), the
    repaired ``turns``, the ``audit`` and the ``COUNTS`` columns. Empty input produces no segments.

    Each row is counted under its first matching fault: blank, duplicate (same role and text as an earlier row)
    or truncated (no sentence-ending punctuation). Blank and duplicate rows are always deleted. Roles are matched
    on their first character. Rows are ordered by turn, nulls first, then by role and text. A null role or text
    is treated as empty, null ids form one conversation, and texts are compared in full regardless of length.
    """
    if segment_rows < 2 or min(vars(costs).values()) < 0:
        raise ValueError("A segment needs two rows, and no cost may be negative")
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.select(
        F.struct("conv_id")
        .cast(turns.select("conv_id").schema.toNullable())
        .alias("key"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    long_keys = materialize(
        rows.groupBy("key").count().where(F.col("count") > segment_rows),
        "long-conversations",
    )
    if long_keys.isEmpty():
        return _repair_segments(_to_single_segments(rows), costs)
    short_convs, long_convs = (
        skew_aware_join(rows, long_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    return _repair_segments(_to_single_segments(short_convs), costs).unionByName(
        _repair_segments(_split_into_segments(long_convs, costs, segment_rows), costs)
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return each repaired turn's ``role`` and ``text``. Sort by ``segment`` and ``place`` for conversation order."""
    turns = segments.select(
        "conv_id", "segment", F.posexplode("turns").alias("place", "repaired")
    )
    return turns.select("conv_id", "segment", "place", "repaired.*")


def build_repair_report(segments: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return each conversation's ``COUNTS``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    A ``conv_id`` in ``ids`` that has no rows gets zero counts, an empty audit and the digest of the empty string.
    Hashing is sequential, so a single task streams the segments of a long conversation and buffers only the audit.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    with_lines = segments.select(
        "conv_id", "segment", "is_whole", *COUNTS, "audit", lines.alias("lines")
    )
    digest = F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256")
    unsplit_report = with_lines.where("is_whole").select(
        "conv_id", *COUNTS, "audit", digest
    )
    split_segments = (
        with_lines.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    report = unsplit_report.union(
        split_segments.mapInArrow(_merge_segments, unsplit_report.schema.toNullable())
    )
    if ids is None:
        return report
    requested_ids = ids.select(F.col("conv_id").alias("wanted")).distinct()
    joined = requested_ids.join(
        report, F.col("wanted").eqNullSafe(F.col("conv_id")), "full"
    )
    defaults = dict.fromkeys(COUNTS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", F.coalesce("conv_id", "wanted"))
        .drop("wanted")
        .fillna(defaults)
    )


def shortest_path_weights(
    steps: Sequence[Sequence[Move]], entry: int
) -> dict[int, int]:
    """Return the minimum path weight from ``entry`` to each reachable final state, taking one move per step."""
    cost_shift = SLOT_BITS * len(steps)
    weights = {entry: 0}
    for step_number, moves in enumerate(steps, start=1):
        next_weights: dict[int, int] = {}
        for source, target, cost, slot in moves:
            if source in weights:
                weight = (
                    weights[source]
                    + (cost << cost_shift)
                    + (slot << cost_shift - SLOT_BITS * step_number)
                )
                next_weights[target] = min(weight, next_weights.get(target, weight))
        weights = next_weights
    return weights


def _decode_weight(weight: int, n_steps: int) -> tuple[int, list[int]]:
    """Unpack a path weight into its cost and the slot for each step."""
    slots = [
        weight >> SLOT_BITS * offset & (1 << SLOT_BITS) - 1
        for offset in reversed(range(n_steps))
    ]
    return weight >> SLOT_BITS * n_steps, slots


def _next_expected_state(state: int) -> int:
    return TRANSITIONS[state, EXPECTED_ROLE[state][0]]


def _candidate_moves(row_code: str | None, costs: EditCosts) -> list[Move]:
    """List the moves for a row encoded as its role initial and fault code. None marks the end of the conversation."""

    def iter_edits(state: int) -> Iterator[tuple[str, int, int]]:
        if row_code is None:
            yield from [("", END, 0)] * (state in ACCEPTING_STATES)
            return
        initial, fault = row_code
        yield "D", state, costs.delete
        if fault in (SOUND, TRUNCATED):
            penalty = costs.truncated * (fault == TRUNCATED)
            yield "R", _next_expected_state(state), costs.rerole + penalty
            if (state, initial) in TRANSITIONS:
                yield "K", TRANSITIONS[state, initial], penalty

    moves = []
    for entry in EXPECTED_ROLE:
        state = entry
        for n_inserts in range(SLOT_LETTERS):
            for edit, target, cost in iter_edits(state):
                digits = (
                    ("I" * n_inserts + edit)
                    .translate(str.maketrans(LETTERS, DIGITS))
                    .ljust(SLOT_LETTERS, "0")
                )
                moves.append(
                    Move(entry, target, n_inserts * costs.insert + cost, int(digits, 8))
                )
            state = _next_expected_state(state)
    return moves


class _RepairPlanner:
    """Plans repairs from a segment's *shape*: a role initial and a fault code per row.

    This keeps the texts in the JVM, and plans cache well because only a few shapes are common.
    """

    def __init__(self, costs: EditCosts):
        self.moves = cache(lambda row_code: _candidate_moves(row_code, costs))
        self.plan = cache(self.plan)

    def steps(self, shape: str, is_last: bool) -> list[list[Move]]:
        return [self.moves(shape[i : i + 2]) for i in range(0, len(shape), 2)] + [
            self.moves(None)
        ] * is_last

    def plan(
        self, shape: str, entry: int, exit: int
    ) -> tuple[int, str, list[int | None], list[str | None]]:
        """Return the cost, the audit, and each turn's source row (None if inserted) and new role (None if kept)."""
        steps = self.steps(shape, exit == END)
        cost, slots = _decode_weight(
            shortest_path_weights(steps, entry)[exit], len(steps)
        )
        audit = "".join(f"{slot:o}" for slot in slots).translate(
            str.maketrans(DIGITS, LETTERS, "0")
        )
        state = entry
        row_index = 0
        sources = []
        roles = []
        for edit in audit:
            if edit != "D":
                sources.append(None if edit == "I" else row_index)
                roles.append(None if edit == "K" else EXPECTED_ROLE[state])
                state = (
                    TRANSITIONS[state, shape[2 * row_index]]
                    if edit == "K"
                    else _next_expected_state(state)
                )
            row_index += edit != "I"
        return cost, audit, sources, roles


def _collapse_steps(steps: Sequence[Sequence[Move]]) -> list[Move]:
    """Reduce steps to the best move per state pair. Each slot is the audit's rank among moves with the same entry."""
    moves = []
    audit_modulus = 1 << SLOT_BITS * len(steps)
    for entry in EXPECTED_ROLE:
        ranked = sorted(
            shortest_path_weights(steps, entry).items(),
            key=lambda path: path[1] % audit_modulus,
        )
        moves += [
            Move(entry, exit, weight // audit_modulus, rank)
            for rank, (exit, weight) in enumerate(ranked)
        ]
    return moves


def _shortest_path_states(
    steps: Sequence[Sequence[Move]], entry: int, exit: int
) -> list[int]:
    """Return the states on the shortest path, before each step and after the last."""
    states = [entry]
    for moves, slot in zip(
        steps,
        _decode_weight(shortest_path_weights(steps, entry)[exit], len(steps))[1],
        strict=True,
    ):
        states.append(
            next(
                move.exit
                for move in moves
                if (move.entry, move.slot) == (states[-1], slot)
            )
        )
    return states


def _to_single_segments(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single segment."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))

    def flag_duplicates(contents: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, i: row.withField(
                "seen", F.array_position(contents, contents[i]) <= i
            ),
        )

    return (
        rows.repartition("key")
        .groupBy("key")
        .agg(sorted_rows.alias("rows"))
        .select(
            "key",
            F.lit(0).cast("long").alias("segment"),
            F.lit(True).alias("is_whole"),
            let(
                F.transform("rows", lambda row: F.struct(row.role, row.text)),
                flag_duplicates,
            ).alias("rows"),
            F.lit(None).cast("struct<turn:long,role:string>").alias("before"),
            F.lit(START).alias("entry"),
            F.lit(END).alias("exit"),
        )
    )


def _split_into_segments(rows: DataFrame, costs: EditCosts, width: int) -> DataFrame:
    """Split conversations into segments of up to ``width`` rows.

    Each segment includes the preceding row (``before``) and its ``entry`` and ``exit`` states.
    """
    indexed, _ = add_row_index(rows, "place", "key", "turn", "role", "text")
    extents = indexed.groupBy("key").agg(
        F.min("place").alias("first"), F.count("*").alias("length")
    )
    extents = materialize(extents, "conversation-extents")
    pos = F.col("place")
    content_hash = F.unhex(F.sha2(F.to_json(F.array("role", "text")), 256))
    positioned = skew_aware_join(indexed, extents, "key", spread_by=pos)
    positioned = positioned.withColumn("place", pos - F.col("first")).withColumn(
        "segment", F.expr(f"place div {width}")
    )

    positioned = positioned.withColumn("said", content_hash)
    occurrences = positioned.groupBy("key", "said").agg(
        F.min(pos).alias("earliest"), F.count("*").alias("copies")
    )
    with_earliest = skew_aware_join(
        positioned,
        materialize(occurrences.where("copies > 1"), "repeated-turns"),
        ["key", "said"],
        "left",
        pos,
    )
    row = F.struct(
        "place",
        "turn",
        "role",
        "text",
        (pos > F.col("earliest")).eqNullSafe(True).alias("seen"),
    )
    grouped = with_earliest.groupBy("key", "segment").agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.max(pos == F.col("length") - 1).alias("closes"),
    )
    boundary_rows = positioned.where(pos % width == width - 1).select(
        "key",
        (F.col("segment") + 1).alias("segment"),
        F.struct("turn", "role").alias("before"),
    )
    segments = materialize(
        grouped.join(boundary_rows, ["key", "segment"], "left"), "conversation-segments"
    )

    def reduce_rows(shapes: pa.Array, is_last: pa.Array) -> pa.Array:
        steps = map(
            _RepairPlanner(costs).steps, shapes.to_pylist(), is_last.to_pylist()
        )
        return pa.array(map(_collapse_steps, steps), MOVES_TYPE)

    moves = F.arrow_udf(reduce_rows, from_arrow_type(MOVES_TYPE))(
        _segment_shape(), "closes"
    )
    steps = segments.select(
        "key", F.col("segment").alias("place"), moves.alias("moves")
    )
    max_segments = -(-extents.agg(F.max("length")).first()[0] // width)
    boundary_states = _resolve_boundary_states(
        steps, max_segments, width
    ).withColumnRenamed("place", "segment")
    return segments.join(boundary_states, ["key", "segment"]).withColumn(
        "is_whole", F.lit(False)
    )


def _resolve_boundary_states(steps: DataFrame, max_steps: int, width: int) -> DataFrame:
    """Return each step's ``entry`` and ``exit`` states on its conversation's shortest path.

    ``max_steps`` is an upper bound on the number of steps per conversation.
    """

    def decode_groups(groups: pa.Array) -> Iterator[list[list[Move]]]:
        return (
            [[Move(**move) for move in step] for step in group.as_py()]
            for group in groups
        )

    def reduce_steps(groups: pa.Array) -> pa.Array:
        return pa.array(map(_collapse_steps, decode_groups(groups)), MOVES_TYPE)

    def trace_paths(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        states = map(
            _shortest_path_states,
            decode_groups(groups),
            entries.to_pylist(),
            exits.to_pylist(),
        )
        return pa.array(states, pa.list_(pa.int32()))

    sorted_steps = F.sort_array(F.collect_list(F.struct("place", "moves")))["moves"]
    groups = steps.groupBy("key", F.expr(f"place div {width}").alias("group")).agg(
        sorted_steps.alias("steps")
    )
    groups = materialize(groups, "conversation-steps")
    if max_steps <= width:
        resolved = groups.withColumns({"entry": F.lit(START), "exit": F.lit(END)})
    else:
        moves = F.arrow_udf(reduce_steps, from_arrow_type(MOVES_TYPE))("steps")
        parent_steps = groups.select(
            "key", F.col("group").alias("place"), moves.alias("moves")
        )
        boundary_states = _resolve_boundary_states(
            parent_steps, -(-max_steps // width), width
        ).withColumnRenamed("place", "group")
        resolved = groups.join(boundary_states, ["key", "group"])
    paths = resolved.select(
        "key",
        "group",
        F.arrow_udf(trace_paths, "array<int>")("steps", "entry", "exit").alias(
            "states"
        ),
    )
    entries = paths.select(
        "*",
        F.posexplode(F.slice("states", 1, F.size("states") - 1)).alias("at", "entry"),
    )
    pos = F.col("group") * width + F.col("at")
    return entries.select(
        "key",
        pos.alias("place"),
        "entry",
        F.get("states", F.col("at") + 1).alias("exit"),
    )


def _role_initial(row: Column) -> Column:
    return F.substring(row.role, 1, 1)


def _segment_shape() -> Column:
    def encode_row(row: Column) -> Column:
        last_char = F.substring(F.rtrim(row.text, F.lit(WHITE_SPACE)), -1, 1)
        fault = F.when(~row.text.rlike(WORD), BLANK).when(row.seen, DUPLICATE)
        fault = fault.when(last_char.isin(*SENTENCE_ENDS), SOUND).otherwise(TRUNCATED)
        return F.concat(
            F.when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise("?"),
            fault,
        )

    return F.array_join(F.transform("rows", encode_row), "")


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_repairs(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _RepairPlanner(costs).plan, *(column.to_pylist() for column in columns)
            ),
            PLAN_TYPE,
        )

    def sum_over_adjacent_rows(count_fn) -> Column:
        counts = F.transform(
            "rows",
            lambda row, i: count_fn(F.coalesce(F.get(headers, i - 1), "before"), row),
        )
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0))
        )

    def build_repaired_turn(source_index: Column, role: Column) -> Column:
        row = F.get("rows", source_index)
        return F.struct(
            F.coalesce(role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
        )

    headers = F.col("heads")
    plan = F.arrow_udf(plan_repairs, from_arrow_type(PLAN_TYPE))(
        "shape", "entry", "exit"
    )
    headers_expr = F.transform(
        "rows", lambda row: F.struct(row.turn.alias("turn"), row.role.alias("role"))
    )
    return with_pushdown_barrier(
        segments.withColumns({"shape": _segment_shape(), "heads": headers_expr}),
        "plan",
        plan,
    ).select(
        "key.conv_id",
        "segment",
        "is_whole",
        F.zip_with("plan.sources", "plan.roles", build_repaired_turn).alias("turns"),
        "plan.audit",
        sum_over_adjacent_rows(
            lambda prev, row: F.greatest(row.turn - prev.turn - 1, F.lit(0))
        ).alias("gaps"),
        *(
            F.regexp_count("shape", F.lit(fault)).cast("long").alias(name)
            for name, fault in FAULTS.items()
        ),
        sum_over_adjacent_rows(
            lambda prev, row: (
                ~F.concat(_role_initial(prev), _role_initial(row)).isin(
                    *VALID_ROLE_PAIRS
                )
            ).cast("long")
        ).alias("illegal"),
        "plan.cost",
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's segments into one report row. Input must be sorted by conversation and segment."""
    segments = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for conv_id, conv_segments in itertools.groupby(
        segments, lambda segment: segment["conv_id"][0]
    ):
        digest, separator, audits, totals = (
            hashlib.sha256(),
            "",
            [],
            dict.fromkeys(COUNTS, 0),
        )
        for segment in (row.to_pylist()[0] for row in conv_segments):
            if segment["lines"]:
                digest.update((separator + "\n".join(segment["lines"])).encode())
                separator = "\n"
            audits.append(segment["audit"])
            totals = {name: total + segment[name] for name, total in totals.items()}
        values = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                **{name: [value] for name, value in values.items()},
            }
        )
