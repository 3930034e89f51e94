"""Tests for conversation repair against an exhaustive search. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from feedgate.llm.conversations import (
    END,
    START,
    EditCosts,
    _RepairPlanner,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import to_multiset, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def find_faults(rows: list[tuple[str, str]]) -> list[str]:
    def classify_turn(index: int, text: str) -> str:
        if not text.strip(WHITESPACE):
            return "b"
        return (
            "d"
            if rows[index] in rows[:index]
            else "-" if text.rstrip(WHITESPACE)[-1] in ".!?" else "t"
        )

    return [classify_turn(index, text) for index, (_, text) in enumerate(rows)]


def find_min_cost_repair(
    rows: list[tuple[str, str]], faults: list[str], costs: EditCosts = EditCosts()
) -> tuple:
    """Return the minimum (cost, audit, turns) tuple by exhaustive search, validating role order with a regex."""

    @cache
    def repair_suffix(index: int, role_prefix: str, n_inserted: int) -> tuple | None:
        candidates = (
            [(0, "", ())]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        edits = [
            ("I", costs.insert, ((role, ""),))
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if index < len(rows):
            edits.append(("D", costs.delete, ()))
            if faults[index] in "-t":
                penalty = costs.truncated * (faults[index] == "t")
                edits.append(("K", penalty, (rows[index],)))
                edits += [
                    ("R", costs.rerole + penalty, ((role, rows[index][1]),))
                    for role in ("user", "assistant")
                ]
        for op, cost, turns in edits:
            next_prefix = (
                role_prefix + "".join(role[:1] or "?" for role, _ in turns)
            ).replace("uaua", "ua")
            if re.fullmatch("s?(ua)?u?", next_prefix):
                if suffix := repair_suffix(
                    index + (op != "I"), next_prefix, n_inserted + 1 if op == "I" else 0
                ):
                    candidates.append(
                        (cost + suffix[0], op + suffix[1], turns + suffix[2])
                    )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_report(turns: list[tuple], conv_ids=()) -> list[tuple]:
    report = []
    for conv_id in {*conv_ids, *(row[0] for row in turns)}:
        conv_turns = [row[1:] for row in turns if row[0] == conv_id]
        conv_turns = [
            (turn is not None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        ]
        rows, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            turn for has_turn, turn, _, _ in conv_turns if has_turn
        }
        faults = find_faults(rows)
        cost, audit, repaired = find_min_cost_repair(rows, faults)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        )
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(faults.count, "bdt"),
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report


def random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng, turns = random.Random(seed), []
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for i in range(length):
            role = rng.choice(
                [("user", "assistant")[i % 2]] * 8
                + ["user", "system", "tool", "agent", "", None]
            )
            text = rng.choice(
                [f"Line {i}."] * 8
                + [f"Cut {i}", f"Ünd {i}?\n ", "Again!", " ", " \t", "", None]
            )
            turns.append(
                (conv_id, rng.choice([2 * i] * 6 + [2 * i + 1, 4, None]), role, text)
            )
    return rng.sample(turns, len(turns))


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=5, delete=4, insert=1, truncated=3),
        EditCosts(1, 1, 1, 0),
    ],
)
def test_planner_minimizes_cost_and_breaks_ties_by_audit(costs):
    turn_codes = ["s-", "u-", "a-", "?-", "ut", "at", "ub"]
    planner = _RepairPlanner(costs)
    for shape in (
        shape
        for length in range(5)
        for shape in itertools.product(turn_codes, repeat=length)
    ):
        expected = find_min_cost_repair(
            [(code[0], "") for code in shape], [code[1] for code in shape], costs
        )
        assert planner.plan("".join(shape), START, END)[:2] == expected[:2], shape


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Bye."),
    ]
    segments = repair_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    )
    # Inserting an assistant turn before the truncated row costs the same as deleting that row; D sorts before I.
    expected_turns = ["system:Be brief.", "user:Hello?", "assistant:Bye."]
    turns = sorted(get_repaired_turns(segments).collect())
    assert [f"{turn.role}:{turn.text}" for turn in turns] == expected_turns
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("\n".join(expected_turns), "")
    ]
    assert to_multiset(
        build_repair_report(segments, table(spark, "conv_id long", [(1,), (2,), (2,)]))
    ) == to_multiset(
        [
            (1, 2, 1, 1, 1, 2, 11, "KKDDDR", digests[0]),
            (2, 0, 0, 0, 0, 0, 0, "", digests[1]),
        ]
    )


@pytest.mark.parametrize("segment_rows", [3, 256])
def test_edge_cases_match_exhaustive_search_across_segment_sizes(spark, segment_rows):
    turns = random_turns(1, [20, 70, 28, 27, 10, 9, 4, *[1, 2, 3, 5, 8] * 12])
    turns += [(-1, None, "user", "Same.")] * 30 + [
        (-2, 0, "user", "long " * 400_000),
        (-2, 1, "assistant", "Yes."),
    ]
    segments = repair_conversations(
        table(spark, TURNS_SCHEMA, turns).repartition(3), segment_rows=segment_rows
    )
    assert to_multiset(build_repair_report(segments)) == to_multiset(
        expected_report(turns)
    )


def test_skewed_conversation_is_split_into_bounded_segments(spark, no_broadcast):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turn_numbers = spark.range(6000).filter("id != 3001")
    turns = turn_numbers.select(F.lit(7), "id", role, F.concat("id", F.lit("."))).toDF(
        "conv_id", "turn", "role", "text"
    )
    segments = repair_conversations(turns, segment_rows=100)
    assert tuple(segments.agg(F.count("*"), F.max(F.size("turns"))).first()) == (
        60,
        101,
    )
    report = collect_by_id(build_repair_report(segments), "conv_id")[7]
    assert (report.gaps, report.illegal, report.cost, report.audit) == (
        1,
        1,
        2,
        "K" * 3001 + "I" + "K" * 2998,
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(table(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )
