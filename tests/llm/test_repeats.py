"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedgate.llm import queries, repeats
from feedgate.llm.repeats import (
    Leaves,
    ShuffleRoute,
    remove_repeated_passages,
    plan_suffix_groups,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def expected_retained_words(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        repeated = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        retained[doc_id] = [word for i, word in enumerate(words) if i not in repeated]
        seen.update(windows)
    return retained


@pytest.mark.parametrize(
    ("width", "group", "fan_out"),
    [
        (1, 1000, 1024),
        (4, 50, 1024),
        (13, 1000, 1024),
        (13, 3, 1024),
        (20, 100, 1024),
        (4, 50, 8),
        (13, 20, 5),
    ],
)
def test_matches_brute_force(spark, monkeypatch, width, group, fan_out):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 1500)
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "MAX_TASKS", 8)
    rng = random.Random(width)
    shared = generate_prose(0, 40)
    texts = {
        doc_id * 7 - 50: " ".join(rng.choices(["a", "b", "é"], k=rng.randint(0, 60)))
        for doc_id in range(40)
    }
    texts |= {
        1000 + n: f"{generate_prose(n, 20)}\t{shared}\r\n{generate_prose(-n, 5)}"
        for n in range(1, 12)
    }
    texts |= {
        2**62: shared,
        2001: None,
        2002: "",
        2003: " \n",
        2004: "x " * 50,
        2005: "x y " * 30,
        2006: "x " * 25,
    }
    results = collect_by_id(
        remove_repeated_passages(documents(spark, texts), width, group)
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in results.items()
    } == expected_retained_words(texts, width)
    assert all(
        row.n_words == len(split_words(texts[doc_id]))
        for doc_id, row in results.items()
    )
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text))
        for row in results.values()
    )


def test_removes_maximal_passages_and_preserves_remaining_whitespace(spark):
    texts = {
        1: "a b c d e f",
        2: "x\n a b c d\te  y\n\nz c d e",
        3: "q r s q r s",
        4: None,
    }
    results = collect_by_id(
        remove_repeated_passages(documents(spark, texts), min_words=3)
    )
    assert (results[2].text, list(map(tuple, results[2].removed))) == (
        "x\n y\n\nz ",
        [(1, 6), (8, 11)],
    )
    assert [results[doc_id].text for doc_id in (1, 3, 4)] == [texts[1], texts[3], None]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c d"), (2, "a b c d")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs, min_words=3)
    expected = [
        (None, "a b c", 3),
        (1, "a b c", 3),
        (1, "a b c", 3),
        (2, "d", 4),
        (2, "d", 4),
    ]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "n_words", "marks", "record")
    ) == to_multiset([(*row, "mine", "mine") for row in expected])
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_removes_only_duplicated_ending_from_long_document(spark):
    ending = generate_prose(1, 60)
    long_text = " ".join(map(str, range(400_000)))
    results = collect_by_id(
        remove_repeated_passages(
            documents(spark, {1: ending, 2: f"{long_text} {ending}"})
        )
    )
    assert (results[2].n_removed, results[2].text) == (60, f"{long_text} ")


def test_extends_prefixes_until_groups_fit_size_limit(spark, monkeypatch):
    docs = documents(spark, {n: generate_prose(n, 3000) for n in range(30)}).select(
        "doc_id", "text"
    )
    monkeypatch.setattr(repeats, "MAX_CROWDED_PREFIXES", 10_000)
    groups = plan_suffix_groups(docs, 13, max_group_suffixes=12)
    assert (
        np.bincount(
            groups.of(Leaves.of(docs.toArrow().combine_chunks().to_batches()[0], 13))
        ).max()
        <= 12
    )


def test_groups_stay_small_with_bounded_prefix_table(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FIRST_PREFIX_WORDS", 2)
    monkeypatch.setattr(repeats, "MAX_CROWDED_PREFIXES", 4)
    # A third of the suffixes differ only in their last word.
    texts = {n: generate_prose(n, 2000) for n in range(10)} | {
        100 + n: f"a b c {n}" for n in range(10_000)
    }
    docs = documents(spark, texts).select("doc_id", "text")
    groups = plan_suffix_groups(docs, 4, max_group_suffixes=200)
    assert len(groups.bounds) <= 32 and groups.count >= 150
    assert (
        np.bincount(
            groups.of(Leaves.of(docs.toArrow().combine_chunks().to_batches()[0], 4))
        ).max()
        <= 260
    )


@pytest.mark.parametrize("count", [1, 16, 17, 300, 4097])
def test_shuffle_route_limits_fan_out_and_balances_load(monkeypatch, count):
    monkeypatch.setattr(repeats, "FAN_OUT", 16)
    route = ShuffleRoute(5, count)
    rng = np.random.default_rng(count)
    group_ids = 5 + rng.integers(count, size=200 * count)
    partitions = rng.integers(4 * count, size=200 * count)
    for span in route.spans:
        next_partitions = route.next_stop(group_ids, partitions, span)
        assert (
            np.bincount(np.unique(partitions << 32 | next_partitions) >> 32).max() <= 16
        )
        assert np.bincount(next_partitions).max() <= 500
        partitions = next_partitions
    assert (partitions == group_ids).all()


def test_shuffle_config_keys_are_modifiable(spark):
    assert all(map(spark.conf.isModifiable, repeats.SHUFFLE_CONFIG_KEYS))


def test_query_matches_brute_force_on_sample_corpus(spark, sample_archive):
    texts = dict(
        queries.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (
            len(split_words(texts[doc_id])) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained in expected_retained_words(texts, 13).items()
    }
    results = collect_by_id(queries.repeated_passages(spark, sample_archive))
    assert {
        doc_id: (row.n_removed, row.kept_sha256) for doc_id, row in results.items()
    } == expected
