"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pytest
import xxhash

from feedgate.llm import queries, simhash
from feedgate.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    shared_blocks,
    simhash_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(LOWER))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def hamming_components(fingerprints: dict[int, int], radius: int = 4) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ],
    )


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_within_groups(monkeypatch, radius):
    monkeypatch.setattr(simhash, "WORDS_PER_STEP", 50)
    fingerprints = [*make_clustered_fingerprints(299), 0]
    group_ends = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), group_ends, radius
    )
    actual = sorted(
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    )
    pairs = itertools.combinations(range(300), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if b < group_ends[a]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("tile_rows", [8, 2048])
def test_skewed_buckets_preserve_connected_components(spark, no_broadcast, tile_rows):
    fingerprints = dict(enumerate(make_clustered_fingerprints(400)))
    nodes_df = table(
        spark,
        "node long, fingerprint long",
        [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()],
    )
    assert connected_components(
        fingerprints, find_spanning_edges(nodes_df, 4, tile_rows).collect()
    ) == hamming_components(fingerprints)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_PER_STEP", 100)
    base = generate_prose(1, 1500)
    texts = {n: f"{base} {generate_prose(n, n)}" for n in range(1, 25)} | {
        100 + n: generate_prose(100 + n, 30) for n in range(10)
    }
    texts |= {
        50: base.upper(),
        51: None,
        52: "",
        53: " \t",
        54: "One two",
        55: "one\nTWO",
        56: "É",
        57: "é",
        58: "a b c d e",
    }
    results = collect_by_id(simhash_groups(documents(spark, texts)))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    assert {doc_id: row.fingerprint for doc_id, row in results.items()} == {
        n: f"{value:016x}" for n, value in fingerprints.items()
    }
    assert {
        doc_id: row.component_id for doc_id, row in results.items()
    } == hamming_components(fingerprints)
    assert (
        len({fingerprints[n] for n in range(1, 25) if results[n].component_id == 1}) > 3
    )


def test_deduplication_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "alone"),
        (4, None),
        (5, ""),
        (6, "x " * 300_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (1,), (None,), (4,), (6,)]
    )
    assert simhash_groups(docs).count() == len(rows)
    assert simhash_groups(docs.limit(0)).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, sample_archive):
    results = collect_by_id(queries.near_duplicate_groups(spark, sample_archive))
    fingerprints = {doc_id: int(row.fingerprint, 16) for doc_id, row in results.items()}
    assert {
        doc_id: row.component_id for doc_id, row in results.items()
    } == hamming_components(fingerprints)


def test_shared_block_count_grows_with_corpus_size():
    block_counts = [shared_blocks(10**power, 4) for power in range(13)]
    assert (
        block_counts == sorted(block_counts)
        and block_counts[8] == 2
        and block_counts[12] >= 4
    )


@pytest.mark.parametrize("shared", [2, 3, 4])
def test_finds_all_edges_regardless_of_shared_block_count(spark, monkeypatch, shared):
    monkeypatch.setattr(simhash, "shared_blocks", lambda *_: shared)
    rng, fingerprints = np.random.default_rng(shared), []
    for pair_index, base in enumerate(
        rng.integers(2**64, size=600, dtype=np.uint64).tolist()
    ):
        fingerprints += [
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.choice(64, 4 + pair_index % 2, replace=False).tolist()
            ),
        ]
    signed = np.array(fingerprints, np.uint64).astype(np.int64).tolist()
    edges_df = find_spanning_edges(
        spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"),
        4,
        2048,
    )
    assert set(map(tuple, edges_df.collect())) == {
        (node + 1, node) for node in range(0, len(fingerprints), 4)
    }
