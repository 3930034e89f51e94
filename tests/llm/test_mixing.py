"""Tests for source mixing: per-source targets, sampling and permutations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from feedgate.llm import queries
from feedgate.llm.mixing import (
    BlockSchedule,
    compute_capped_targets,
    mix_sources,
    permute,
)
from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tests.support import to_multiset

SOURCES = ["web", "web", "web", "books", None, "Zines"]


def unique_word_corpus(spark):
    """Build a corpus of unique words so that each output word can be traced to its document and position."""
    texts = {n: "\n".join(f"{n}:{i}" for i in range(n % 37)) for n in range(150)} | {
        150: None
    }
    texts[156] = " ".join(f"156:{i}" for i in range(3000))
    return documents(spark, texts, lambda doc_id: SOURCES[doc_id % 6])


def redistribute_capped_targets(
    sizes: list[int], weights: list[int], budget: float
) -> list[float]:
    capped = set()
    while True:
        remaining = budget - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > 2 * sizes[i]}
        ):
            return targets
        capped |= over_cap


def test_redistributes_excess_budget_from_capped_sources():
    assert compute_capped_targets([10, 100, 1000, 0], [5, 2, 1, 5], 1665, 2) == [
        20,
        200,
        1445,
        0,
    ]
    assert compute_capped_targets([10, 10], [1, 0], 100, 2) == [20, 0]


@pytest.mark.parametrize("count", [0, 1, 2, 5, 64, 1000])
def test_permutations_contain_every_index_once(count):
    permutations = [
        permute(
            np.arange(count + 1), np.full(count + 1, count), np.full(count + 1, key)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(
        sorted(permutation) == list(range(count + 1)) and permutation[-1] == count
        for permutation in permutations
    )
    assert count < 64 or permutations[0] != permutations[1]


def test_schedule_fills_shards_approximates_weights_and_uses_every_slot():
    schedule = BlockSchedule(
        np.array([10**6, 10**5, 10**6, 0]),
        np.array([600_000, 200_000, 200_000, 0]),
        10,
        1000,
        seed=3,
    )
    counts, offsets = map(
        np.array, zip(*map(schedule.draw, range(schedule.n_shards)), strict=True)
    )
    assert (counts.sum(1) == 1000).all() and (counts.sum(0) == schedule.slots).all()
    assert (offsets == counts.cumsum(0) - counts).all()
    assert 5 < counts[:, 0].std() < 40 and abs(counts[:, 0] - 600).max() < 100


def test_sources_meet_targets_within_repetition_limit(spark, no_broadcast):
    docs = unique_word_corpus(spark)
    mixture = mix_sources(
        docs,
        {"web": 1, "books": 5, None: 2},
        budget=0.9,
        block_words=16,
        shard_blocks=20,
    )
    usage = mixture.usage().collect()
    mixed = mixture.select_from(docs).collect()
    sampled_by_source = Counter()
    for row in usage:
        sampled_by_source[row.source, round(row.target)] += row.taken
    assert (
        all(total == target for (_, target), total in sampled_by_source.items())
        and sampled_by_source["Zines", 0] == 0
    )
    assert sum(sampled_by_source.values()) == pytest.approx(
        0.9 * sum(row.size for row in usage), abs=2
    )

    word_counts = Counter(word for row in mixed for word in split_words(row.text))
    assert max(word_counts.values()) == 2
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({row.doc_id: row.taken for row in usage})
    blocks = mixture.pieces.groupBy("shard", "slot").sum("length").collect()
    assert (
        sum(block[2] != 16 for block in blocks) <= 6
        and max(block.slot for block in blocks) == 19
    )


def test_sampling_is_deterministic_and_varies_by_seed(spark):
    def get_sampled_counts(docs, seed):
        return to_multiset(
            mix_sources(docs, lambda rank: 1, 0.3, block_words=8, seed=seed)
            .usage()
            .select("doc_id", "taken")
        )

    assert (
        get_sampled_counts(unique_word_corpus(spark), 0)
        == get_sampled_counts(unique_word_corpus(spark).coalesce(1), 0)
        != get_sampled_counts(unique_word_corpus(spark), 1)
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, " a  b"), (1, " a  b"), (None, "c"), (2, None), (3, "")])
    )
    mixture = mix_sources(docs, lambda rank: 1, budget=2)
    assert to_multiset(
        mixture.usage().select("doc_id", "size", "taken")
    ) == to_multiset([(1, 2, 4), (None, 1, 2), (2, 0, 0), (3, 0, 0)])
    mixed = mixture.select_from(docs)
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("text")) == to_multiset(
        [(" a  b",)] * 2 + [("c",)] * 2
    )
    assert mix_sources(docs.limit(0), {}).usage().count() == 0


def test_long_document_is_sampled_in_blocks(spark):
    mixture = mix_sources(
        documents(spark, {1: "word " * 300_000}), lambda rank: 1, budget=1.5
    )
    assert to_multiset(mixture.usage().select("size", "taken")) == to_multiset(
        [(300_000, 450_000)]
    )


def test_query_meets_capped_targets_on_sample_corpus(spark, sample_archive):
    usage = queries.source_mix(spark, sample_archive)
    assert usage.filter("taken > 2 * size").isEmpty()
    sources = sorted(
        usage.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    sizes = [source[3] for source in sources]
    assert [source.source_size for source in sources] == sizes
    targets = redistribute_capped_targets(
        sizes, [(5, 2, 1)[rank % 3] for rank in range(len(sizes))], 1.5 * sum(sizes)
    )
    assert [source.target for source in sources] == pytest.approx(targets)
    assert [source[4] for source in sources] == pytest.approx(targets, abs=0.5)
