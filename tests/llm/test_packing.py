"""Round-trip tests for sequence packing against the reference tokenizer's token ids."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgate.llm import queries
from feedgate.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_windows,
    enforce_padding_limit,
)
from feedgate.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a  b \n c\t d  ",
    "it's 'tis é à  ü  x  y",
    "<|endoftext|> 你好 😀",
    "a" * 5000,
    " x",
]
EDGE_CASE_TEXTS += [
    "a <|endoftext|> b",
    "a  <|endoftext|><|endoftext|>'s  b <|endoftext",
]


def tokenizer_file(filename: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list[str | None], filename: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def validate_packing_and_measure_padding(
    chunks: list, texts: dict[int, str | None], window: int, eos_id: int = 1
) -> float:
    ids_by_doc = {
        doc_id: [*token_ids, eos_id]
        for doc_id, token_ids in zip(
            texts, reference_token_ids(list(texts.values())), strict=True
        )
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.doc_tokens, chunk.ids_crc32) == (
            doc_lengths[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
            zlib.crc32(expected_ids),
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return 1 - sum(sequence_lengths.values()) / (window * len(sequence_lengths))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.read(tokenizer_file(name))
    vocab_tokens = [token.decode(errors="ignore") for token in vocabulary.ranks or ()]
    combinations = [
        "".join(parts)
        for parts in itertools.product(
            [" ", "\n", "é", " ", "a", "'s", "1", "×"], repeat=4
        )
    ]
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *combinations,
        *vocab_tokens,
        generate_prose(1, 5000),
    ]
    ids, offsets = Encoder(vocabulary).encode(pa.array(["skipped", *texts]).slice(1))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_maximizes_total_within_capacity(available, capacity):
    candidates = itertools.product(
        *(range(0, (count + 1) * length, length) for length, count in available.items())
    )
    subset = solve_subset_sum(available, capacity)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert subset <= Counter(available)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_assigns_every_chunk_once(histogram):
    length_counts = Counter()
    for pattern, n_windows in plan_windows(histogram, 64):
        assert sum(pattern.elements()) <= 64
        length_counts.update(
            {length: count * n_windows for length, count in pattern.items()}
        )
    assert length_counts == Counter(histogram)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_enforces_padding_limit_without_losing_chunks(histogram, max_padding):
    retained_patterns, length_counts = enforce_padding_limit(
        plan_windows(histogram, 64), 64, max_padding
    )
    padding = sum(
        (64 - sum(pattern.elements())) * n_windows
        for pattern, n_windows in retained_patterns
    )
    for pattern, n_windows in retained_patterns:
        length_counts.update(
            {length: count * n_windows for length, count in pattern.items()}
        )
    assert length_counts == Counter(histogram)
    assert padding <= max_padding * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("end_id, stored", [(1, "<u2"), (70_000, "<u4")])
def test_splits_documents_to_reduce_padding(spark, end_id, stored):
    texts = {**{n: " a" * 34 for n in range(100)}, 100: " the" * 28, 101: " of" * 150}
    docs = documents(spark, texts)
    chunks = pack_documents(docs, window=64, end_id=end_id)
    rows = chunks.collect()
    assert validate_packing_and_measure_padding(rows, texts, 64, end_id) < 0.02
    assert all(
        zlib.crc32(np.frombuffer(row.token_ids, stored).astype("<u4")) == row.ids_crc32
        for row in rows
    )
    assert max(Counter(row.doc_id for row in rows if row.doc_id < 100).values()) == 2

    unsplit = pack_documents(docs, window=64, end_id=end_id, max_padding=1)
    assert (
        unsplit.dtypes == chunks.dtypes
        and validate_packing_and_measure_padding(unsplit.collect(), texts, 64, end_id)
        > 0.4
    )


def test_sequences_contain_every_token_once_regardless_of_partitioning(
    spark, no_broadcast
):
    texts = dict(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                generate_prose(0, 20_000),
                *["same"] * 40,
                *(generate_prose(n, n) for n in range(60)),
            ]
        )
    )
    docs = documents(spark, texts)
    chunks = pack_documents(docs, window=64)
    rows = chunks.collect()
    assert validate_packing_and_measure_padding(rows, texts, 64) < 0.01
    assert sorted(rows) == sorted(pack_documents(docs.coalesce(1), window=64).collect())

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u2")
        for row in assemble_sequences(chunks).collect()
    }
    for chunk in rows:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][chunk.offset :][: chunk.length].astype(
                    "<u4"
                )
            )
            == chunk.ids_crc32
        )


def test_special_tokens_are_encoded_as_text_only_when_enabled():
    vocabulary = Vocabulary.read(tokenizer_file())
    text = pa.array(["a <|endoftext|> b"])
    assert Encoder(vocabulary).encode(text)[0].tolist() == [64, 220, 50256, 275]
    assert len(Encoder(vocabulary, specials_as_text=True).encode(text)[0]) == 9


def test_duplicate_documents_are_spread_across_sequences(spark):
    chunks = pack_documents(
        documents(spark, [(n, " a" * (n % 40)) for n in range(1000)] * 2), window=64
    ).collect()
    sequence_ids = [chunk.sequence_id for chunk in sorted(chunks)]
    n_nearby_pairs = sum(
        abs(a - b) <= 1
        for a, b in zip(sequence_ids[::2], sequence_ids[1::2], strict=True)
    )
    # With 50 chunks per length, two same-length chunks in a sequence are duplicates with probability 1/49.
    assert len(sequence_ids) == 2000 and n_nearby_pairs <= 1.5 * 1000 / 49


def test_handles_duplicate_and_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    chunks = pack_documents(docs)
    assert to_multiset(chunks.select("doc_id", "length", "offset")) == to_multiset(
        [(1, 2, 0), (1, 2, 2), (None, 1, 4)]
    )
    assert pack_documents(docs.limit(0)).count() == 0


def test_query_packs_sample_corpus_with_low_padding(spark, sample_archive):
    texts = dict(
        queries.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        validate_packing_and_measure_padding(
            queries.packed_sequences(spark, sample_archive).collect(), texts, 2048
        )
        < 0.005
    )
