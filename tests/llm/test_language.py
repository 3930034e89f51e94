"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from feedgate.llm import language, queries
from feedgate.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_languages,
    ngram_features,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, table

LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang: int, seed: int, n_words: int = 30) -> str:
    syllables = random.Random(lang).sample(
        [a + b for a in "bdfgklmnprstvz" for b in "aeiouäé"], 14
    )
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_corpus(spark, counts: list[int], base_seed: int):
    rows = [
        (generate_text(lang, base_seed + n), f"l{lang}")
        for lang, count in enumerate(counts)
        for n in range(count)
    ]
    return table(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_corpus(spark, [40] * 4, 0))


@pytest.mark.parametrize("n_languages", [2, 4, 7, 12])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = generate_codewords(n_languages, np.random.default_rng(0))
    assert min((a != b).mean() for a, b in itertools.combinations(codewords, 2)) >= 0.33


def test_decoding_corrects_single_bit_error():
    codewords = generate_codewords(4, np.random.default_rng(0))
    model = LanguageModel(tuple("abcd"), codewords, np.eye(7), np.ones((4, 7)))
    for flipped_bit in range(7):
        assert model.decode(
            3.0 * codewords * np.where(np.arange(7) == flipped_bit, -1, 1)
        )[0].tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize("counts", [[30], [30, 30], [2000, *[15] * 9]])
def test_held_out_accuracy_is_high_including_rare_languages(spark, counts):
    model = fit_language_model(make_corpus(spark, counts, 0), max_examples=300)
    predictions = identify_languages(
        make_corpus(spark, [20] * len(counts), 10_000), model
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_evenly_mixed_text_scores_lower_and_is_flagged_ambiguous(spark, model):
    texts = [
        (generate_text(0, 99, 400), None),
        (f"{generate_text(0, 99, 200)} {generate_text(1, 99, 200)}", None),
    ]
    monolingual, mixed = identify_languages(
        table(spark, LABELLED_SCHEMA, texts), model, min_lead=0.999
    ).collect()
    assert mixed.lang_pred in ("l0", "l1") and mixed.score < monolingual.score
    assert mixed.ambiguous and not monolingual.ambiguous


def test_evenly_mixed_texts_are_flagged_ambiguous_by_default(spark, model):
    mixed = [
        (f"{generate_text(n % 4, n, 60)} {generate_text((n + 1) % 4, n, 60)}", "blend")
        for n in range(100, 120)
    ]
    monolingual = [(generate_text(n % 4, n, 120), "pure") for n in range(100, 120)]
    predictions = identify_languages(
        table(spark, LABELLED_SCHEMA, mixed + monolingual), model
    )
    assert to_multiset(predictions.select("lang", "ambiguous")) == to_multiset(
        [("blend", True), ("pure", False)] * 20
    )


def test_decoding_minimizes_weighted_loss_and_breaks_ties_by_index(model):
    for features in (ngram_features(generate_text(n % 6, n, 3)) for n in range(30)):
        margins = features @ model.weights
        losses = [
            sum(
                weight * math.log1p(math.exp(-bit * margin))
                for bit, weight, margin in zip(*row, margins, strict=True)
            )
            for row in zip(model.code, model.reliability, strict=True)
        ]
        assert model.decode(features[None])[0] == losses.index(min(losses))
    tied_model = LanguageModel(
        ("a", "b"), np.array([[1], [-1]]), np.zeros((1, 1)), np.ones((2, 1))
    )
    assert [value[0] for value in tied_model.decode(np.ones((1, 1)))] == [0, 0.5, 0]


def test_fit_includes_language_with_only_duplicate_texts(spark):
    duplicates = spark.range(100_000).selectExpr(
        f"'{generate_text(5, 0)}' AS text", "'l5' AS lang"
    )
    assert fit_language_model(duplicates, max_examples=50).languages == ("l5",)
    assert fit_language_model(
        duplicates.union(make_corpus(spark, [90] * 2, 0)), max_examples=50
    ).languages == ("l0", "l1", "l5")


def test_features_cover_full_text_regardless_of_chunk_size(spark, model, monkeypatch):
    long_text = f"{generate_text(0, 1, 2000)} {generate_text(2, 1, 300_000)}"
    assert (
        identify_languages(table(spark, LABELLED_SCHEMA, [(long_text, None)]), model)
        .first()
        .lang_pred
        == "l2"
    )
    expected_features = ngram_features(long_text[:999])
    monkeypatch.setattr(language, "BYTES_PER_STEP", 7)
    assert ngram_features(long_text[:999]) == pytest.approx(expected_features)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    rows = [
        (None, "x"),
        ("", None),
        ("12 !? _", "x"),
        (generate_text(3, 5), None),
        (generate_text(3, 5), None),
    ]
    docs = with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    predictions = identify_languages(docs, model)
    assert to_multiset(
        predictions.selectExpr("lang_pred", "score > 0.5", "record")
    ) == to_multiset([("und", False, "mine")] * 3 + [("l3", True, "mine")] * 2)
    assert (
        identify_languages(docs, fit_language_model(docs))
        .filter("lang_pred = 'und'")
        .count()
        == 5
    )
    assert (
        identify_languages(docs.limit(0), fit_language_model(docs.limit(0))).count()
        == 0
    )


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_archive):
    predictions = queries.document_languages(spark, sample_archive).join(
        queries.read_table(spark, sample_archive, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
