"""Test text normalization, term matching and lexicon training. All abusive texts and words are synthetic test data."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgate.llm.folding import normalize_words
from feedgate.llm.queries import document_toxicity, read_table
from feedgate.llm.toxicity import (
    PRIOR_WORDS,
    Lexicon,
    english_lexicon,
    fit_lexicon,
    normalize_line,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, table

LABELS_SCHEMA = "doc_id long, toxic int"


def find_terms(text: str, lexicon: Lexicon) -> list[str]:
    return [term for _, term in lexicon.hits(normalize_line(text))]


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!!", "idiot"),
        ("іdіоt, ЅСUМ", "idiot scum"),
        ("ｉｄｉｏｔ 𝐬𝐜𝐮𝐦", "idiot scum"),
        ("id\u200biot sc\u00adum", "idiot scum"),
        ("1o$er $tup!d tr@sh a$$ @$$", "loser stupid trash ass ass"),
        ("@idiot | stupid$$$ (moron)### $ ", "idiot stupid moron"),
    ],
)
def test_normalizes_obfuscated_words(disguised, plain):
    assert normalize_words(disguised) == normalize_words(plain)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("an i d i o t, really", "idiot"),
        ("what a m o r o n", "moron"),
        ("S.C.U.M. and 1-d-1-0-t", "scum idiot"),
        ("stuuuupid looooser, asssshole", "stupid loser asshole"),
        ("s\u0336c\u0336u\u0336m\u0336 \u0130D\u0130OT", "scum idiot"),
    ],
)
def test_matches_spelled_out_elongated_and_strikethrough_words(disguised, plain):
    matches = find_terms(disguised, english_lexicon())
    assert matches == find_terms(plain, english_lexicon()) and len(matches) == len(
        plain.split()
    )


def test_lists_and_double_letters_are_not_treated_as_obfuscation():
    assert normalize_words("1 2 3 4 5, a b c") == [*"#####", *"abc"]
    assert (
        find_terms(
            "A looser knot, options a b c d e, sooo good, U.S.A.", english_lexicon()
        )
        == []
    )


def test_normalization_masks_numbers_and_preserves_accents():
    assert normalize_words("455 $455 7! año ano") == ["#", "#", "#", "año", "ano"]


def test_matching_respects_word_boundaries_and_exceptions():
    lexicon = Lexicon.of(
        {"scum": 1, "toad*": 1, "toadface": 2, "go away": 1, "*蠢*": 1},
        ["pond scum", "toadstool*"],
    )
    assert find_terms(
        "Scumble, pond scum, toadstools and a nematoad. Go away!", lexicon
    ) == [" go away "]
    assert find_terms("Pond toads, scum, toadface 真蠢啊", lexicon) == [
        " toad",
        " scum ",
        " toadface ",
        "蠢",
    ]


@given(
    words=st.lists(st.text("ab", min_size=1, max_size=3), max_size=12),
    terms=st.sets(
        st.from_regex(r"\*?[ab]{1,2}( [ab])?\*?", fullmatch=True), max_size=5
    ),
    exceptions=st.sets(
        st.from_regex(r"[ab]{1,3}( [ab]{1,2})?", fullmatch=True), max_size=3
    ),
)
def test_automaton_matches_brute_force(words, terms, exceptions):
    lexicon = Lexicon.of(dict.fromkeys(terms, 1), exceptions)
    line = normalize_line(" ".join(words))
    patterns = {*lexicon.weights, *lexicon.exceptions}
    spans = {
        (i, i + len(pattern)): pattern
        for pattern in patterns
        for i in range(len(line))
        if line.startswith(pattern, i)
    }
    outermost = [
        span
        for span in spans
        if sum(a <= span[0] and span[1] <= b for a, b in spans) == 1
    ]
    assert lexicon.hits(line) == sorted(
        (s[0], spans[s]) for s in outermost if spans[s] not in lexicon.exceptions
    )


def test_scores_reflect_term_density_over_full_document(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "you t0ad"),
        (3, "you t0ad"),
        (4, "word " * 300_000 + "toad"),
        (None, "toad " * 9),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        Lexicon.of({"toad": 6}),
        threshold=0.3,
    )

    def expected_score(n_hits: int, n_words: int) -> float:
        return pytest.approx(
            1 / (1 + math.exp(4 - 600 * n_hits / (n_words + PRIOR_WORDS)))
        )

    rows = scored_df.collect()
    assert len(rows) == 6 and {row.key for row in rows} == {"mine"}
    assert {row.doc_id: (row.score, row.predicted, row.n_terms) for row in rows} == {
        1: (expected_score(0, 0), 0, 0),
        2: (expected_score(0, 0), 0, 0),
        3: (expected_score(1, 2), 1, 1),
        4: (expected_score(1, 300_001), 0, 1),
        None: (expected_score(9, 9), 1, 1),
    }
    assert "Exchange" not in physical_plan(
        score_toxicity(table(spark, "text string", [("a",)]), english_lexicon())
    )


def test_learns_stems_and_exceptions_from_bounded_sample_with_duplicates(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        insults = [
            f"Zorg{rng.choice('aeiou')}{rng.choice('bcdfg')}"
            for _ in range(3 * (doc_id % 5 == 0))
        ]
        return " ".join(
            [generate_prose(doc_id, 80), *insults, *["zorgwood"] * (doc_id % 9 == 0)]
        )

    texts = {
        doc_id: make_text(doc_id if doc_id < 900 else 5) for doc_id in range(1200)
    } | {1200: None, 1201: ""}
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 900)) for doc_id in texts] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    lexicon = fit_lexicon(
        documents(spark, texts),
        table(spark, LABELS_SCHEMA, labels),
        Lexicon(),
        max_examples=700,
    )
    assert [term for term, weight in lexicon.weights.items() if weight > 1] == [" zorg"]
    assert " zorgwood " in lexicon.exceptions

    unseen = {
        1: f"{generate_prose(-1, 80)} z0rgex ZОRGUX zorgix",
        2: f"{generate_prose(-2, 80)} zorgwood zorgwood zorgwood",
    }
    results = collect_by_id(score_toxicity(documents(spark, unseen), lexicon))
    assert (results[1].predicted, results[2].predicted) == (1, 0)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_lexicon_is_unchanged_without_both_label_classes(spark, labels):
    docs = documents(spark, {doc_id: "fine words" for doc_id, _ in labels})
    lexicon = fit_lexicon(docs, table(spark, LABELS_SCHEMA, labels))
    assert lexicon == english_lexicon()
    assert score_toxicity(docs, lexicon).count() == len(labels)


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(
    spark, sample_archive
):
    scored_df = document_toxicity(spark, sample_archive).join(
        read_table(spark, sample_archive, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.05
