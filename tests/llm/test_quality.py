"""Test quality metrics against a pure-Python reference and quality filtering against known low-quality documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from feedgate.llm import queries
from feedgate.llm.quality import (
    AGAINST,
    FOR,
    LabelModel,
    score_quality,
    filter_by_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan


def expected_counts(text: str | None) -> tuple[int, ...]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def collect_counts(scored_df) -> dict[int, tuple[int, ...]]:
    rows = scored_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices(["a ", "b ", "#", "\n", "\r\n", "😀 "], k=n))
        for n in range(120)
    }
    texts |= {
        200: None,
        201: "a " * 5,
        202: "a " * 6,
        203: "x\n \n \nx\nx \nx",
        204: generate_prose(1, 50_000) * 2,
    }
    docs = documents(spark, texts)
    assert collect_counts(score_quality(docs)) == {
        doc_id: expected_counts(text) for doc_id, text in texts.items()
    }
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(compute_text_metrics(docs))
    )


def test_em_learns_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.85, 0.8, 0.55)
    true_labels = rng.choices([FOR, AGAINST], [0.7, 0.3], k=20_000)
    votes = [
        tuple(
            0 if rng.random() < 0.2 else t if rng.random() < a else -t
            for a in accuracies
        )
        for t in true_labels
    ]
    model = LabelModel.fit(sorted(Counter(votes).items()), len(accuracies))
    assert abs(model.good_share - 0.7) < 0.02
    for learned in (model.accuracy_on_good, model.accuracy_on_bad):
        assert all(
            abs(actual - expected) < 0.03
            for actual, expected in zip(learned, accuracies, strict=True)
        )
    assert model.posteriors([(FOR, FOR, 0, 0, AGAINST)])[0] > 0.9


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    texts = {n: generate_prose(n, 40 + n) for n in range(100)}
    texts |= {100 + n: generate_prose(n, 90).replace(" ", " | ") for n in range(8)}
    texts |= {
        200 + n: generate_prose(n, 90).upper().replace(" ", "!! ") for n in range(8)
    }
    texts |= {300 + n: generate_prose(n, 200) + "\nRead more" * 5 for n in range(5)}
    results = collect_by_id(score_quality(documents(spark, texts)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        *range(100, 108),
        *range(200, 208),
    }
    assert AGAINST in results[300].votes


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        filter_by_quality(
            documents(spark, {n: generate_prose(n, 10 + 5 * n) for n in range(60)})
        ).count()
        == 60
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    good_text = generate_prose(1, 80)
    rows = [
        (1, good_text),
        (1, good_text),
        (1, "short"),
        (None, good_text),
        (None, None),
        (2, ""),
        (3, "a b c d e " * 9),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [(1, good_text), (1, good_text), (None, good_text)]
    )
    assert score_quality(docs).where("base_failed").count() == 4
    assert score_quality(docs.limit(0)).count() == 0


def test_query_matches_sample_corpus_labels(spark, sample_archive):
    scored_df = queries.document_quality(spark, sample_archive)
    texts = dict(
        queries.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_counts(scored_df) == {
        doc_id: expected_counts(text) for doc_id, text in texts.items()
    }
    labels_df = queries.read_table(spark, sample_archive, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    agreement = (
        scored_df.where("NOT base_failed")
        .join(labels_df, "doc_id")
        .selectExpr("avg(int(kept = good))")
        .first()[0]
    )
    assert agreement > 0.99
