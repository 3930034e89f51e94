"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from feedgate.storage import materialize
from tests.llm.corpus import (
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def pipeline_outputs(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(n, generate_prose(n, 100 + n)) for n in range(30)]
    low_quality = [
        (40, None),
        (41, ""),
        (42, "too short"),
        (43, "buy now " * 40),
        (44, generate_prose(44, 99).replace(" ", " | ")),
    ]
    duplicates = [(50, clean[3][1]), (51, clean[3][1].replace("\n", "\n\n"))]
    pii_and_null_id = [
        (60, f"{generate_prose(60, 80)} jo@example.com"),
        (None, generate_prose(61, 80)),
    ]
    docs = documents(
        spark,
        clean + low_quality + duplicates + pii_and_null_id,
        lambda doc_id: ["a", "b", None][(doc_id or 0) % 3],
    )
    docs = with_conflicting_columns(docs)
    filtered, deduplicated, masked, mixed, packed = pipeline_outputs(
        spark, docs
    ).values()

    assert all(
        df.dtypes == docs.dtypes for df in (filtered, deduplicated, masked, mixed)
    )
    assert {row.doc_id for row in filtered.collect()} == {*range(30), 50, 51, 60, None}
    assert {row.doc_id for row in deduplicated.collect()} == {*range(30), 60, None}
    assert masked.exceptAll(deduplicated).select("doc_id").collect() == [(60,)]
    assert mixed.filter(
        "n_chars != length(text) OR text LIKE '%jo@example.com%'"
    ).isEmpty()
    masked_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in df.collect())
        for df in (masked, mixed)
    )
    assert mixed_word_count == pytest.approx(1.5 * masked_word_count, abs=2)
    assert packed.filter("start = 0").count() == mixed.count()


def test_pipeline_handles_duplicate_rows_and_long_document(spark):
    texts = [
        *((n, generate_prose(n, 100)) for n in (1, 1, 2, 3)),
        (4, generate_prose(4, 60_000)),
    ]
    filtered, *_, mixed, packed = pipeline_outputs(
        spark, documents(spark, texts)
    ).values()
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 1, 2, 3, 4]
    assert sum(len(split_words(row.text)) for row in mixed.collect()) == 1.5 * 60_300
    assert packed.filter("start = 0").count() == mixed.count()
    assert packed.filter("doc_id = 4").selectExpr("max(start)").first()[0] > 60_000


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
