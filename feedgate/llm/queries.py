"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.language import fit_language_model, identify_languages
from feedgate.llm.main_text import extract_main_text
from feedgate.llm.mixing import Mixture, mix_sources
from feedgate.llm.neighbours import build_index, nearest_neighbours
from feedgate.llm.packing import pack_documents
from feedgate.llm.pii import replace_personal_data
from feedgate.llm.quality import score_quality
from feedgate.llm.repeats import remove_repeated_passages
from feedgate.llm.simhash import simhash_groups
from feedgate.llm.text import words
from feedgate.llm.toxicity import fit_lexicon, score_toxicity
from feedgate.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_keywords,
)
from feedgate.storage import Folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder.at(spark, data_dir) / f"{name}.parquet").pattern)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a hash of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    kept_sha256 = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    return deduped.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256"), "removed"
    )


def production_mix(docs: DataFrame) -> Mixture:
    """Mix sources with a 1.5x word budget and at most two epochs each, cycling weights in source name order."""
    return mix_sources(
        docs,
        lambda rank: SOURCE_WEIGHTS[rank % len(SOURCE_WEIGHTS)],
        budget=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    usage = production_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on hosts with abusive keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(label_by_host_keywords(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, rule votes and whether it passes the quality filter."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality", "votes"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main article as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose ``vec_id`` is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors, k=5), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), window=2048, end_id=1
    ).drop("token_ids")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the labels of the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, lexicon, threshold=0.3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_terms"
    )
