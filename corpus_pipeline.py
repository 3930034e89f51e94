"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most one stage. Every stage except the last preserves
the input columns, including any extra ones.

Null, empty and very short texts are filtered out in the first stage, and texts of any length are processed
in full. Duplicate rows are kept or dropped together until the mix stage, which treats them as one document.
Rows with a null id are kept unless they duplicate a document that has an id. A null source is treated as
a separate source. Empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import has_column, named
from feedgate.llm.packing import pack_documents
from feedgate.llm.pii import replace_personal_data
from feedgate.llm.quality import filter_by_quality
from feedgate.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    production_mix,
    read_table,
)
from feedgate.llm.simhash import drop_near_duplicates
from feedgate.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including null and empty ones."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return _refresh_char_count(replace_personal_data(docs, count_column=None))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. A document at a block boundary may be truncated."""
    return _refresh_char_count(production_mix(docs).select_from(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their ids, into sequences of 2,048 tokens."""
    return pack_documents(docs, window=2048, end_id=1)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_pii),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    if not has_column(docs, "n_chars"):
        return docs
    return docs.withColumn(
        "n_chars",
        F.length("text").cast(docs.select(named("n_chars")).schema[0].dataType),
    )
