"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "facts",
    "record",
    "marks",
    "n_words",
    "size",
    "rank",
    "score",
    "offset",
    "votes",
    "features",
    "a.b",
)
STOP_WORDS = "the of and to in is it that with a".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudo-words mixed with English stop words, three sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, n_words + 1):
        pseudo_word = "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        parts.append(rng.choice(STOP_WORDS) if rng.random() < 0.3 else pseudo_word)
        parts.append(
            ".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " "
        )
    return "".join(parts).strip()


def documents(
    spark: SparkSession, texts: dict | list, source=lambda doc_id: "web"
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text dict, or from (id, text) pairs for duplicate or null ids."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, "en", source(doc_id), text and len(text) or 0)
        for doc_id, text in pairs
    ]
    return table(spark, DOCUMENTS, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
