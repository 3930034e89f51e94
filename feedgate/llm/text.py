"""Word and array column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise inline the expression into lambdas and re-evaluate it for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "record")
    extended_df = df.withColumn(temp_col, struct_col)
    fields = extended_df.schema[temp_col].dataType.names
    return extended_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key(*extra_cols: Column) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").alias("id"),
        F.xxhash64(F.col("text").isNull(), "text", *extra_cols).alias("digest"),
    )


def join_as_struct(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` to ``docs`` as a single struct column, matching its ``key`` column to ``join_key``.

    Returns the joined DataFrame and the name of the struct column.
    """
    key_name = unique_column_name(docs, "key")
    struct_name = unique_column_name(docs, "facts")
    struct_df = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(struct_name),
    )
    return (
        docs.join(struct_df, join_key == F.col(key_name), how).drop(key_name),
        struct_name,
    )
