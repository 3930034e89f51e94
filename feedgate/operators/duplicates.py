"""Detect duplicate rows and duplicate keys using exact, null-safe comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.columns import named
from feedgate.operators.skew import MAX_HOT_KEYS, SAMPLE_FRACTION, SAMPLE_SEED

NUM_SALTS = 1 << 20


def summarize_duplicates(
    df: DataFrame, group_by: Sequence[str], key: Column, **conditions: Column
) -> DataFrame:
    """Return ``row_count``, ``duplicate_rows`` and ``duplicate_keys`` for each ``group_by`` group.

    Rows are compared by their ``values`` column, from which ``key`` must be derived. Each of
    ``conditions`` is a predicate on ``values`` and adds a column counting the matching rows. Every
    level uses partial aggregation before its shuffle, so neither a large file nor a large
    group of duplicates ends up in a single task.
    """
    occurrences = F.col("_copies")
    per_row = df.groupBy(*group_by, "values").agg(F.count("*").alias("_copies"))
    per_key = per_row.groupBy(*group_by, key.alias("_key")).agg(
        F.sum(occurrences).alias("row_count"),
        F.max(occurrences).alias("_copies"),
        *(
            F.sum(F.when(condition, occurrences).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return per_key.groupBy(*group_by).agg(
        F.sum("row_count").alias("row_count"),
        (F.max(occurrences) > 1).alias("duplicate_rows"),
        (F.max("row_count") > 1).alias("duplicate_keys"),
        *(F.sum(name).alias(name) for name in conditions),
    )


def values_hash(values: Column) -> Column:
    """Hash a string array by joining it first, since hashing the array directly would skip its nulls."""
    return F.xxhash64(F.array_join(values, "\x1f", "\x00"))


def find_duplicate_candidates(
    df: DataFrame, group_by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Summarize like ``summarize_duplicates``, but shuffle ``row_hash`` and ``key_hash`` instead of full rows.

    The duplicate flags are replaced by ``row_witness`` and ``key_witness``, each holding a repeated hash.
    Null guarantees there are no duplicates. Otherwise, compare the rows with that hash to rule out a collision.
    """
    hashes = F.posexplode(F.array("row_hash", "key_hash")).alias("_kind", "_hash")
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    per_hash = (
        df.select("*", hashes)
        .groupBy(*group_by, "_kind", "_hash")
        .agg(F.count("*").alias("row_count"), *count_exprs)
    )
    is_row_hash = F.col("_kind") == 0
    duplicate_hash = F.when(F.col("row_count") > 1, F.col("_hash"))
    return per_hash.groupBy(*group_by).agg(
        F.min(F.when(is_row_hash, duplicate_hash)).alias("row_witness"),
        F.min(F.when(~is_row_hash, duplicate_hash)).alias("key_witness"),
        *(
            F.sum(F.when(is_row_hash, F.col(name))).alias(name)
            for name in ("row_count", *conditions)
        ),
    )


def mark_duplicates(
    df: DataFrame,
    key_names: Sequence[str],
    value_names: Sequence[str],
    spread_by: Column | None = None,
) -> DataFrame:
    """Add ``duplicate_key`` and ``duplicate_row`` flags, which are true for every occurrence of a duplicate.

    Rows are duplicates if they match on ``key_names`` and ``value_names``. Both flags share one shuffle by
    key. A key or row that occurs twice in a sample is a known duplicate, so its rows need not be co-located.
    To avoid skew, the most frequent ones are flagged directly and salted, leaving only small groups to count.
    Identical rows are salted by ``spread_by`` if given, and by their input partition id otherwise.
    """
    key_columns = [named(name) for name in key_names]
    value_columns = [named(name) for name in value_names]
    key_struct = F.struct(*key_columns)
    value_struct = F.struct(F.lit(0), *value_columns)
    known_duplicates = (
        df.sample(SAMPLE_FRACTION, SAMPLE_SEED)
        .select(key_struct.alias("_hot_key"), value_struct.alias("_rest"))
        .rollup("_hot_key", "_rest")
        .count()
        .filter(F.col("_hot_key").isNotNull() & (F.col("count") > 1))
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .groupBy("_hot_key")
        .agg(F.collect_list("_rest").alias("_hot_rows"))
    )
    is_hot_key = F.col("_hot_key").isNotNull()
    is_hot_row = is_hot_key & F.array_contains("_hot_rows", value_struct)
    # The salt is negative for known duplicate rows, positive for other rows with a hot key, and zero otherwise.
    row_salt = (
        F.spark_partition_id()
        if spread_by is None
        else F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))
    )
    salt = F.when(is_hot_row, -1 - row_salt).when(
        is_hot_key, 1 + F.pmod(F.hash(value_struct), F.lit(NUM_SALTS))
    )
    salted = df.join(
        F.broadcast(known_duplicates), key_struct == F.col("_hot_key"), "left"
    ).select(*map(named, df.columns), salt.otherwise(0).alias("_salt"))

    key_window = Window.partitionBy(*key_columns, "_salt")
    row_window = Window.partitionBy(*key_columns, "_salt", *value_columns)
    return (
        salted.withColumn(
            "duplicate_row", (F.col("_salt") < 0) | (F.count("*").over(row_window) > 1)
        )
        .withColumn(
            "duplicate_key", (F.col("_salt") != 0) | (F.count("*").over(key_window) > 1)
        )
        .drop("_salt")
    )
