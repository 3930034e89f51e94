"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.storage import materialize

SAMPLE_FRACTION = 0.002
SAMPLE_SEED = 7
MAX_HOT_KEYS = 1000
PAIR_BLOCK_ROWS = 500
MAX_EXPANSION = 16

_HASH = "_skew_hash"
_WAYS = "_skew_ways"
_SALT = "_skew_salt"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(df: DataFrame, num_partitions: int, *columns: str) -> DataFrame:
    """Repartition into exactly ``num_partitions`` partitions by a hash of ``columns``.

    Spark optimizes away a repartition on the columns themselves after an aggregation on them,
    which lets adaptive query execution (AQE) coalesce the output.
    """
    return df.repartition(num_partitions, F.xxhash64(*columns))


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, and small in memory too.

    Spark's estimate goes by compressed bytes, and paths compress very well. So unless it is tiny,
    the table is also measured, as text, and may be at most ``MAX_EXPANSION`` times the threshold.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if threshold < 0 or estimated_bytes > threshold:
        return False
    if estimated_bytes * MAX_EXPANSION <= threshold:
        return True
    json_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (json_bytes or 0) <= threshold * MAX_EXPANSION


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast. Otherwise the hot keys of ``df`` are salted in proportion to
    their frequency, and the matching rows of ``lookup_df`` are replicated for every salt. AQE alone
    is not enough: it skips skew optimization when an aggregation reuses the join's partitioning.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is derived from ``spread_by``,
    which should vary within a key; by default it is derived from the input partition ID.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    salt_counts = _find_hot_keys(df, join_keys)
    if not salt_counts:
        return df.join(lookup_df.hint("merge"), join_keys, how)
    hot_keys_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                _HASH: pa.array(salt_counts, pa.int64()),
                _WAYS: pa.array(salt_counts.values(), pa.int32()),
            }
        )
    )

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        # Cast to a common type, since equal keys of different types would hash differently.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
        )
        return (
            side_df.withColumn(_HASH, key_hash)
            .join(F.broadcast(hot_keys_df), _HASH, "left")
            .drop(_HASH)
        )

    num_salts = F.coalesce(F.col(_WAYS), F.lit(1))
    salt_source = F.spark_partition_id() if spread_by is None else F.hash(spread_by)
    salted_df = (
        add_salt_count(df).withColumn(_SALT, F.pmod(salt_source, num_salts)).drop(_WAYS)
    )
    replicated_df = (
        add_salt_count(lookup_df)
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop(_WAYS)
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, _SALT], how).drop(
        _SALT
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return whether a row's key is a hot key, with too many rows in ``df`` for one partition."""
    return F.xxhash64(key).isin(list(_find_hot_keys(df, [key])))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt count for up to ``MAX_HOT_KEYS`` hot keys.

    Sampling affects only the partitioning, never the join result. The hot keys are collected to the
    driver so that both sides of the join use the same list, even if a stage is retried.
    """
    sample_df = df.select(F.xxhash64(*keys).alias(_HASH)).sample(
        SAMPLE_FRACTION, SAMPLE_SEED
    )
    counts_df = sample_df.rollup(_HASH).count().filter(F.col("count") > 1)
    top_keys = counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    total = max((n for _, n in top_keys), default=0)
    num_buckets = 2 * shuffle_partitions(df.sparkSession)
    return {
        key: math.ceil(num_buckets * n / total)
        for key, n in top_keys
        if key is not None and num_buckets * n > total
    }


def expanding_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join whose output is much larger than its input.

    Each key's left rows are split into blocks of about ``PAIR_BLOCK_ROWS``, and its right rows are
    replicated for each block, so no single task produces all the pairs for a large key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    block_counts_df = left_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / PAIR_BLOCK_ROWS).cast("int").alias("_blocks")
    )
    large_groups_df = materialize(
        block_counts_df.filter(F.col("_blocks") > 1), "large-groups"
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))

    def repartition_by_block(df: DataFrame, block_id: Column) -> DataFrame:
        block_df = (
            skew_aware_join(df, large_groups_df, join_keys, "left")
            .withColumn("_block", block_id)
            .drop("_blocks")
        )
        # Use an explicit partition count, or AQE would coalesce the small input into one task.
        return block_df.repartition(
            shuffle_partitions(df.sparkSession), *join_keys, "_block"
        )

    salted_df = repartition_by_block(
        left_df, F.pmod(F.hash(*left_df.columns), num_blocks)
    )
    replicated_df = repartition_by_block(
        right_df, F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_block"]).drop(
        "_block"
    )
