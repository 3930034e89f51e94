"""Tests that skew-aware operators match their standard equivalents and avoid oversized partitions."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.operators.components import connected_components
from feedgate.operators.duplicates import mark_duplicates
from feedgate.operators.quantiles import exact_median
from feedgate.operators.sequences import with_position_and_next, with_previous
from feedgate.operators.skew import (
    expanding_join,
    can_broadcast,
    is_hot_key,
    skew_aware_join,
)
from feedgate.plans.history import build_employee_history
from tests.support import to_multiset, physical_plan, settings, table

ROWS = 90_000


@pytest.fixture
def fixed_partitions(spark, no_broadcast):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def has_same_rows(left_df, right_df) -> bool:
    return (
        left_df.exceptAll(right_df).isEmpty() and right_df.exceptAll(left_df).isEmpty()
    )


def skewed_df(spark):
    """Return a DataFrame in which half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 = 0 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(ROWS, numPartitions=32).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, fixed_partitions, how):
    df = skewed_df(spark)
    lookup_df = spark.range(600).selectExpr(
        "int(id % 500) AS key", "string(id) AS name"
    )
    assert has_same_rows(
        skew_aware_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, fixed_partitions, spread_by
):
    df = skewed_df(spark)
    keys_df = spark.range(1000).toDF("key")
    assert max_partition_share(df.join(keys_df, "key")) > 0.5
    assert (
        max_partition_share(
            skew_aware_join(
                df, keys_df, "key", spread_by=spread_by and F.col(spread_by)
            )
        )
        < 0.2
    )


def test_broadcasts_only_small_tables(spark):
    small_df = spark.range(10).toDF("key")
    large_df = spark.range(10**8).toDF("key")
    assert can_broadcast(small_df) and not can_broadcast(large_df)
    assert "BroadcastHashJoin" in physical_plan(
        skew_aware_join(skewed_df(spark), small_df, "key")
    )


def test_does_not_broadcast_table_with_large_uncompressed_size(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "id AS key", "repeat('x', 1000) AS text"
    ).write.parquet(str(tmp_path / "table"))
    compressed_df = spark.read.parquet(str(tmp_path / "table"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert can_broadcast(compressed_df.select("key"))
        df = spark.range(10**6).toDF("key")
        assert "BroadcastHashJoin" in physical_plan(df.join(compressed_df, "key"))
        assert "BroadcastHashJoin" not in physical_plan(
            skew_aware_join(df, compressed_df, "key")
        )


def test_expanding_join_distributes_single_key_across_partitions(
    spark, fixed_partitions
):
    left_df = spark.range(20_000).selectExpr("1 AS key", "id AS a")
    right_df = spark.range(6).selectExpr("int(id % 2) AS key", "id AS b")
    joined_df = expanding_join(left_df, right_df, "key")
    assert has_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.25


def test_mark_duplicates_handles_hot_key_and_heavily_duplicated_row(
    spark, fixed_partitions
):
    key_expr = "CASE WHEN id % 3 < 2 THEN NULL ELSE id % 20000 END AS key"
    other_expr = "CASE WHEN id % 3 = 0 THEN double('NaN') WHEN id % 3 = 1 THEN id % 50000 ELSE id % 7 END AS other"
    df = spark.range(ROWS, numPartitions=32).selectExpr(key_expr, other_expr)
    expected_df = df.select(
        "*",
        *(
            (F.count("*").over(Window.partitionBy(*columns)) > 1)
            for columns in (["key", "other"], ["key"])
        ),
    )
    marked_df = mark_duplicates(df, ["key"], ["other"])
    assert has_same_rows(marked_df, expected_df)
    assert (
        max_partition_share(marked_df.filter("duplicate_key OR NOT duplicate_row"))
        < 0.2
    )


def test_chunked_windows_match_standard_windows(spark):
    rng = random.Random(1)
    timestamps = rng.sample(range(400), 150)
    df = table(
        spark,
        "key int, at int, value int",
        [(rng.randrange(3), ts, rng.choice([None, None, ts])) for ts in timestamps],
    )
    window = Window.partitionBy("key").orderBy("at")
    chunk = F.when(F.col("key") > 0, F.floor(F.col("at") / 10))

    previous_value = F.last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(
        with_previous(df, "key", ["at"], chunk, old=F.col("value"))
    ) == to_multiset(df.select("*", previous_value))
    numbered_df = df.select("*", F.row_number().over(window), F.lead("at").over(window))
    assert to_multiset(with_position_and_next(df, "key", "at", chunk)) == to_multiset(
        numbered_df
    )


def test_detects_hot_keys(spark):
    df = skewed_df(spark)
    assert to_multiset(
        df.filter(is_hot_key(df, "key")).select("key").distinct()
    ) == to_multiset([(0,)])


def test_employee_history_handles_hot_key(spark):
    num_files = 6000
    files_df = spark.range(num_files).selectExpr(
        "string(id) AS file_path",
        "timestamp_ntz'2025-01-01' + make_dt_interval(0, int(id)) AS landed_at",
    )
    salary_expr = "if(id % 50 = 0, string(id), NULL) AS salary"
    rows_df = spark.range(num_files).selectExpr(
        "string(id) AS file_path",
        "2L AS line_no",
        "'0' AS emp_id",
        "'A' AS emp_name",
        "'1990-01-01' AS dob",
        salary_expr,
    )
    versions = sorted(build_employee_history(rows_df, files_df).collect())
    assert [(row.version_no, row.salary) for row in versions] == [
        (n + 1, 50.0 * n) for n in range(num_files // 50)
    ]
    assert [row.valid_to for row in versions] == [
        *(row.valid_from for row in versions[1:]),
        None,
    ]


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        size: [
            rng.choice([rng.random(), rng.expovariate(0.01), -1.0]) for _ in range(size)
        ]
        for size in range(1, 9)
    }
    groups |= {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (3_334, 20_001, 120_000)
    }
    groups[0] = [0.0] * 30_000 + [10.0] * 30_000
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(-1, None)]
    medians_df = exact_median(
        table(spark, "key int, value double", rows).repartition(13), ["key"], "value"
    )
    assert dict(medians_df.collect()) == pytest.approx(
        {key: statistics.median(values) for key, values in groups.items()}, abs=1e-12
    )


def test_connected_components(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    ring = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, max(star)) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (-1, -1),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(table(spark, "a int, b int", edges * 2))
    ) == to_multiset(expected)
    assert connected_components(table(spark, "a int, b int", [])).isEmpty()
