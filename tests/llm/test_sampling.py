from __future__ import annotations

from feedgate.llm.sampling import bounded_sample, uniform
from tests.support import physical_plan


def test_sample_prefilters_by_threshold_and_returns_lowest_hash_rows(spark):
    df = spark.range(40_000, numPartitions=40)
    sample_df = bounded_sample(df, 40_000, 1000, "id")
    assert sample_df.collect() == df.orderBy(uniform("id")).take(1000)
    assert "<= 0.028" in physical_plan(sample_df)
    assert bounded_sample(df.limit(10), 10, 1000, "id").count() == 10
