"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.skew import skew_aware_join
from feedgate.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Every step is materialized to scratch storage,
    which truncates the lineage and lets the job resume from there when an executor is lost.
    """
    src, dst = (F.col(name) for name in edges.columns)
    current_edges = _materialize_edges(
        edges.filter(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    )
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges.toDF("node", "root")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("high", "low").distinct(), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return _materialize_edges(
        skew_aware_join(edges, min_neighbours, "low", "left", F.col("high")).select(
            "high", F.coalesce("least", "low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _materialize_edges(
        skew_aware_join(edges, min_neighbours, "high", spread_by=F.col("low")).select(
            new_high, "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).count() == 0
