"""Detect duplicate and near-duplicate deliveries that would load the same data twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.dates import seconds_between
from feedgate.operators.skew import expanding_join, skew_aware_join
from feedgate.sources.deliveries import Deliveries
from feedgate.storage import materialize

# Files that share 80% of their lines collide in at least one LSH band 99.8% of the time; at 30%, 4% of the time.
BANDS, HASHES_PER_BAND = 16, 5
# About five standard errors of the MinHash estimate. Pairs further below the threshold are not compared.
SIMILARITY_ESTIMATE_MARGIN = 0.25


def find_resent_files(deliveries: Deliveries) -> DataFrame:
    """Find files with the same header and lines (in any order) as an earlier file, reported as ``original_path``."""
    fingerprints = (
        deliveries.filled_lines()
        .groupBy("file_path")
        .agg(_content_fingerprint().alias("content"))
    )
    files = deliveries.readable_files().select("file_path", "landed_at", "header_line")
    files = materialize(fingerprints.join(files, "file_path"), "contents")

    dedup_keys = ["header_line", "content"]
    groups = files.groupBy(*dedup_keys).agg(
        F.min(F.struct("landed_at", "file_path")).alias("original"),
        F.count("*").alias("files"),
    )
    duplicates = skew_aware_join(
        files,
        groups.filter(F.col("files") > 1),
        dedup_keys,
        spread_by=F.col("file_path"),
    )
    return duplicates.filter(F.col("file_path") != F.col("original.file_path")).select(
        "file_path",
        F.col("original.file_path").alias("original_path"),
        seconds_between(F.col("original.landed_at"), F.col("landed_at")).alias(
            "seconds_later"
        ),
        F.col("content.lines").alias("row_count"),
    )


def find_similar_files(
    deliveries: Deliveries, min_similarity: float = 0.7
) -> DataFrame:
    """Find pairs of files whose sets of lines have a Jaccard similarity of at least ``min_similarity``.

    A single aggregation computes each file's MinHash signature without shuffling its lines. Identical
    files are deduplicated, files that share an LSH band become candidates, and only the candidates'
    lines are read again to compute the exact similarity.
    """
    lines = deliveries.filled_lines().withColumn("line", F.xxhash64("line_text"))
    minhash_exprs = [
        f"min(xxhash64(line, {seed}))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    signatures = lines.groupBy("file_path").agg(
        _content_fingerprint().alias("content"),
        F.expr(f"array({', '.join(minhash_exprs)})").alias("signature"),
    )
    files = materialize(
        signatures.join(deliveries.readable_files().select("file_path"), "file_path"),
        "signatures",
    )

    distinct_files = files.groupBy("content").agg(
        F.min("file_path").alias("original"),
        F.first("signature").alias("signature"),
        F.count("*").alias("files"),
    )
    distinct_files = materialize(distinct_files, "distinct-contents")
    candidates = materialize(
        _find_candidate_pairs(
            distinct_files, min_similarity - SIMILARITY_ESTIMATE_MARGIN
        ),
        "candidates",
    )
    similar = _compute_jaccard_similarity(candidates, lines).filter(
        F.col("similarity") >= min_similarity
    )
    identical = distinct_files.filter(F.col("files") > 1).select(
        "original", "original", F.lit(1.0)
    )
    matches = materialize(similar.union(identical), "similar-contents")

    members = skew_aware_join(
        files,
        distinct_files.select("content", "original"),
        "content",
        spread_by=F.col("file_path"),
    )
    members = materialize(members.select("original", "file_path"), "members")
    left = expanding_join(members.toDF("one", "one_path"), matches, "one")
    pairs = expanding_join(
        materialize(left, "half-pairs"), members.toDF("other", "other_path"), "other"
    )
    return pairs.filter("one != other OR one_path < other_path").select(
        F.least("one_path", "other_path").alias("file_path_a"),
        F.greatest("one_path", "other_path").alias("file_path_b"),
        "similarity",
    )


def _content_fingerprint() -> Column:
    """Aggregate a file's lines into an order-independent fingerprint: the line count and two sums of 64-bit hashes."""
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "line_text").cast("decimal(19,0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    ]
    return F.struct(F.count("*").alias("lines"), *hash_sums)


def _find_candidate_pairs(distinct_files: DataFrame, min_estimate: float) -> DataFrame:
    """Return (``one``, ``other``) pairs that share an LSH band and whose estimated similarity reaches ``min_estimate``."""
    band_exprs = [
        f"xxhash64({band}, slice(signature, {band * HASHES_PER_BAND + 1}, {HASHES_PER_BAND}))"
        for band in range(BANDS)
    ]
    file_bands = distinct_files.select(
        "original",
        "signature",
        F.explode(F.expr(f"array({', '.join(band_exprs)})")).alias("band"),
    )
    shared_bands = (
        file_bands.groupBy("band").count().filter(F.col("count") > 1).select("band")
    )
    file_bands = materialize(
        skew_aware_join(
            file_bands, shared_bands, "band", "left_semi", F.col("original")
        ),
        "shared-bands",
    )

    pairs = expanding_join(
        file_bands.toDF("band", "one", "ones"),
        file_bands.toDF("band", "other", "others"),
        "band",
    )
    shared_hash_count = F.size(F.array_intersect("ones", "others"))
    is_candidate = (F.col("one") < F.col("other")) & (
        shared_hash_count >= min_estimate * BANDS * HASHES_PER_BAND
    )
    return pairs.filter(is_candidate).select("one", "other").distinct()


def _compute_jaccard_similarity(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each (``one``, ``other``) pair from their distinct line hashes."""
    candidate_files = candidates.select(
        F.explode(F.array("one", "other")).alias("file_path")
    ).distinct()
    line_sets = skew_aware_join(
        lines, candidate_files, "file_path", "left_semi", F.col("line_no")
    ).select("file_path", "line")
    line_sets = materialize(line_sets.distinct(), "line-sets")

    left_lines = skew_aware_join(
        line_sets.toDF("one", "line"), candidates, "one", spread_by=F.col("line")
    )
    intersections = (
        left_lines.join(line_sets.toDF("other", "line"), ["other", "line"])
        .groupBy("one", "other")
        .count()
    )
    set_sizes = line_sets.groupBy("file_path").count()
    pair_counts = intersections.join(set_sizes.toDF("one", "one_size"), "one").join(
        set_sizes.toDF("other", "other_size"), "other"
    )
    union_size = F.col("one_size") + F.col("other_size") - F.col("count")
    return pair_counts.select(
        "one", "other", (F.col("count") / union_size).alias("similarity")
    )
