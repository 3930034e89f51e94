"""Rank rows that pass all contract validations but are statistical outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.patterns import magnitude, value_pattern
from feedgate.operators.sequences import with_position_and_next
from feedgate.operators.skew import skew_aware_join
from feedgate.reports.vendor_rows import CLEAN, validate_rows
from feedgate.sources.deliveries import Deliveries
from feedgate.storage import materialize

QUANTILE_ACCURACY = 1000
# Salt buckets for ranking tied scores. Avoids skew, since a placeholder can give a third of the rows the same score.
TIE_CHUNKS = 64

_COLUMN_KEYS = ["contract_id", "position"]


def find_anomalous_rows(
    deliveries: Deliveries,
    contracts: Contracts,
    top: int | None = None,
    max_codes: int = 30,
) -> DataFrame:
    """Return valid but anomalous rows, ranked per contract and optionally limited to the ``top`` ranks.

    Each value is scored on the rarity of its pattern relative to its column and on its distance
    outside the column's typical range. Both are log-scaled, and a row's ``score`` is their sum
    across its values. ``rows_alike`` counts the rows that share the same most anomalous value,
    such as a placeholder. Columns with at most ``max_codes`` distinct values are treated as
    categorical and profiled by exact value instead of by pattern.
    """
    clean = validate_rows(deliveries, contracts).filter(F.col("destination") == CLEAN)
    rows = materialize(
        clean.select("file_path", "line_no", "contract_id", "values"), "clean-rows"
    )
    cells = rows.select(
        "file_path",
        "line_no",
        "contract_id",
        F.posexplode("values").alias("position", "value"),
    )
    cells = cells.withColumn("magnitude", magnitude(F.col("value")))

    ranges = materialize(_learn_ranges(cells, max_codes), "column-ranges")
    value = F.col("value")
    pattern = F.xxhash64(
        F.when(F.col("is_code"), value).otherwise(value_pattern(value))
    )
    cells = skew_aware_join(
        cells, ranges, _COLUMN_KEYS, spread_by=F.col("line_no")
    ).withColumn("pattern", pattern)
    rarity_scores = materialize(_learn_patterns(cells), "column-patterns")
    cells = skew_aware_join(
        cells, rarity_scores, [*_COLUMN_KEYS, "pattern"], spread_by=F.col("line_no")
    )

    excess = F.greatest(
        F.col("low") - F.col("magnitude"),
        F.col("magnitude") - F.col("high"),
        F.lit(0.0),
    )
    range_score = F.coalesce(
        4 * F.log1p(F.try_divide(excess, F.col("spread"))), F.lit(0.0)
    )
    reason = (
        F.when(range_score > F.col("rarity"), "out_of_range")
        .when(value.isNull(), "rarely_null")
        .otherwise("rare_pattern")
    )
    scored = cells.withColumns(
        {"score": range_score + F.col("rarity"), "reason": reason}
    ).filter(F.col("score") > 0)
    row_scores = scored.groupBy("contract_id", "file_path", "line_no").agg(
        F.round(F.sum("score"), 2).alias("score"),
        F.max(F.struct("score", "position", "value", "reason")).alias("worst"),
    )

    anomaly_key = F.xxhash64("contract_id", "worst.position", "worst.value")
    row_scores = materialize(
        row_scores.withColumn("odd_value", anomaly_key), "scored-rows"
    )
    anomaly_counts = row_scores.groupBy("odd_value").agg(
        F.count("*").alias("rows_alike")
    )
    with_counts = skew_aware_join(
        row_scores,
        materialize(anomaly_counts, "odd-values"),
        "odd_value",
        spread_by=F.col("line_no"),
    )

    chunk_keys = [
        (-F.col("score")).alias("by_score"),
        F.pmod(F.hash("file_path", "line_no"), F.lit(TIE_CHUNKS)).alias("tie"),
    ]
    with_sort_key = with_counts.withColumn(
        "order", F.struct(*chunk_keys, "file_path", "line_no")
    )
    ranked = with_position_and_next(
        with_sort_key, "contract_id", "order", F.struct(*chunk_keys)
    )
    return ranked.filter(
        F.lit(True) if top is None else F.col("position") <= top
    ).select(
        "contract_id",
        F.col("position").alias("rank"),
        "file_path",
        "line_no",
        "score",
        F.get(contracts.expected_headers(), "worst.position").alias("column_name"),
        F.col("worst.value").alias("unusual_value"),
        "worst.reason",
        "rows_alike",
    )


def _learn_ranges(cells: DataFrame, max_codes: int) -> DataFrame:
    """Flag categorical columns and compute the typical range of columns that are mostly numbers or dates.

    Columns that fill more than ``max_codes`` hash buckets cannot be categorical, so they skip the exact distinct count.
    """
    bucket = F.when(
        F.col("value").isNotNull(),
        F.pmod(F.xxhash64("value"), F.lit(4 * (max_codes + 1))),
    )
    stats = cells.groupBy(*_COLUMN_KEYS).agg(
        (F.size(F.collect_set(bucket)) <= max_codes).alias("may_be_code"),
        (2 * F.count("magnitude") > F.count("value")).alias("is_measure"),
        F.percentile_approx("magnitude", [0.05, 0.95], QUANTILE_ACCURACY).alias(
            "bounds"
        ),
    )
    stats = materialize(stats, "column-summaries")
    candidates = skew_aware_join(
        cells,
        stats.filter("may_be_code").select(*_COLUMN_KEYS),
        _COLUMN_KEYS,
        "left_semi",
        F.col("line_no"),
    )
    categorical_flags = candidates.groupBy(*_COLUMN_KEYS).agg(
        (F.count_distinct("value") <= max_codes).alias("is_code")
    )
    stats = stats.join(categorical_flags, _COLUMN_KEYS, "left").fillna(
        {"is_code": False}
    )
    low, high = (
        F.when(F.col("is_measure"), F.get("bounds", index)) for index in (0, 1)
    )
    spread = high - low
    return stats.select(
        *_COLUMN_KEYS,
        "is_code",
        (low - spread / 2).alias("low"),
        (high + spread / 2).alias("high"),
        spread.alias("spread"),
    )


def _learn_patterns(cells: DataFrame) -> DataFrame:
    """Compute each pattern's rarity: how far its surprisal exceeds its column's mean surprisal plus one."""
    count = F.col("count")
    pattern_counts = cells.groupBy(*_COLUMN_KEYS, "pattern").count()
    baselines = pattern_counts.groupBy(*_COLUMN_KEYS).agg(
        (F.sum(count * F.log(count)) / F.sum(count)).alias("usual")
    )
    rarity = F.greatest(F.col("usual") - F.log(count) - 1, F.lit(0.0))
    return pattern_counts.join(baselines, _COLUMN_KEYS).select(
        *_COLUMN_KEYS, "pattern", rarity.alias("rarity")
    )
