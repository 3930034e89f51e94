"""Predict column names from column values for deliveries with incorrect headers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.patterns import magnitude, value_pattern
from feedgate.operators.gate import headers_match_contract, get_routed_readable_files
from feedgate.operators.skew import skew_aware_join
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import read_rows_by_header
from feedgate.storage import materialize

# Hash features into a fixed number of buckets to bound the model size regardless of the input.
FEATURE_BUCKETS = 1 << 14
SMOOTHING = 1e-3

_COLUMN_KEYS = ["file_path", "position"]


def predict_column_names(
    deliveries: Deliveries, contracts: Contracts, train_before: date
) -> DataFrame:
    """Return ``predicted_name`` and ``confidence`` per column for files landed on or after ``train_before``.

    Trains one naive Bayes model per contract on earlier files whose headers match the contract.
    Predictions do not use the target file's header or column order.
    """
    is_training = F.to_date("landed_at") < F.lit(train_before)
    files = get_routed_readable_files(deliveries.files, contracts).filter(
        ~is_training | headers_match_contract(contracts)
    )
    features = _column_features(read_rows_by_header(deliveries, files, ["file_path"]))
    labeled = features.join(files, "file_path").select(
        *features.columns,
        "contract_id",
        F.get("header", "position").alias("header_name"),
        is_training.alias("train"),
    )
    labeled = materialize(labeled, "column-features")

    training = labeled.filter("train")
    weight_sum = F.sum("weight")
    name_window = Window.partitionBy("contract_id", "name")
    model = training.groupBy(
        "contract_id", F.col("header_name").alias("name"), "feature"
    ).agg(weight_sum.alias("weight"))
    # Log-likelihood relative to a feature unseen for this name, so only matching features need to be joined.
    log_ratio = F.log1p(
        F.col("weight") / (weight_sum.over(name_window) * SMOOTHING)
    ).alias("evidence")
    model = materialize(
        model.select("contract_id", "name", "feature", log_ratio), "column-model"
    )

    joined = skew_aware_join(
        labeled.filter("NOT train"),
        model,
        ["contract_id", "feature"],
        "left",
        F.col("file_path"),
    )
    group_keys = [*_COLUMN_KEYS, "contract_id", "header_name"]
    scores = joined.groupBy(*group_keys, "name").agg(
        F.exp(F.sum(F.col("weight") * F.col("evidence"))).alias("odds")
    )
    expected_headers = contracts.expected_headers()
    odds = F.col("odds")
    predictions = scores.groupBy(*group_keys).agg(
        F.max(
            F.when(odds.isNotNull(), F.struct(F.round(odds, 6).alias("odds"), "name"))
        ).alias("best"),
        (
            F.coalesce(F.sum(odds), F.lit(0)) + F.size(expected_headers) - F.count(odds)
        ).alias("all_odds"),
    )
    return skew_aware_join(
        predictions,
        model.select("contract_id").distinct(),
        "contract_id",
        "left_semi",
        F.col("file_path"),
    ).select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        "contract_id",
        "header_name",
        F.coalesce("best.name", F.array_min(expected_headers)).alias("predicted_name"),
        F.round(
            F.least(
                F.coalesce("best.odds", F.lit(1.0)) / F.col("all_odds"), F.lit(1.0)
            ),
            4,
        ).alias("confidence"),
    )


def _column_features(rows: DataFrame) -> DataFrame:
    """Extract ``feature`` and ``weight`` per file and column. Weights sum to 1 for each feature type.

    The feature types are value pattern, pattern and length, pattern and first character, and the
    column's rank by mean magnitude among the file's columns with the same dominant pattern.
    The rank distinguishes gross from net pay, or a start date from an end date.
    """
    cells = rows.select("file_path", F.posexplode("values").alias("position", "value"))
    # Masking is cheap and reduces cardinality, so the pattern expressions run on far fewer values.
    # Sum magnitudes as integers so the total does not depend on aggregation order.
    masked = F.mask("value", F.lit("a"), F.lit("a"), F.lit("9")).alias("masked")
    mask_stats = cells.groupBy(
        *_COLUMN_KEYS, masked, F.least(F.ascii("value"), F.lit(128)).alias("initial")
    ).agg(
        F.count("*").alias("count"),
        F.sum((magnitude(F.col("value")) * 1000).cast("bigint")).alias("total"),
    )
    value_stats = mask_stats.groupBy(
        *_COLUMN_KEYS,
        F.pmod(F.hash(value_pattern(F.col("masked"))), F.lit(FEATURE_BUCKETS)).alias(
            "pattern"
        ),
        F.least(F.length("masked"), F.lit(32)).alias("length"),
        "initial",
    ).agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    value_stats = materialize(value_stats, "value-kinds")

    relative_frequency = F.col("count") / F.sum("count").over(
        Window.partitionBy(*_COLUMN_KEYS)
    )
    buckets = [
        _feature_bucket(0, "pattern"),
        _feature_bucket(1, "pattern", "length"),
        _feature_bucket(2, "pattern", "initial"),
    ]
    value_features = value_stats.withColumn("weight", relative_frequency).select(
        *_COLUMN_KEYS, F.explode(F.array(*buckets)).alias("feature"), "weight"
    )

    pattern_stats = (
        value_stats.dropna(subset="total")
        .groupBy(*_COLUMN_KEYS, "pattern")
        .agg(
            F.sum("count").alias("count"),
            (F.sum("total") / F.sum("count")).alias("mean"),
        )
    )
    dominant_patterns = (
        pattern_stats.groupBy(*_COLUMN_KEYS)
        .agg(F.max(F.struct("count", "pattern", "mean")).alias("main"))
        .select(*_COLUMN_KEYS, "main.*")
    )
    rank = F.rank().over(Window.partitionBy("file_path", "pattern").orderBy("mean"))
    rank_features = dominant_patterns.select(
        *_COLUMN_KEYS,
        _feature_bucket(3, "pattern", rank).alias("feature"),
        F.lit(1.0).alias("weight"),
    )
    return value_features.unionByName(rank_features)


def _feature_bucket(feature_type: int, *columns: Column | str) -> Column:
    return F.pmod(F.hash(F.lit(feature_type), *columns), F.lit(FEATURE_BUCKETS))
