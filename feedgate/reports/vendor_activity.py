"""Vendor performance reports: acceptance rates, missed deliveries and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.operators.gate import get_accepted_files, passes_file_checks, route_files
from feedgate.operators.row_checks import RowChecks
from feedgate.sources.deliveries import Deliveries, has_header
from feedgate.sources.rows import read_rows_by_contract


def build_scorecard(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Count accepted files per contract and, among those, incomplete rows and files with duplicates."""
    file_stats = (
        route_files(deliveries.files, contracts)
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("files"),
            F.count_if(passes_file_checks(contracts)).alias("accepted_files"),
        )
    )
    rows = read_rows_by_contract(
        deliveries,
        get_accepted_files(deliveries.files, contracts),
        contracts,
        ["file_path"],
    )
    row_stats = (
        RowChecks(contracts)
        .summarize_files(rows)
        .groupBy("contract_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            F.count_if("duplicate_rows").alias("duplicate_row_files"),
            F.count_if("duplicate_keys").alias("duplicate_key_files"),
        )
    )
    scorecard = (
        contracts.id_table(file_stats.sparkSession)
        .join(file_stats, "contract_id", "left")
        .join(row_stats, "contract_id", "left")
    )
    acceptance_rate = F.try_divide("accepted_files", "files").alias("acceptance_rate")
    return scorecard.fillna(0).select(
        *file_stats.columns, acceptance_rate, *row_stats.columns[1:]
    )


def find_missing_delivery_days(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Find dates with no delivery on days of the week when the vendor delivers at least half the time.

    Files are first deduplicated by contract and date, so later work scales with the date range, not the file count.
    """
    days = (
        route_files(files, contracts)
        .select("contract_id", F.to_date("landed_at").alias("day"))
        .distinct()
    )
    date_range = days.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    delivered = (
        days.dropna()
        .groupBy("contract_id")
        .agg(F.collect_set("day").alias("days"), date_range.alias("span"))
    )
    calendar = delivered.select(
        "contract_id", "days", F.explode("span").alias("missing_date")
    ).select(
        "contract_id",
        "missing_date",
        F.when(
            F.array_contains("days", F.col("missing_date")), F.col("missing_date")
        ).alias("sent"),
    )
    by_weekday = Window.partitionBy("contract_id", F.dayofweek("missing_date"))
    lookback, lookahead = (
        Window.partitionBy("contract_id").orderBy(order("missing_date"))
        for order in (F.asc, F.desc)
    )
    flagged = calendar.select(
        "*",
        (2 * F.count("sent").over(by_weekday) >= F.count("*").over(by_weekday)).alias(
            "usual"
        ),
        F.max("sent").over(lookback).alias("last_delivery_date"),
        F.min("sent").over(lookahead).alias("next_delivery_date"),
    )
    return flagged.filter("usual AND sent IS NULL").drop("usual", "sent")


def detect_volume_anomalies(
    deliveries: Deliveries,
    contracts: Contracts,
    history_days: int = 14,
    min_history: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Compare each contract's row count per landing date with the rolling median of its recent delivery days."""
    files = route_files(deliveries.files, contracts).dropna(subset="contract_id")
    daily_counts = (
        files.join(deliveries.row_counts(), "file_path", "left")
        .groupBy("contract_id", F.to_date("landed_at").alias("landing_date"))
        .agg(F.sum(F.when(has_header(), F.col("row_count"))).alias("row_count"))
        .fillna(0, ["row_count"])
    )
    lookback = (
        Window.partitionBy("contract_id")
        .orderBy(F.unix_date("landing_date"))
        .rangeBetween(-history_days, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    median = F.when(
        F.count("*").over(lookback) >= min_history,
        F.percentile(row_count, 0.5).over(lookback),
    )
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count > factor * baseline, "surge")
        .when(factor * row_count < baseline, "drop")
    )
    return daily_counts.withColumn("usual_rows", median).withColumn(
        "verdict", status.otherwise("normal")
    )
