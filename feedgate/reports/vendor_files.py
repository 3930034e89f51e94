"""File-level reports on routing, naming, existence, headers, storage and intake outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.functions.columns import with_pushdown_barrier
from feedgate.operators import gate
from feedgate.operators.skew import skew_aware_join


def describe_routing(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Return each file's contract and number of matching contracts, with an error if none match."""
    matched = with_pushdown_barrier(
        files.select("file_path"), "matches", contracts.all_matches(gate.file_name())
    )
    return matched.withColumn("contract_id", F.get("matches", 0)).select(
        "file_path",
        gate.file_name().alias("file_name"),
        "contract_id",
        F.size("matches").alias("matching_contracts"),
        gate.check_routed().alias("error"),
    )


def check_requested_names(requests: DataFrame, contracts: Contracts) -> DataFrame:
    """Check each request's file name against the contract specified by the caller."""
    return requests.dropna(subset="contract_id").select(
        "request_id",
        "file_path",
        "contract_id",
        gate.name_matches_contract(contracts).alias("name_ok"),
        gate.check_name(contracts).alias("error"),
    )


def reconcile_requests(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify every listed or requested path as ``present``, ``missing`` or ``unrequested``."""
    request_stats = requests.groupBy("file_path").agg(
        F.count_distinct("request_id").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    paths = request_stats.join(
        files.select("file_path", "landed_at"), "file_path", "full"
    )
    status = (
        F.when(~F.col("exists"), "missing")
        .when(F.col("requests").isNull(), "unrequested")
        .otherwise("present")
    )
    return paths.withColumn("exists", F.col("landed_at").isNotNull()).select(
        "file_path",
        status.alias("status"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
        "first_requested_at",
        "landed_at",
        gate.check_exists().alias("error"),
    )


def find_header_differences(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Report missing, unexpected and reordered headers for each readable file that has a contract."""
    compared = gate.get_routed_readable_files(files, contracts).withColumns(
        {
            "missing_headers": gate.missing_headers(contracts),
            "unexpected_headers": gate.unexpected_headers(contracts),
        }
    )
    has_same_names = F.size("missing_headers") + F.size("unexpected_headers") == 0
    is_reordered = has_same_names & (F.col("header") != contracts.expected_headers())
    return compared.select(
        "file_path",
        "contract_id",
        "missing_headers",
        "unexpected_headers",
        is_reordered.alias("reordered"),
    )


def audit_storage(files: DataFrame, contracts: Contracts) -> DataFrame:
    """Report the emptiness, readability and compression checks independently for every file."""
    compression_error = gate.check_compression(contracts).alias("compression_error")
    return gate.route_files(files, contracts).select(
        "file_path", "contract_id", "is_empty", "readable", compression_error
    )


def summarize_intake_outcomes(
    files: DataFrame, requests: DataFrame, contracts: Contracts
) -> DataFrame:
    """Count requests, files and retries by day and outcome. ``requests`` must already be deduplicated.

    Every request for a path counts as a retry, except for one on its earliest request date.
    """
    daily_counts = requests.groupBy(
        "file_path", F.to_date("requested_at").alias("request_date")
    ).count()
    # The array holds at most one entry per calendar day, regardless of how often the path was requested.
    days = F.sort_array(F.collect_list(F.struct("request_date", "count"))).alias("days")
    paths = daily_counts.groupBy("file_path").agg(days).join(files, "file_path", "left")
    validated = gate.validate_files(gate.mark_missing_files(paths), contracts)
    daily_outcomes = validated.select(
        "outcome", F.posexplode("days").alias("day_no", "day")
    )
    return daily_outcomes.groupBy("day.request_date", "outcome").agg(
        F.sum("day.count").alias("requests"),
        F.count("*").alias("files"),
        (F.sum("day.count") - F.count_if(F.col("day_no") == 0)).alias("retries"),
    )


def get_request_outcomes(
    files: DataFrame, requests: DataFrame, contracts: Contracts
) -> DataFrame:
    """Return the file validation outcome for each request, given a manifest of all existing files."""
    requested_paths = requests.select("request_id", "file_path")
    requested_files = skew_aware_join(
        requested_paths, files, "file_path", "left", F.col("request_id")
    )
    return gate.validate_files(gate.mark_missing_files(requested_files), contracts)
