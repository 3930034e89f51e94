"""Data quality reports for the employee feed: by file, by day, by value and by employee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.feeds import EMPLOYEE_FEED
from feedgate.functions.columns import matching_labels, with_pushdown_barrier
from feedgate.functions.dates import age_in_years, parse_date, seconds_between
from feedgate.functions.text import to_number, value_shape
from feedgate.operators.employees import (
    is_birth_date_invalid,
    is_name_invalid,
    has_invalid_name_characters,
    counts_by_file,
    with_file_columns,
    filter_rows_with_id,
)
from feedgate.operators.skew import skew_aware_join
from feedgate.storage import materialize

MAX_PLAUSIBLE_AGE = 100


def summarize_quality_by_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's validation counts and ``pass_rate``, which is null for a file without rows."""
    file_counts = files.select("file_path", "site").join(
        counts_by_file(rows), "file_path", "left"
    )
    return file_counts.withColumn(
        "pass_rate", F.col("valid_rows") / F.col("row_count")
    ).fillna(0, ["row_count", "blank_names", "bad_names", "bad_dates", "valid_rows"])


def compute_reject_rate_trend(
    rows: DataFrame, files: DataFrame, baseline_days: int = 7, alert_factor: int = 2
) -> DataFrame:
    """Compute each site's daily reject rate, with an ``alert`` above ``alert_factor`` times its rolling baseline."""
    daily_counts = (
        counts_by_file(rows)
        .join(files, "file_path")
        .groupBy("site", F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("row_count") - F.col("valid_rows")).alias("rejected_rows"),
        )
    )
    baseline_window = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("landing_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rejected = F.col("rejected_rows")
    total = F.col("row_count")
    baseline_rejected = F.sum(rejected).over(baseline_window)
    baseline_total = F.sum(total).over(baseline_window)
    # Cross-multiply to compare the rates exactly, using decimals so the products cannot overflow.
    decimal_type = "decimal(18,0)"
    alert = (
        rejected.cast(decimal_type) * baseline_total
        > baseline_rejected.cast(decimal_type) * total * alert_factor
    )
    return daily_counts.select(
        "*",
        (rejected / total).alias("reject_rate"),
        (baseline_rejected / baseline_total).alias("baseline_rate"),
        F.coalesce(alert, F.lit(False)).alias("alert"),
    )


def summarize_rejected_patterns(rows: DataFrame) -> DataFrame:
    """Group rejected names and birth dates by character pattern to show which formats are actually in use."""
    rejected = rows.select(
        "file_path",
        F.when(has_invalid_name_characters(), F.col("emp_name")).alias("emp_name"),
        F.when(is_birth_date_invalid(), F.col("dob")).alias("dob"),
    )
    values = rejected.unpivot("file_path", ["emp_name", "dob"], "column_name", "value")
    return (
        values.filter(F.col("value") != "")
        .groupBy("column_name", value_shape(F.col("value")).alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_path").alias("files"),
            F.min("value").alias("example"),
        )
    )


def find_silent_defects(rows: DataFrame, as_of: date) -> DataFrame:
    """Find rows that pass validation but reach the curated table with missing or implausible values."""
    parsed = rows.filter(EMPLOYEE_FEED.is_valid()).withColumns(
        {"birth": parse_date(F.col("dob")), "amount": to_number(F.col("salary"))}
    )
    defect_checks = [
        ("no_id", F.col("emp_id").isNull() | (F.trim("emp_id") == "")),
        ("spaces_name", F.trim("emp_name") == ""),
        ("future_birth", F.col("birth") > F.lit(as_of)),
        ("over_100", age_in_years(F.col("birth"), F.lit(as_of)) > MAX_PLAUSIBLE_AGE),
        ("salary_lost", (F.col("salary") != "") & F.col("amount").isNull()),
        ("salary_negative", F.col("amount") < 0),
    ]
    labelled = with_pushdown_barrier(parsed, "defects", matching_labels(defect_checks))
    return labelled.filter(F.size("defects") > 0).select(
        "file_path", "line_no", "defects"
    )


def repair_birth_dates(rows: DataFrame) -> DataFrame:
    """Reparse rejected birth dates, returning the repaired date and the parsing ``method``.

    When a value could be day-first or month-first, the order is a majority vote of its file's unambiguous values.
    """
    trimmed_dob = F.regexp_replace(F.trim("dob"), r" 00:00:00\z", "")
    delimited_dob = F.regexp_replace(trimmed_dob, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    is_parseable = delimited_dob.rlike(
        r"^(\d{4}([-/])\d\d?\2\d\d?|\d\d?([-/])\d\d?\3\d{4})\z"
    )
    rejected = rows.filter((F.col("dob") != "") & is_birth_date_invalid()).select(
        "file_path", "line_no", "dob"
    )
    split_dates = with_pushdown_barrier(
        rejected, "parts", F.when(is_parseable, F.split(delimited_dob, "[-/]"))
    )

    first, second, third = (F.get("parts", index) for index in range(3))
    is_year_first = F.length(first) == 4
    first_is_day = first.cast("int") > 12
    second_is_day = second.cast("int") > 12
    net_votes = F.sum(second_is_day.cast("int") - first_is_day.cast("int")).alias(
        "month_first_votes"
    )
    month_first_files = (
        split_dates.filter(~is_year_first)
        .groupBy("file_path")
        .agg(net_votes)
        .filter(F.col("month_first_votes") > 0)
    )
    month_first_files = materialize(month_first_files, "month-first-files")

    is_month_first = ~first_is_day & (
        second_is_day | F.col("month_first_votes").isNotNull()
    )
    method = (
        F.when(is_year_first, "year_first")
        .when(is_month_first, "month_first")
        .otherwise("day_first")
    )
    iso_parts = (
        F.when(is_year_first, F.array(first, second, third))
        .when(is_month_first, F.array(third, first, second))
        .otherwise(F.array(third, second, first))
    )
    repaired_dob = F.when(
        F.col("parts").isNotNull(), F.array_join(iso_parts, "-").try_cast("date")
    )
    return (
        skew_aware_join(
            split_dates, month_first_files, "file_path", "left", F.col("line_no")
        )
        .withColumn("repaired_dob", repaired_dob)
        .select(
            *rejected.columns,
            "repaired_dob",
            F.when(F.isnull("repaired_dob"), "none").otherwise(method).alias("method"),
        )
    )


def analyze_reject_recovery(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Report whether and how soon a valid row followed each employee's first rejected row."""
    validated = with_file_columns(
        filter_rows_with_id(rows), files, "landed_at"
    ).withColumn("valid", EMPLOYEE_FEED.is_valid())
    is_valid = F.col("valid")
    landed_at = F.col("landed_at")
    id_stats = validated.groupBy("emp_id").agg(
        F.count_if(~is_valid).alias("rejected_rows"),
        F.min(F.when(~is_valid, landed_at)).alias("first_rejected_at"),
        F.bool_or(is_valid).alias("ever_valid"),
    )
    rejected_ids = materialize(
        id_stats.filter(F.col("rejected_rows") > 0), "rejected-ids"
    )
    joined = skew_aware_join(
        validated,
        rejected_ids.select("emp_id", "first_rejected_at"),
        "emp_id",
        spread_by=F.col("line_no"),
    )
    recovered_ids = (
        joined.filter(is_valid & (landed_at > F.col("first_rejected_at")))
        .groupBy("emp_id")
        .agg(F.min(landed_at).alias("recovered_at"))
    )
    return rejected_ids.join(recovered_ids, "emp_id", "left").select(
        "emp_id",
        "rejected_rows",
        "first_rejected_at",
        "recovered_at",
        seconds_between(F.col("first_rejected_at"), F.col("recovered_at")).alias(
            "seconds_to_recover"
        ),
        "ever_valid",
    )


def sample_rejected(
    rows: DataFrame, files: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` rejected rows, drawn uniformly per site and ``fault``.

    Rows are ranked by a hash of their file path and line number, so the sample does not depend on input order
    or partitioning. Spark limits each partition to ``size`` rows per group before the shuffle.
    """
    rejected = rows.filter(~EMPLOYEE_FEED.is_valid()).select(
        "file_path", "line_no", "emp_name", "dob", _failure_type().alias("fault")
    )
    enriched = with_file_columns(rejected, files, "site")
    stratum_keys = ["site", "fault"]
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "file_path", "line_no"), "file_path", "line_no"
    )
    sampled = enriched.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= size
    )
    totals = enriched.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_rows"))
    return sampled.join(totals, stratum_keys).select(
        "file_path", "line_no", *stratum_keys, "emp_name", "dob", "stratum_rows"
    )


def _failure_type() -> Column:
    return F.when(
        is_name_invalid(), F.when(is_birth_date_invalid(), "both").otherwise("name")
    ).otherwise("date")
