"""Data profiling reports for the employee feed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import named
from feedgate.functions.dates import age_in_years
from feedgate.functions.text import empty_as_null
from feedgate.operators.employees import (
    get_records_with_landing_time,
    latest_by_arrival,
    get_valid_records,
    with_file_columns,
)
from feedgate.operators.quantiles import exact_median
from feedgate.storage import materialize

QUANTILE_ACCURACY = 1000
SKETCH_MERGERS = 64


def profile_columns(
    rows: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Profile each column by site: missing values, distinct values, lengths and the most frequent value.

    A column missing from a file's header counts as absent, not as blank.
    """
    presence_flags = F.array(
        *(F.array_contains("header_names", name) for name in columns)
    )
    enriched = with_file_columns(
        rows, files.withColumn("present", presence_flags), "site", "present"
    )
    cells = enriched.select(
        "site",
        "present",
        F.posexplode(F.array(*map(named, columns))).alias("index", "value"),
    )
    has_column = F.col("present")[F.col("index")]
    value_counts = cells.groupBy(
        "site",
        "index",
        has_column.alias("present"),
        F.when(has_column, empty_as_null(F.col("value"))).alias("value"),
    ).count()

    count, value = F.col("count"), F.col("value")
    profile = value_counts.groupBy("site", "index").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(~F.col("present"), count).otherwise(0)).alias("absent_rows"),
        F.sum(F.when(F.col("present") & value.isNull(), count).otherwise(0)).alias(
            "blank_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))).alias(
            "top"
        ),
    )
    return profile.select(
        "site",
        F.lit(list(columns))[F.col("index")].alias("column_name"),
        *profile.columns[2:-1],
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_count"),
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find values, such as placeholders, that make up more than ``min_share`` of a column's non-empty values.

    A frequent-items sketch finds them in one pass without shuffling the values. It has no false negatives,
    and overestimates a count by less than half of ``min_share`` of the column.
    """
    max_items_tracked = F.lit(math.ceil(8 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    cells = rows.select(
        F.posexplode(F.array(*map(named, columns))).alias("index", "value")
    ).filter(F.col("value") != "")
    # Aggregate in two stages so that no task has to merge the sketches of all input partitions.
    partial_sketches = cells.groupBy(
        "index", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGERS))
    ).agg(
        F.count("*").alias("filled"),
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("index").agg(
        F.sum("filled").alias("filled_values"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_values = merged_sketches.select(
        "*", F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k))
    )
    return top_values.filter(
        F.col("count") > min_share * F.col("filled_values")
    ).select(
        F.lit(list(columns))[F.col("index")].alias("column_name"),
        F.col("item").alias("frequent_value"),
        "filled_values",
        F.col("count").alias("approx_count"),
    )


def compute_salary_quantiles(
    rows: DataFrame, files: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate salary percentiles of each site's valid rows, with a relative rank error of at most 0.1%."""
    salaries = with_file_columns(get_valid_records(rows), files, "site").filter(
        F.abs("salary") < math.inf
    )
    site_quantiles = salaries.groupBy("site").agg(
        F.count("*").alias("salaries"),
        F.percentile_approx(
            "salary", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return site_quantiles.select(
        "site", "salaries", F.posexplode("quantiles").alias("index", "salary")
    ).select(
        "site",
        F.lit(list(percentiles))[F.col("index")].alias("percentile_no"),
        "salaries",
        "salary",
    )


def build_age_salary_report(
    rows: DataFrame, files: DataFrame, as_of: date
) -> DataFrame:
    """Report headcount and exact mean and median salary by site and 10-year age band, using each employee's latest record."""
    latest_record = latest_by_arrival("site", "date_of_birth", "salary").alias("last")
    deduplicated = (
        get_records_with_landing_time(rows, files, "site")
        .groupBy("employee_id")
        .agg(latest_record)
        .select("last.*")
    )
    age_band = (
        F.floor(age_in_years(F.col("date_of_birth"), F.lit(as_of)) / 10) * 10
    ).cast("int")
    employees = materialize(
        deduplicated.select("site", age_band.alias("age_band"), "salary"),
        "latest-records",
    )

    group_keys = ["site", "age_band"]
    totals = employees.groupBy(*group_keys).agg(
        F.count("*").alias("employees"),
        F.count("salary").alias("with_salary"),
        F.avg("salary").alias("mean_salary"),
    )
    medians = exact_median(employees, group_keys, "salary").withColumnRenamed(
        "median", "median_salary"
    )
    return totals.join(medians, group_keys, "left")
