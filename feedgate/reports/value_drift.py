"""Measure weekly distribution drift in each vendor column against a baseline of all earlier deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.contracts import Contracts
from feedgate.operators.gate import get_accepted_files
from feedgate.operators.skew import skew_aware_join
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import read_rows_by_contract
from feedgate.storage import materialize

NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"
MIN_NUMBER_PERCENT = 90
MIN_CATEGORY_PERCENT = 1
RANGES_PER_COLUMN = 256
# Each week in a sort widens the rows with running totals, so long histories are batched by quarter.
WEEKS_PER_SORT = 13

_COLUMN_KEYS = ["contract_id", "position"]
_WEEK_KEYS = [*_COLUMN_KEYS, "week_start"]


def compute_value_drift(deliveries: Deliveries, contracts: Contracts) -> DataFrame:
    """Return the drift for each contract, column and week that has values and a non-empty baseline.

    For predominantly numeric columns, ``distance`` is the Kolmogorov-Smirnov distance between the week and its
    baseline. Other columns use the total variation distance, pooling values under 1% of the baseline.
    Date columns and nulls are excluded. Rows are pre-aggregated to counts per value and week.
    """
    files = get_accepted_files(deliveries.files, contracts).withColumn(
        "week_start", F.trunc(F.to_date("landed_at"), "week")
    )
    rows = read_rows_by_contract(deliveries, files, contracts, ["week_start"])
    # Identify columns by position until the end to avoid storing the name with every value.
    column_name = F.get(contracts.expected_headers(), F.col("position"))
    cells = rows.select(
        "contract_id", "week_start", F.posexplode("values").alias("position", "value")
    )
    cells = cells.filter(
        F.isnotnull("value")
        & ~F.array_contains(contracts.date_column_names(), column_name)
    )
    counts = materialize(cells.groupBy(*_WEEK_KEYS, "value").count(), "value-counts")

    is_number = F.col("value").rlike(NUMBER_PATTERN)
    count = F.col("count")
    weeks = counts.groupBy(*_WEEK_KEYS).agg(
        F.sum(count).alias("all"),
        F.sum(F.when(is_number, count).otherwise(0)).alias("numbers"),
    )
    by_column = Window.partitionBy(*_COLUMN_KEYS)
    is_numeric_column = 100 * F.sum("numbers").over(
        by_column
    ) >= MIN_NUMBER_PERCENT * F.sum("all").over(by_column)
    weeks = weeks.withColumn(
        "kind", F.when(is_numeric_column, "number").otherwise("category")
    )
    weeks = weeks.withColumn(
        "week_values",
        F.when(F.col("kind") == "number", F.col("numbers")).otherwise(F.col("all")),
    )
    weeks = weeks.withColumn(
        "baseline_values",
        _sum_preceding(F.col("week_values"), by_column.orderBy("week_start")),
    )
    weeks = weeks.filter("week_values > 0").withColumns(
        {
            "week_no": F.row_number().over(by_column.orderBy("week_start")) - 1,
            "week_count": F.count("*").over(by_column),
        }
    )
    weeks = materialize(weeks.drop("all", "numbers"), "column-weeks")

    def get_counts_for_kind(kind: str, *extra_columns: str) -> DataFrame:
        matching_weeks = weeks.filter(F.col("kind") == kind).select(
            *_WEEK_KEYS, *extra_columns
        )
        return skew_aware_join(
            counts, matching_weeks, _WEEK_KEYS, spread_by=F.col("value")
        )

    is_first_occurrence = (
        F.array_position(contracts.expected_headers(), column_name)
        == F.col("position") + 1
    )
    comparable_weeks = weeks.filter("baseline_values > 0").filter(is_first_occurrence)
    numeric_counts = (
        get_counts_for_kind("number", "week_no", "week_count")
        .filter(is_number)
        .drop("week_start")
    )
    numeric_counts = numeric_counts.withColumn(
        "value", F.col("value").cast("double") + 0.0
    )
    distances = _compute_ks_distances(numeric_counts, weeks).union(
        _compute_total_variation_distances(
            get_counts_for_kind("category", "week_values"), comparable_weeks
        )
    )
    drift = (
        comparable_weeks.join(distances, _WEEK_KEYS, "left")
        .fillna({"distance": 0.0})
        .withColumn("column_name", column_name)
    )
    return drift.select(
        "contract_id",
        "column_name",
        "week_start",
        "kind",
        "week_values",
        "baseline_values",
        "distance",
    )


def _sum_preceding(amount: Column, window) -> Column:
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _compute_week_and_baseline_counts(counts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return each value's ``in_week`` and ``in_baseline`` counts for every week from its first occurrence."""
    history = counts.groupBy(*_COLUMN_KEYS, "value").agg(
        F.collect_list(F.struct("week_start", "count")).alias("history")
    )
    calendar = weeks.groupBy(*_COLUMN_KEYS).agg(
        F.collect_list(F.struct("week_start", "week_values", "baseline_values")).alias(
            "weeks"
        )
    )
    value_weeks = skew_aware_join(
        history,
        materialize(calendar, "calendars"),
        _COLUMN_KEYS,
        spread_by=F.col("value"),
    )
    value_weeks = value_weeks.select(
        *_COLUMN_KEYS, "value", "history", F.inline("weeks")
    )

    def sum_counts(predicate) -> Column:
        matching = F.filter(
            "history", lambda entry: predicate(entry["week_start"], F.col("week_start"))
        )
        return F.aggregate(
            matching["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    totals = value_weeks.withColumns(
        {
            "in_week": sum_counts(lambda a, b: a == b),
            "in_baseline": sum_counts(lambda a, b: a < b),
        }
    )
    return totals.filter("in_week + in_baseline > 0").drop("history")


def _proportion_difference(in_week: Column, in_baseline: Column) -> Column:
    """Return the week's proportion minus the baseline's, or null if the week has no baseline."""
    return in_week / F.col("week_values") - F.try_divide(
        in_baseline, F.col("baseline_values")
    )


def _compute_total_variation_distances(
    counts: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Compute the total variation distance between each week and its baseline, pooling rare values.

    Both distributions sum to one, so the pooled difference is the negated sum of the common values' differences.
    A value can only reach the threshold in a baseline if it does so in at least one week, which limits the
    candidates to 100 per column and week regardless of row count.
    """
    frequent = counts.filter(
        100 * F.col("count") >= MIN_CATEGORY_PERCENT * F.col("week_values")
    )
    frequent = materialize(
        frequent.select(*_COLUMN_KEYS, "value").distinct(), "frequent-values"
    )
    weekly_counts = _compute_week_and_baseline_counts(
        skew_aware_join(
            counts, frequent, frequent.columns, "left_semi", F.col("week_start")
        ),
        weeks,
    )
    common = weekly_counts.filter(
        100 * F.col("in_baseline") >= MIN_CATEGORY_PERCENT * F.col("baseline_values")
    )
    diff = _proportion_difference(F.col("in_week"), F.col("in_baseline"))
    return common.groupBy(*_WEEK_KEYS).agg(
        ((F.sum(F.abs(diff)) + F.abs(F.sum(diff))) / 2).alias("distance")
    )


def _compute_ks_distances(counts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each week and its baseline.

    The CDF difference only increases at the week's own values, so its maximum is at one of them and its minimum
    is just below one. Cumulative counts are computed within quantile buckets, then across buckets.
    """
    cumulative = _with_cumulative_counts(
        _with_quantile_range(counts), "value", "range"
    ).drop("week_count")
    cumulative = skew_aware_join(
        cumulative, weeks, [*_COLUMN_KEYS, "week_no"], spread_by=F.col("range")
    )
    exclusive_diff = _proportion_difference(
        F.col("week_below"), F.col("baseline_below")
    )
    inclusive_diff = _proportion_difference(
        F.col("week_up_to"), F.col("baseline_up_to")
    )
    bucket_stats = cumulative.groupBy(*weeks.columns, "range").agg(
        F.min(exclusive_diff).alias("low"),
        F.max(inclusive_diff).alias("high"),
        F.sum("count").alias("count"),
    )
    max_diff = F.greatest(
        F.abs(exclusive_diff + F.col("low")), F.abs(exclusive_diff + F.col("high"))
    )
    return (
        _with_cumulative_counts(bucket_stats, "range")
        .groupBy(*_WEEK_KEYS)
        .agg(F.max(max_diff).alias("distance"))
    )


def _with_quantile_range(counts: DataFrame) -> DataFrame:
    """Add each value's quantile bucket as ``range``, using binary search over its column's quantiles.

    The buckets only distribute the work; their boundaries do not affect the result.
    """
    probabilities = [i / RANGES_PER_COLUMN for i in range(1, RANGES_PER_COLUMN)]
    splits = counts.groupBy(*_COLUMN_KEYS).agg(
        F.array_distinct(F.percentile_approx("value", probabilities, 1000)).alias(
            "cuts"
        )
    )
    bucketed = skew_aware_join(
        counts,
        materialize(splits, "range-cuts"),
        _COLUMN_KEYS,
        spread_by=F.col("value"),
    )
    bucketed = bucketed.withColumn("range", F.lit(0))
    for power in reversed(range(len(probabilities).bit_length())):
        candidate = F.col("range") + 2**power
        at_or_above_split = F.try_element_at("cuts", candidate) <= F.col("value")
        bucketed = bucketed.withColumn(
            "range", F.when(at_or_above_split, candidate).otherwise(F.col("range"))
        )
    return bucketed.drop("cuts")


def _with_cumulative_counts(
    counts: DataFrame, order_by: str, *partition_by: str
) -> DataFrame:
    """Add exclusive and inclusive cumulative counts for each row's week and baseline, ordered by ``order_by``.

    Each sort covers a span of ``WEEKS_PER_SORT`` weeks. A row counts toward its own span and is replicated
    into later spans as part of their baseline.
    """
    week_offset = F.col("week_no") - F.col("span") * WEEKS_PER_SORT
    span_keys = [*_COLUMN_KEYS, *partition_by, "span"]
    first_span, last_span = (
        (week / WEEKS_PER_SORT).cast("int")
        for week in (F.col("week_no"), F.col("week_count") - 1)
    )
    rows = counts.withColumn("span", F.explode(F.sequence(first_span, last_span)))
    # Sort while the rows are still narrow, before adding a column per week.
    rows = rows.repartition(*span_keys).sortWithinPartitions(*span_keys, order_by)

    prior_counts = {
        f"before_{n}": F.when(week_offset < n, F.col("count")).otherwise(0)
        for n in range(WEEKS_PER_SORT + 1)
    }
    window = Window.partitionBy(*span_keys).orderBy(order_by)
    frames = {
        "up_to": window,
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
    }
    totals = {
        name: F.array(*(F.sum(count).over(frame) for count in prior_counts))
        for name, frame in frames.items()
    }
    rows = rows.withColumns(prior_counts).withColumns(totals).filter(week_offset >= 0)

    baseline_counts = {name: F.get(name, week_offset) for name in frames}
    week_counts = {
        name: F.get(name, week_offset + 1) - baseline_counts[name] for name in frames
    }
    return rows.select(
        *counts.columns,
        week_counts["up_to"].alias("week_up_to"),
        baseline_counts["up_to"].alias("baseline_up_to"),
        (week_counts["up_to"] - week_counts["tied"]).alias("week_below"),
        (baseline_counts["up_to"] - baseline_counts["tied"]).alias("baseline_below"),
    )
