"""Identity resolution across all employee files, finding conflicts and duplicates that per-file checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.text import comparable_address, normalize_name
from feedgate.operators.components import connected_components
from feedgate.operators.employees import get_valid_records, filter_rows_with_id
from feedgate.operators.skew import expanding_join, skew_aware_join
from feedgate.storage import materialize

PLACEHOLDER_THRESHOLD = 20


def find_conflicting_records(rows: DataFrame) -> DataFrame:
    """Find employee ids whose valid rows have more than one name or birth date."""
    records = get_valid_records(filter_rows_with_id(rows)).withColumn(
        "name", normalize_name(F.col("employee_name"))
    )
    id_stats = records.groupBy(F.col("employee_id").alias("emp_id")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("files"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_distinct("date_of_birth").alias("distinct_births"),
        F.min("date_of_birth").alias("earliest_birth"),
        F.max("date_of_birth").alias("latest_birth"),
    )
    return id_stats.filter("distinct_names > 1 OR distinct_births > 1")


def find_shared_emails(rows: DataFrame) -> DataFrame:
    """Find email addresses used by more than one employee id."""
    email_rows = (
        filter_rows_with_id(rows)
        .withColumn("address", comparable_address(F.col("email")))
        .dropna(subset="address")
    )
    address_stats = email_rows.groupBy("address").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("files"),
        F.min("emp_id").alias("first_emp_id"),
        F.max("emp_id").alias("last_emp_id"),
    )
    return address_stats.filter(F.col("employees") > 1)


def link_identities(
    rows: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Return each id with the ``group_id`` and ``group_size`` of its connected component, linked by shared emails.

    An address with more than ``placeholder_threshold`` ids, or vice versa, is a placeholder and creates no links.
    """
    id_addresses = filter_rows_with_id(rows).select(
        "emp_id", comparable_address(F.col("email")).alias("address")
    )
    id_addresses = materialize(id_addresses.distinct(), "address-uses")
    ids = id_addresses.groupBy("emp_id").agg(F.count("address").alias("addresses"))
    placeholder_ids = materialize(
        ids.filter(F.col("addresses") > placeholder_threshold).select("emp_id"),
        "placeholder-ids",
    )

    # One id over the threshold is enough to detect a placeholder, and Spark drops the rest before the shuffle.
    rank = F.row_number().over(Window.partitionBy("address").orderBy("emp_id"))
    capped = (
        id_addresses.dropna()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= placeholder_threshold + 1)
    )
    with_id_counts = capped.withColumn(
        "ids", F.count("*").over(Window.partitionBy("address"))
    )
    shared_addresses = with_id_counts.filter(
        F.col("ids").between(2, placeholder_threshold)
    )
    links = skew_aware_join(
        shared_addresses, placeholder_ids, "emp_id", "left_anti", F.col("address")
    )
    members = connected_components(
        links.select(
            "emp_id", F.min("emp_id").over(Window.partitionBy("address")).alias("hub")
        )
    )

    group_sizes = members.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = skew_aware_join(
        members.toDF("emp_id", "group_id"),
        group_sizes,
        "group_id",
        spread_by=F.col("emp_id"),
    ).unionByName(group_sizes.withColumn("emp_id", F.col("group_id")))
    return ids.join(grouped, "emp_id", "left").select(
        "emp_id",
        F.coalesce("group_id", "emp_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_near_duplicate_employees(rows: DataFrame) -> DataFrame:
    """Find pairs of ids with the same birth date and names within edit distance 1.

    Blocking on birth date alone would be quadratic for a placeholder date. Instead, similar names
    are matched by signature first and only then joined back to their ids.
    """
    name = normalize_name(F.col("employee_name"))
    employees = get_valid_records(filter_rows_with_id(rows)).select(
        "employee_id", "date_of_birth", name.alias("name")
    )
    employees = materialize(employees.filter(F.col("name") != "").distinct(), "people")

    spellings = employees.groupBy("date_of_birth", "name").agg(
        F.count("*").alias("ids")
    )
    spellings = materialize(
        spellings.withColumn("spelling", F.xxhash64("date_of_birth", "name")),
        "spellings",
    )
    exact_matches = spellings.filter(F.col("ids") > 1).select(
        "date_of_birth", "name", F.col("name").alias("other_name")
    )
    matches = materialize(
        exact_matches.unionByName(_find_names_one_edit_apart(spellings)), "name-matches"
    )

    join_keys = ["date_of_birth", "name"]
    salt_column = F.col("employee_id")
    left = skew_aware_join(employees, matches, join_keys, spread_by=salt_column).toDF(
        *join_keys, "one", "other_name"
    )
    matched_names = matches.select("date_of_birth", F.col("other_name").alias("name"))
    right = skew_aware_join(
        employees, matched_names, join_keys, "left_semi", salt_column
    ).toDF("date_of_birth", "other_name", "other")
    pairs = expanding_join(left, right, ["date_of_birth", "other_name"]).filter(
        F.col("one") != F.col("other")
    )
    return pairs.groupBy(
        F.least("one", "other").alias("emp_id_a"),
        F.greatest("one", "other").alias("emp_id_b"),
    ).agg(
        F.min((F.col("name") != F.col("other_name")).cast("int")).alias("name_distance")
    )


def _find_names_one_edit_apart(spellings: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1 for each ``date_of_birth``, with ``name`` < ``other_name``.

    Such names become equal when one character is deleted from one or both (symmetric delete). This needs a
    signature per character, so it runs only on names that share a prefix or suffix half with another, as any
    match must. The alphabet size and name length bound how many names can share a signature.
    """
    halves = spellings.select("spelling", F.explode(_half_signatures()).alias("half"))
    shared_halves = (
        halves.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    candidates = skew_aware_join(
        halves,
        materialize(shared_halves, "common-halves"),
        "half",
        "left_semi",
        F.col("spelling"),
    )
    names = materialize(
        spellings.join(candidates, "spelling", "left_semi"), "close-names"
    )

    # Delete only the last of a run of repeated characters. The position past the end yields the unchanged name.
    name, position = F.col("name"), F.col("position")
    name_positions = names.select(
        "*", F.explode(F.sequence(F.lit(1), F.length(name) + 1)).alias("position")
    )
    is_run_end = (position > F.length(name)) | (
        name.substr(position, F.lit(1)) != name.substr(position + 1, F.lit(1))
    )
    signature = F.xxhash64("date_of_birth", F.overlay(name, F.lit(""), position, 1))
    signatures = (
        name_positions.filter(is_run_end)
        .select("spelling", signature.alias("signature"))
        .hint("merge")
    )
    candidate_pairs = signatures.join(
        signatures.toDF("other_spelling", "signature"), "signature"
    ).drop("signature")
    candidate_pairs = candidate_pairs.filter(
        F.col("spelling") < F.col("other_spelling")
    ).distinct()

    other_names = names.select(
        F.col("spelling").alias("other_spelling"),
        F.struct("date_of_birth", "name").alias("other"),
    )
    name_pairs = candidate_pairs.join(names, "spelling").join(
        other_names, "other_spelling"
    )
    other_name = F.col("other.name")
    is_match = (F.col("date_of_birth") == F.col("other.date_of_birth")) & (
        F.levenshtein(name, other_name, 1) == 1
    )
    return name_pairs.filter(is_match).select(
        "date_of_birth",
        F.least(name, other_name).alias("name"),
        F.greatest(name, other_name).alias("other_name"),
    )


def _half_signatures() -> Column:
    """Build prefix and suffix blocking keys. One edit leaves at least one intact if both are sized by the longer name."""
    signatures = []
    for length_diff in (0, 1):
        longer_length = F.length("name") + length_diff
        half_length = F.shiftright(longer_length - 1, 1)
        for side, part in enumerate(
            (F.left("name", half_length), F.right("name", half_length))
        ):
            signatures.append(
                F.xxhash64("date_of_birth", longer_length, F.lit(side), part)
            )
    return F.array(*signatures)
