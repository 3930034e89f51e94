"""Feed definitions (validation rules and curated fields), including the built-in employee feed."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.columns import has_column, named, quoted
from feedgate.functions.dates import ISO_DATE
from feedgate.functions.text import empty_as_null
from feedgate.operators.conform import (
    PARTITION_COLUMNS,
    Field,
    conform_columns,
    derive_age,
    add_processing_date,
)
from feedgate.operators.flags import (
    HasDateFormat,
    MatchesPattern,
    NotBlank,
    Rule,
    filter_valid,
    flag_rows,
    make_rule,
    passes_all,
)


@dataclass(frozen=True)
class Feed:
    """A feed definition. ``columns`` lists the expected raw columns; files may omit some or add others."""

    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    fields: tuple[Field, ...]
    birth_field: str | None = None

    def __post_init__(self) -> None:
        used_columns = {rule.column for rule in self.rules} | {
            field.source for field in self.fields
        }
        if unknown_columns := sorted(used_columns - set(self.columns)):
            raise ValueError(
                f"Rules or fields use {unknown_columns}, which are not among the feed's columns"
            )

    @classmethod
    def from_json(cls, text: str) -> Feed:
        """Parse a feed from JSON, with rules as ``[column, check, argument]`` lists and fields as ``Field`` objects."""
        spec = json.loads(text)
        return cls(
            columns=tuple(spec["columns"]),
            rules=tuple(make_rule(*rule) for rule in spec["rules"]),
            fields=tuple(Field(**field) for field in spec["fields"]),
            birth_field=spec.get("birth_field"),
        )

    @property
    def flags(self) -> tuple[str, ...]:
        return tuple(rule.flag for rule in self.rules)

    @property
    def processed_schema(self) -> str:
        """The DDL schema for the known columns of the processed zone."""
        columns = [f"{quoted(name)} string" for name in self.columns]
        return ", ".join(columns + [f"{quoted(flag)} int" for flag in self.flags])

    def curated_schema(self, spark: SparkSession) -> StructType:
        return self.curate(
            spark.createDataFrame([], self.processed_schema), F.current_date()
        ).schema

    def is_valid(self) -> Column:
        return passes_all(self.rules)

    def without_empty_values(self, df: DataFrame) -> DataFrame:
        """Replace empty strings with null in the feed's columns, matching the CSV reader."""
        return df.withColumns(
            {
                name: empty_as_null(named(name))
                for name in self.columns
                if has_column(df, name)
            }
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add validation flags to raw rows. Validated columns missing from the input are added as null."""
        missing = {
            rule.column: F.lit(None).cast("string")
            for rule in self.rules
            if not has_column(df, rule.column)
        }
        return flag_rows(df.withColumns(missing), self.rules)

    def curate(
        self,
        processed_df: DataFrame,
        processing_date: date | Column,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Filter to valid rows, add the processing date and cast the fields. Columns in ``keep`` pass through."""
        valid_df = add_processing_date(
            filter_valid(processed_df, self.rules), processing_date
        )
        curated_df = conform_columns(
            valid_df, self.fields, keep=["processed_date", *keep, *PARTITION_COLUMNS]
        )
        if self.birth_field:
            curated_df = derive_age(
                curated_df, self.birth_field, F.col("processed_date")
            )
        data_columns = [
            name for name in curated_df.columns if name not in PARTITION_COLUMNS
        ]
        return curated_df.select(*map(named, data_columns), *PARTITION_COLUMNS)


# Employee validation rules: the name must be non-blank and contain only ASCII letters and spaces,
# and the birth date must be in ISO format.
NAME_PRESENT = NotBlank("emp_name")
NAME_LETTERS = MatchesPattern("emp_name", r"^[a-zA-Z ]+\z")
BIRTH_DATE_ISO = HasDateFormat("dob", ISO_DATE)

EMPLOYEE_FEED = Feed(
    columns=("emp_id", "emp_name", "dob", "email", "salary"),
    rules=(NAME_PRESENT, NAME_LETTERS, BIRTH_DATE_ISO),
    fields=(
        Field("employee_id", "emp_id"),
        Field("employee_name", "emp_name"),
        Field("date_of_birth", "dob", "date"),
        Field("salary", "salary", "double", optional=True),
    ),
    birth_field="date_of_birth",
)
