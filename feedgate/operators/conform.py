"""Convert raw string columns to the typed schema of a curated table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import named, optional_column
from feedgate.functions.dates import ISO_DATE, age_in_years, parse_date
from feedgate.functions.text import empty_as_null, to_number

PARTITION_COLUMNS = ("year", "month", "day")


@dataclass(frozen=True)
class Field:
    """A mapping from a raw source column to a curated column.

    Values that are empty or cannot be cast become null. A missing source column yields nulls
    if the field is ``optional``, and raises an error otherwise.
    """

    name: str
    source: str
    data_type: str = "string"
    date_format: str = ISO_DATE
    optional: bool = False

    def read_from(self, df: DataFrame) -> Column:
        raw_value = (
            optional_column(df, self.source) if self.optional else named(self.source)
        ).cast("string")
        if self.data_type == "date":
            return parse_date(raw_value, self.date_format)
        if self.data_type == "double":
            return to_number(raw_value)
        return empty_as_null(raw_value).try_cast(self.data_type)


def conform_columns(
    df: DataFrame, fields: Iterable[Field], keep: Iterable[str] = ()
) -> DataFrame:
    """Rename and cast ``fields``, and drop every other column that is not in ``keep``."""
    return df.select(
        *(field.read_from(df).alias(field.name) for field in fields), *keep
    )


def add_processing_date(df: DataFrame, processed_on: date | Column) -> DataFrame:
    """Add ``processed_date`` and its ``year``, ``month`` and ``day`` partition columns."""
    date_col = F.lit(processed_on)
    return df.withColumns(
        {
            "processed_date": date_col,
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def derive_age(df: DataFrame, birth_date_col: str, as_of: date | Column) -> DataFrame:
    """Add ``age`` in years as of the given date. A future birth date gives a zero or negative age."""
    return df.withColumn("age", age_in_years(named(birth_date_col), F.lit(as_of)))
