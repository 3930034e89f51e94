"""Access datasets by name as external tables in the session catalog."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from feedgate.functions.columns import quoted
from feedgate.functions.text import first_folder
from feedgate.sources.csv_files import scan_csv_tree
from feedgate.sources.manifest import FOLDER_COLUMN
from feedgate.storage import Folder

PARTITIONS_PER_STATEMENT = 500

PartitionValues = Mapping[str, object]


class UnknownTableError(LookupError):
    def __init__(self, name: str):
        super().__init__(f"Table {name} is not in the catalog")


class CatalogTable:
    """An external table named ``table`` or ``database.table``. The catalog never manages its files."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._identifier = _identifier(name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    def location(self) -> Folder:
        return Folder.at(self.spark, self._describe()["location"])

    def columns(self) -> list[str]:
        """Return the names of the data columns, excluding partition columns."""
        metadata = self._describe()
        partition_columns = metadata.get("partition_columns", [])
        return [
            column["name"]
            for column in metadata["columns"]
            if column["name"] not in partition_columns
        ]

    def read(self, partition_filter: Column | str | None = None) -> DataFrame:
        """Read the table, or only the partitions matching ``partition_filter``. CSV tables also get ``file_path``.

        Use this for CSV instead of ``spark.table``, which would map every file's columns by position. Partitions
        are pruned before any folder is listed or file probed; a filter on the result would run after both.
        """
        predicate = (
            F.expr(partition_filter)
            if isinstance(partition_filter, str)
            else partition_filter
        )
        if self._describe()["provider"].lower() != "csv":
            df = self.spark.table(self._identifier)
            return df if predicate is None else df.filter(predicate)
        df = scan_csv_tree(self.location(), self.columns(), predicate)
        return df.select(first_folder(F.col("file_path")).alias(FOLDER_COLUMN), "*")

    def register(
        self,
        location: Folder,
        file_format: str,
        fields: Sequence[StructField],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create the table, or add any missing columns if it already exists."""
        if not self.exists():
            if "." in self.name:
                create_database(self.spark, self.name.rpartition(".")[0])
            options = (
                "OPTIONS (header 'true', escape '\"')" if file_format == "csv" else ""
            )
            partitioning = (
                f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
                if partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self._identifier} ({_columns_ddl(fields)}) USING {file_format} {options} {partitioning} "
                f"LOCATION {_sql_literal(location)}"
            )
            return
        if self.location().path != location.path:
            raise ValueError(
                f"Table {self.name} lies at {self.location()}, not at {location}"
            )
        existing_columns = {name.lower() for name in [*self.columns(), *partition_by]}
        if new_fields := [
            field for field in fields if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )
        self.spark.catalog.refreshTable(self._identifier)

    def forget(self) -> None:
        """Drop the external table if it exists, leaving its files intact. Raise ``ValueError`` for a managed table."""
        if not self.exists():
            return
        if self._describe()["type"] != "EXTERNAL":
            raise ValueError(
                f"The catalog owns the files of {self.name}, and would delete them"
            )
        self.spark.sql(f"DROP TABLE {self._identifier}")

    def partitions(self) -> list[str]:
        """Return the registered partitions as ``name=value/...`` strings."""
        return [
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._identifier}").collect()
        ]

    def add_partitions(
        self, partitions: Iterable[tuple[PartitionValues, Folder]]
    ) -> None:
        """Register new partitions, leaving existing ones unchanged."""
        clauses = (
            f"{_partition_spec(values)} LOCATION {_sql_literal(folder)}"
            for values, folder in partitions
        )
        while batch := list(itertools.islice(clauses, PARTITIONS_PER_STATEMENT)):
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {' '.join(batch)}"
            )
        self.spark.catalog.refreshTable(self._identifier)

    def drop_partitions(self, partitions: Iterable[PartitionValues]) -> None:
        """Drop partitions from the catalog, leaving their files intact."""
        clauses = map(_partition_spec, partitions)
        while batch := list(itertools.islice(clauses, PARTITIONS_PER_STATEMENT)):
            self.spark.sql(
                f"ALTER TABLE {self._identifier} DROP IF EXISTS {', '.join(batch)}"
            )

    def point_partition(self, values: PartitionValues, folder: Folder) -> None:
        """Set a partition's location to ``folder``."""
        self.spark.sql(
            f"ALTER TABLE {self._identifier} {_partition_spec(values)} SET LOCATION {_sql_literal(folder)}"
        )
        self.spark.catalog.refreshTable(self._identifier)

    def note(self, name: str) -> str:
        """Return the value of a table property, or ``""`` if it is not set."""
        return self._describe().get("table_properties", {}).get(name, "")

    def set_note(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._identifier} SET TBLPROPERTIES ({_sql_literal(name)} = {_sql_literal(value)})"
        )

    def _describe(self) -> dict:
        if not self.exists():
            raise UnknownTableError(self.name)
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._identifier} AS JSON"
            ).collect()[0][0]
        )


def create_database(
    spark: SparkSession, name: str, location: Folder | None = None
) -> None:
    location_clause = f"LOCATION {_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_identifier(name)} {location_clause}")


def _identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(values: PartitionValues) -> str:
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_sql_literal(value)}' for name, value in values.items())})"
