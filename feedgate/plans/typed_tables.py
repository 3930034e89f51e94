"""Publish accepted deliveries as one typed table per contract, with the schema inferred from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import Contract, Contracts
from feedgate.functions.columns import named
from feedgate.functions.dates import parse_date, parse_timestamp
from feedgate.operators.gate import get_accepted_files
from feedgate.sinks.swap import complete_pending_swaps, replace_entries
from feedgate.sinks.vendor_output import contract_folder, for_each_contract
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.rows import LINEAGE_COLUMNS, read_rows_by_contract
from feedgate.storage import Folder, materialize, scratch_scope

DAY_FOLDER = "landing_day"
LOST_VALUES = "lost_values"
MIN_PERCENT = 95
NUMBER_PATTERNS = {"bigint": r"^-?\d{1,18}\z", "double": r"^-?\d{1,18}(\.\d+)?\z"}

_SUMMARY_SCHEMA = (
    "contract_id long, column_name string, data_type string, filled_values long, number_sum double, "
    "earliest timestamp_ntz, latest timestamp_ntz"
)


@dataclass(frozen=True)
class TypedColumn:
    name: str
    position: int
    data_type: str
    date_format: str | None = None

    @property
    def text(self) -> Column:
        return F.get("values", self.position)

    def convert(self) -> Column:
        """Cast the raw text to ``data_type``, returning null for values that do not match the type's format."""
        if self.date_format:
            return (parse_date if self.data_type == "date" else parse_timestamp)(
                self.text, self.date_format
            )
        if self.data_type in NUMBER_PATTERNS:
            return F.when(
                self.text.rlike(NUMBER_PATTERNS[self.data_type]),
                self.text.try_cast(self.data_type),
            )
        return self.text


@scratch_scope()
def publish_vendor_tables(
    deliveries: Deliveries, contracts: Contracts, root: Folder, database: str
) -> list[Contract]:
    """Write and register ``contract_<id>`` for each contract with accepted rows, and return those contracts.

    Tables are partitioned by ``landing_day``. Values that fail to cast become null, and the originals are saved
    under ``lost_values`` with their file, line and column. Republishing replaces all output in a single swap.
    """
    spark = root.spark
    files = get_accepted_files(deliveries.files, contracts).withColumn(
        DAY_FOLDER, F.to_date("landed_at")
    )
    rows = materialize(
        read_rows_by_contract(
            deliveries, files, contracts, [*LINEAGE_COLUMNS, DAY_FOLDER]
        ),
        "accepted-rows",
        ("contract_id",),
    )
    columns_by_contract = infer_column_types(rows, contracts)
    contracts_with_rows = [
        contract
        for contract in contracts
        if contract.contract_id in columns_by_contract
    ]

    def write_tables(staged: Folder) -> None:
        def write_contract_table(contract: Contract) -> None:
            contract_rows = rows.filter(F.col("contract_id") == contract.contract_id)
            typed_columns = columns_by_contract[contract.contract_id]
            partition_column = _day_column(contract)
            table = contract_rows.select(
                *(column.convert().alias(column.name) for column in typed_columns),
                F.col(DAY_FOLDER).alias(partition_column),
            )
            table.hint("rebalance", partition_column).write.partitionBy(
                partition_column
            ).parquet(contract_folder(staged, contract).path)
            _find_failed_casts(contract_rows, typed_columns).write.parquet(
                contract_folder(staged / LOST_VALUES, contract).path
            )

        (staged / LOST_VALUES).create()
        for_each_contract(spark, contracts_with_rows, write_contract_table)

    complete_pending_swaps(root)
    replace_entries(
        root,
        [
            name
            for name, _ in root.entries()
            if name.startswith(("contract_", LOST_VALUES))
        ],
        write_tables,
    )
    for contract in contracts:
        table = CatalogTable(
            spark, f"{database}.{contract_folder(root, contract).name}"
        )
        # Drop and re-register the table in case its schema changed. It is external, so its files are not deleted.
        table.forget()
        if contract in contracts_with_rows:
            folder, partition_column = contract_folder(root, contract), _day_column(
                contract
            )
            table.register(
                folder,
                "parquet",
                spark.read.parquet(folder.pattern).schema.fields,
                [partition_column],
            )
            table.add_partitions(
                ({partition_column: subfolder.name.partition("=")[2]}, subfolder)
                for subfolder in folder.subfolders()
            )
    return contracts_with_rows


def infer_column_types(
    rows: DataFrame, contracts: Contracts
) -> dict[int, list[TypedColumn]]:
    """Infer column types for each contract that has rows. Only per-column counts are collected to the driver."""
    cells = rows.select(
        "contract_id", F.posexplode("values").alias("position", "value")
    )
    match_counts = [
        F.count_if(F.col("value").rlike(pattern)).alias(name)
        for name, pattern in NUMBER_PATTERNS.items()
    ]
    column_stats = (
        cells.groupBy("contract_id", "position")
        .agg(F.count("value").alias("filled"), *match_counts)
        .collect()
    )
    contracts_by_id = {contract.contract_id: contract for contract in contracts}
    columns_by_contract = {}
    for stats in sorted(column_stats):
        contract = contracts_by_id[stats.contract_id]
        name = contract.expected_headers[stats.position]
        if date_format := dict(reversed(contract.date_columns)).get(name):
            data_type = "timestamp" if "HH" in date_format else "date"
        else:
            matching_types = (
                numeric_type
                for numeric_type in NUMBER_PATTERNS
                if stats.filled
                and 100 * stats[numeric_type] >= MIN_PERCENT * stats.filled
            )
            data_type = next(matching_types, "string")
        columns_by_contract.setdefault(contract.contract_id, []).append(
            TypedColumn(name, stats.position, data_type, date_format)
        )
    return columns_by_contract


def describe_vendor_tables(
    contracts: Sequence[Contract], root: Folder, database: str
) -> DataFrame:
    """Profile each column of the published tables: its type, non-null and failed cast counts, and sum or min/max."""
    spark, summaries = root.spark, []
    for contract in contracts:
        table = CatalogTable(
            spark, f"{database}.{contract_folder(root, contract).name}"
        ).read()
        columns = [
            _column_summary(contract, name, dict(table.dtypes)[name])
            for name in contract.expected_headers
        ]
        summaries.append(
            table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
        )
    summary = reduce(
        DataFrame.union, summaries, spark.createDataFrame([], _SUMMARY_SCHEMA)
    )

    reader = spark.read.schema("contract_id long, column_name string").option(
        "recursiveFileLookup", True
    )
    failed_cast_counts = (
        reader.parquet((root / LOST_VALUES).pattern)
        .groupBy("contract_id", "column_name")
        .agg(F.count("*").alias("lost_values"))
    )
    profile = summary.join(
        failed_cast_counts, ["contract_id", "column_name"], "left"
    ).fillna({"lost_values": 0})
    return profile.select(*summary.columns[:4], "lost_values", *summary.columns[4:])


def _day_column(contract: Contract) -> str:
    """Return the partition column name: ``landing_day``, with underscores appended if it collides with a vendor column."""
    name = DAY_FOLDER
    existing_names = {header.lower() for header in contract.expected_headers}
    while name in existing_names:
        name += "_"
    return name


def _find_failed_casts(rows: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    failed_casts = [
        F.when(
            column.text.isNotNull() & column.convert().isNull(),
            F.struct(
                F.lit(column.name).alias("column_name"), column.text.alias("value")
            ),
        )
        for column in columns
    ]
    return rows.select(
        "contract_id",
        *LINEAGE_COLUMNS,
        F.inline(F.array_compact(F.array(*failed_casts))),
    )


def _column_summary(contract: Contract, name: str, stored_type: str) -> Column:
    value = named(name)
    data_type = stored_type.removesuffix("_ntz")
    numeric_value = {"bigint": value.try_cast("decimal(38, 0)"), "double": value}.get(
        data_type, F.lit(None)
    )
    timestamp_value = (
        value if data_type in ("date", "timestamp") else F.lit(None)
    ).cast("timestamp_ntz")
    fields = [
        F.lit(contract.contract_id),
        F.lit(name),
        F.lit(data_type),
        F.count(value),
        F.sum(numeric_value),
        F.min(timestamp_value),
        F.max(timestamp_value),
    ]
    return F.struct(*fields).cast(f"struct<{_SUMMARY_SCHEMA}>")
