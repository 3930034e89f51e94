"""Helpers for building small inputs and comparing results. All people and vendors here are made up."""

from __future__ import annotations

import gzip
import itertools
import random
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.contracts import Contract, Contracts, DateColumn
from feedgate.sources.archive import SCHEMAS
from feedgate.sources.catalog import CatalogTable
from feedgate.sources.deliveries import Deliveries
from feedgate.sources.manifest import manifest_from_listing
from feedgate.storage import Folder

NOON = datetime(2025, 5, 1, 12)

MEMBERS = Contract(
    1,
    r"alpha_\d+\.csv",
    ("id", "name", "joined"),
    ("id",),
    ("id", "name"),
    (DateColumn("joined", "yyyy-MM-dd"),),
)
CONTRACTS = Contracts(
    [
        MEMBERS,
        Contract(
            2,
            r"beta_\d+\.csv",
            MEMBERS.expected_headers,
            ("id", "name"),
            ("name",),
            MEMBERS.date_columns,
            "gzip",
        ),
        Contract(3, "alpha_", MEMBERS.expected_headers, ("id",), compression="gzip"),
    ]
)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """A DataFrame from tuples. ``schema`` is DDL or the name of an archive table."""
    fields = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def to_multiset(rows: DataFrame | list) -> Counter:
    """Rows as a multiset, with lists as tuples."""

    def frozen(value):
        return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value

    return Counter(map(frozen, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    """Text is stored as gzip if its name says so; bytes are stored as they are."""
    for name, content in files.items():
        if isinstance(content, str):
            content = (
                gzip.compress(content.encode())
                if name.endswith(".gz")
                else content.encode()
            )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def make_truncated_gzip(header: str, rows: int = 20_000) -> bytes:
    """A made-up gzip file that stops short of its end."""
    draw = random.Random(0)
    return gzip.compress(
        (header + "".join(f"{n},{draw.random()},\n" for n in range(rows))).encode(), 1
    )[:-100]


@contextmanager
def stopping_at(step: int):
    """Ends the job inside, without an error, before its so-manieth rename or change of the catalog.

    Yields a list that has an entry afterwards if the job did not get to its end.
    """
    count, stops = itertools.count(), []

    def limited(act):
        def limited_act(*arguments):
            if next(count) == step:
                stops.append(act.__name__)
                raise KeyboardInterrupt
            act(*arguments)

        return limited_act

    steps = {"rename_to": Folder} | dict.fromkeys(
        ["add_partitions", "point_partition", "set_note"], CatalogTable
    )
    with pytest.MonkeyPatch.context() as patch, suppress(KeyboardInterrupt):
        for name, owner in steps.items():
            patch.setattr(owner, name, limited(getattr(owner, name)))
        yield stops


@contextmanager
def executed_plans(spark: SparkSession):
    """Yields a list that afterwards holds the final physical plan of every query that ran inside."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def latest(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = store.executionsList().takeRight(count)
        return [runs.apply(at) for at in range(runs.size())]

    before = max((run.executionId() for run in latest(1)), default=-1)
    yield plans
    descriptions = (
        run.physicalPlanDescription()
        for run in latest(200)
        if run.executionId() > before
    )
    plans += [
        text.split("\n\n")[0].split("== Initial Plan ==")[0] for text in descriptions
    ]


def make_deliveries(
    spark: SparkSession,
    files: dict[str, list[str]],
    landed: dict[str, datetime] | None = None,
) -> Deliveries:
    """Readable deliveries from the lines of each file, header first."""
    listing = [
        (
            path,
            (landed or {}).get(path, NOON),
            "gzip" if path.endswith(".gz") else "none",
            lines[0],
            False,
        )
        for path, lines in files.items()
    ]
    lines = [
        (path, number, line)
        for path, lines in files.items()
        for number, line in enumerate(lines[1:], start=2)
    ]
    return Deliveries(
        manifest_from_listing(table(spark, "deliveries", listing)),
        table(spark, "delivery_lines", lines),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Runs ``df`` and returns, for each shuffle of its final plan, the rows written and the partitions."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        for at in range(node.children().size()):
            yield from walk(node.children().apply(at))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def connect(archive: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view for each table of an archive."""
    connection = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, archive: str) -> None:
    """The same column names, types and rows, in any order."""
    connection = connect(archive)
    connection.register("result", result.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    described = {
        name: [row[:2] for row in connection.sql(f"DESCRIBE {name}").fetchall()]
        for name in ("result", "expected")
    }
    assert described["result"] == described["expected"]

    columns = ", ".join(
        f'round("{name}", 6)' if kind == "DOUBLE" else f'"{name}"'
        for name, kind in described["result"]
    )
    for left, right in (("expected", "result"), ("result", "expected")):
        surplus = connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        ).fetchall()
        assert not surplus, f"{len(surplus)} rows only in {left}, such as {surplus[:3]}"
