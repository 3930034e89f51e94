"""Entry points for running jobs and reports against archived tables.

Every public query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
use a new scratch folder. Where a query can be expressed in SQL, ``sql/<name>.sql`` contains the
DuckDB equivalent, and the tests compare the results.
"""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from feedgate.sources.catalog import create_database
from feedgate.storage import Folder, scratch_folder

# Use the archive's last day instead of the current date to keep results reproducible.
PROCESSING_DATE = date(2025, 5, 26)
RUN_TIME = datetime(2025, 5, 26, 6)

SQL_FOLDER = Path(__file__).parent / "sql"


def load_equivalent_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a query's SQL, replacing each ``-- include: <part>`` directive with the shared fragment."""
    sql = (folder / f"{name}.sql").read_text()
    return re.sub(
        r"(?m)^-- include: (\w+)$",
        lambda match: load_equivalent_sql(match[1], SQL_FOLDER / "shared").strip(),
        sql,
    )


def create_workspace(spark: SparkSession) -> tuple[Folder, str]:
    """Create a scratch folder and a database for the tables published from it."""
    folder = scratch_folder(spark, "feeds")
    database = folder.name.replace("-", "_")
    create_database(spark, database, folder / "warehouse")
    return folder, database
