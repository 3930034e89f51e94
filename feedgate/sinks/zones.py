"""Parquet output of the validate and curate jobs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from feedgate.operators.conform import PARTITION_COLUMNS
from feedgate.storage import Folder


def run_folder_name(run_time: datetime) -> str:
    return run_time.strftime("%Y%m%d%H%M%S")


def write_run_folder(df: DataFrame, root: Folder, run_time: datetime) -> Folder:
    """Append ``df``, unpartitioned, to the run's output folder."""
    folder = root / run_folder_name(run_time)
    df.write.mode("append").parquet(folder.path)
    return folder


def append_by_day(df: DataFrame, root: Folder) -> None:
    """Append ``df`` to the ``year=/month=/day=`` partitions under ``root``.

    The data is not repartitioned by date: a run has one date, so a single task would do the whole write.
    """
    df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(root.path)


def list_day_partitions(root: Folder) -> Iterator[tuple[dict[str, str], Folder]]:
    """Yield the partition values and folder of each daily partition under ``root``."""
    for year in root.subfolders():
        for month in year.subfolders():
            for day in month.subfolders():
                yield dict(folder.name.split("=") for folder in (year, month, day)), day


def partition_path(values: dict[str, str]) -> str:
    return "/".join(f"{name}={value}" for name, value in values.items())


def day_values(path: str) -> dict[str, str]:
    return dict(part.split("=") for part in path.split("/"))
