from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from feedgate.session import build_session
from feedgate.storage import Folder
from tests import awkward_archive
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "feedgate tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample archive sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_archive.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder.at(spark, str(tmp_path))


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that queries are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
