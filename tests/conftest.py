"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from lotlens.session import build_session
from table_comparison import data_dir

@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "lotlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotlens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")
