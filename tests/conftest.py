"""Shared fixtures: one local Spark session, the test-data folders and a scratch output folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from salesledger.sources.storage import OUTPUT_DIR_SETTING


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesledger-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.salesledger.output.dir", f"{scratch}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="salesledger-case-", dir="/tmp")


@pytest.fixture()
def cluster(spark, monkeypatch, scratch_dir) -> SparkSession:
    """The session under a cluster's master address, with only the default warehouse, in ``scratch_dir``, to write to."""
    settings = {OUTPUT_DIR_SETTING: None, "spark.sql.warehouse.dir": f"file:{scratch_dir}/spark-warehouse"}
    conf = type(spark.conf)
    get = conf.get
    monkeypatch.setattr(conf, "get", lambda self, key, *default: settings[key] if key in settings else get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    monkeypatch.chdir(scratch_dir)
    return spark
