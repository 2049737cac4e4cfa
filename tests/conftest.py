from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillstar.session import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("tillstar-tests")
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "4")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillstar-test-")
