"""Shared fixtures: one local Spark session and the catalogue tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cardwright.session import configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str:
    """The dirty copy of the tables (nulls, repeated rows and keys), beside the sf folders."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardwright-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def rows_of(data_dir: str, table: str) -> list[dict]:
    """A table as Python dicts, for the brute-force models in the tests."""
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="cardwright-run-")
