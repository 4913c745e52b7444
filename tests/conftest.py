"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ratecraft-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("ratecraft-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", checkpoints)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", checkpoints)
    yield s


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request) -> str:
    """A table folder: the smallest scale and the copy with nulls and repeats."""
    return os.path.join(data_dir(), request.param)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table in ``root``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.fixture
def tmp_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="ratecraft-run-")
