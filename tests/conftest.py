"""Shared fixtures: one local Spark session, table folders and DuckDB views over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (False, "nan" if math.isnan(x) else f"{x:.3e}")
        if isinstance(x, tuple):
            return (False, str(tuple(k(y) for y in x)))
        return (x is None, str(x))

    def fine(x):
        if isinstance(x, float):
            return (0.0 if math.isnan(x) else x, "")
        if isinstance(x, tuple):
            return (0.0, str(x))
        return (0.0, str(x))

    return tuple(k(x) for x in row) + tuple(fine(x) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as tuples (arrays as tuples), sorted with floats compared to four digits."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, expected_rows):
    """Same multiset of rows; floats equal to a relative 1e-9."""
    a, b = normalized(spark_rows), normalized(expected_rows)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences (Spark, expected): {bad[:5]}")
