"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stickytop-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stickytop-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    """The sf0.01 table folder, used for job-against-SQL checks."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if v is None:
        return ("null",)
    return (type(v).__name__ if not isinstance(v, bool) else "bool", v)


def norm_rows(rows) -> list:
    return sorted(tuple(norm_value(v) for v in r) for r in rows)
