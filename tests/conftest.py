"""Shared fixtures: one local Spark session, the table folders and a DuckDB connection with
the tables registered as views under their names."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ.setdefault("PYSPARK_PYTHON", sys.executable)

TABLES = ("demand_obs", "score_rows", "scenario_requests", "csv_landing")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("cellcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    running = SparkSession.getActiveSession()
    if running is None or not running.conf.get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cellcast-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compares two row lists as multisets, with a tolerance on floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            elif isinstance(x, (list, tuple)):
                assert list(x) == list(y), (ra, re_)
            else:
                assert x == y, (ra, re_)
