"""Shared fixtures: one local Spark session, DuckDB views and a result comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from touchline.session import build_session
from touchline.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="touchline-tests-")
    session = build_session(
        "local[4]", app_name="touchline-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoint,
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("0.01"))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def assert_same_rows(left, right, tol: float = 1e-9):
    """Compare two row lists as multisets, floats within a relative tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    for a, b in zip(ls, rs):
        assert _close(a, b, tol), f"rows differ:\n{a}\n{b}"


def assert_matches_sql(df, con, sql, tol: float = 1e-9):
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), tol)


@pytest.fixture
def make_df(spark):
    """Build a DataFrame of a landed table from a few literal rows."""
    def _make(table, rows):
        return spark.createDataFrame(rows, SCHEMAS[table])
    return _make
