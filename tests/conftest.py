"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1; it has
no default.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskframe-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("riskframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="riskframe-run-")


def _naive_utc(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, tol):
    a, b = _naive_utc(a), _naive_utc(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(left_rows, right_rows, key, tol=1e-9):
    """Compare two lists of dicts by key with a numeric tolerance."""
    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_naive_utc(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out
    li, ri = index(left_rows), index(right_rows)
    assert set(li) == set(ri), f"keys differ: {sorted(set(li) ^ set(ri), key=str)[:10]}"
    for k, lr in li.items():
        rr = ri[k]
        for col in lr:
            assert _close(lr[col], rr[col], tol), f"{k} {col}: {lr[col]!r} != {rr[col]!r}"


def duckdb_rows(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def check_against_sql(df, root, sql, key, tol=1e-9):
    got = spark_rows(df)
    want = duckdb_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    assert_frames_match(got, want, key, tol)
    return got
