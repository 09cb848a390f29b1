"""Shared fixtures: a local Spark session, table folders and a DuckDB connection.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tripyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="tripyard-test-ckpt-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duck_for(root: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')"
            )
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key_part(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_key_part(y) for y in x)
    return repr(x)


def _sort_key(row):
    return tuple((x is None, _key_part(x) if x is not None else "") for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_raw(v) for v in r) for r in df.collect()]


def _raw(v):
    if hasattr(v, "asDict"):
        return tuple(v)
    return v


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Compare two row multisets; floats compare to 1e-9 relative, NaN equals NaN."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}: {x} vs {y}"
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert _close(u, v), f"row {i} column {name}: spark {x} vs sql {y}"


def check_against_sql(df, con, sql):
    """Run ``sql`` on DuckDB and compare with the rows of ``df``."""
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), duck_rows, df.columns)
