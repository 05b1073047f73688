"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TELEMETRY_TABLES = (
    "telemetry_wide",
    "telemetry_compact",
    "telemetry_messages",
    "telemetry_labelled",
    "fcd_trace",
    "emission_trace",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("citytrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citytrace-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TELEMETRY_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _naive(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v):
    v = _naive(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df_rows):
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset (floats within ``rel``)."""
    got = [tuple(_naive(v) for v in r) for r in spark_df.collect()]
    con = duck(data_dir)
    want = [tuple(_naive(v) for v in r) for r in con.execute(sql).fetchall()]
    cols = spark_df.columns
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got_s = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
    want_s = sorted(want, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w) == len(cols)
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, w)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (c, g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert _norm(a) == _norm(b), (c, g, w)
