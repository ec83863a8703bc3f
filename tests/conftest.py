"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile

import duckdb
import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from rivulet.session import build_session, ensure_shared_root

TABLES = ["speed_events", "user_hits", "user_amounts", "text_lines", "topic_records",
          "key_arrivals"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_shared_root(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if type(v) is datetime.date:  # DuckDB hands dates to pandas as midnights
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of a pandas frame as a sorted multiset of comparable tuples."""
    df = df.astype(object).where(df.notna(), None)
    return sorted((tuple(_cell(v) for v in r) for r in df.itertuples(index=False)), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())


def assert_same(spark_df, folder: str, sql: str) -> None:
    """The Spark result equals the DuckDB result, as a multiset, with the same columns."""
    got = spark_df.toPandas()
    want = run_duckdb(folder, sql)
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    assert a == b
