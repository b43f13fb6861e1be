"""Shared fixtures: a local session, the test-table folders, and a SQL comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "claim_src", "attach_src", "claim_changes", "claim_extracts", "feed_files", "book_rows",
    "source_catalog", "job_datasets", "load_log", "table_registry", "source_systems",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="keeltrail-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sql_rows(sql: str, root: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df, columns: list[str]):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, sql: str, root: str, columns: list[str] | None = None):
    """The DataFrame and the SQL give the same multiset of rows."""
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(sql_rows(sql, root, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]} (got {sum(got.values())}, want {sum(want.values())})"
