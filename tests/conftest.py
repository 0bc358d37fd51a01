"""Shared fixtures: one local Spark session and the folder of the scaled input tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR``
environment variable; tests that need the tables are skipped without it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from collections import Counter

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "raw_lines", "blocked_words", "ad_logs", "timed_events", "diagnosis_events", "outbreak_reports", "sites",
    "ip_areas", "ip_hits", "contacts", "contact_attrs",
]


@pytest.fixture(scope="session")
def spark():
    from eddy.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="eddy-test-")
    session = build_session("local[4]", shuffle_partitions=4, **{"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canonical(value):
    """A hashable, comparable form of one result value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    return value


def rows_of(result) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in result)


def assert_same(spark_df, duck_con, sql: str):
    """The Spark result equals the SQL result as a multiset of rows, column for column."""
    got = rows_of(spark_df.collect())
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert names == spark_df.columns, (names, spark_df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def make_tables(spark, folder: str, tables: dict) -> str:
    """Write small invented tables (name -> list of row tuples) with their declared schemas."""
    from eddy.sources.tables import SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
