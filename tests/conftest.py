"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest

from ledgerflow.session import build_session
from ledgerflow.sources.schemas import SOURCE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="ledgerflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", v + 0.0)
    if isinstance(v, bool):
        return ("1num", float(v))
    if isinstance(v, int):
        return ("1num", float(v))
    if isinstance(v, datetime):
        return ("2ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return ("3date", v.isoformat())
    return ("4str", str(v))


def _coarse(c: tuple) -> tuple:
    if c[0] != "1num" or c[1].is_integer():
        return c
    return (c[0], float(f"{c[1]:.6g}"))


def _sort_key(row: tuple) -> tuple:
    # Fractional numbers enter the sort key coarsely, so rows whose sums differ only
    # in the last bits (the order doubles are added in) still line up.
    return (tuple(_coarse(c) for c in row), row)


def _same(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "1num" and y[0] == "1num":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same_rows(df, con, sql: str) -> int:
    """Spark result equals the SQL result as a multiset (doubles to 1e-9 relative)."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert _same(g, w), f"first difference:\n spark {g}\n sql   {w}"
    return len(got)
