"""Shared fixtures: one local Spark session, the test tables, and a DuckDB twin of them."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from dabba.session import local_session, work_root
from dabba.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="dabba-tests")
    work_root(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is None else ""), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Compare two row sets ignoring order; numbers within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: [(_is_none(x), _sortable(x)) for x in r])
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: [(_is_none(x), _sortable(x)) for x in r])
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"


def _is_none(x):
    return x is None


def _sortable(x):
    if x is None:
        return ""
    if isinstance(x, float):
        return f"{x:+030.6f}"
    if isinstance(x, bool):
        return str(x)
    if isinstance(x, int):
        return f"{x:+030d}"
    if isinstance(x, (dt.date, dt.datetime)):
        return x.isoformat()
    return str(x)
