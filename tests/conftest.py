"""Shared fixtures: one local Spark session, table folders and a result comparer."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from riskloom.session import local_session

TABLES = [
    "loan_book", "loan_payments", "treasury_daily", "hotel_bookings", "marriage_survey", "price_bars",
    "recipes", "pantry_requests", "weather_payloads", "notebook_files",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    return local_session(cpus=4, shuffle_partitions=8, app="riskloom-tests")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "date") and hasattr(v, "hour") and v.__class__.__name__ == "Timestamp":
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def assert_matches_sql(df, sql: str, base: str, key: list[str], tol: float = 1e-9) -> None:
    """The DataFrame holds the same rows as the DuckDB query, matched on ``key``."""
    got = [r.asDict(recursive=True) for r in df.collect()]
    con = duck(base)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    assert sorted(df.columns) == sorted(names), (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))

    def k(r):
        return tuple((_norm(r[c]) is None, str(_norm(r[c]))) for c in key)

    got_by = {k(r): r for r in got}
    assert len(got_by) == len(got), "key is not unique in the result"
    bad = []
    for w in want:
        g = got_by.get(k(w))
        if g is None:
            bad.append(("missing", w))
            continue
        for c in names:
            if not _close(g[c], w[c], tol):
                bad.append((c, k(w), g[c], w[c]))
    assert not bad, bad[:10]
