"""Comparison helpers for tests: Spark results against DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "responses", "raw_daily_prices", "raw_weekly_prices", "raw_company_overview", "price_fact_snapshot",
    "lineitem", "supplier", "nation",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], float_cols: set[int], rel: float = 1e-9):
    """Multiset equality; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    def strip(row):
        return tuple(None if i in float_cols else _norm(v) for i, v in enumerate(row))
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: _key(strip(r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: _key(strip(r)))
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in float_cols and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (i, ra, re_)
            else:
                assert x == y, (i, ra, re_)
