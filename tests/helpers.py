"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

PROJECT_TABLES = ("pair_requests", "api_responses", "landing_files", "raw_quotes", "check_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        s = str(v)
        return None if s in ("NaT",) else s.replace("T", " ")
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, f"{x:.9g}" if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False):
    """Rows equal up to order (unless ``ordered``), with a relative float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    b = expected if ordered else sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for c, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=rel), (i, c, x, y)
            elif isinstance(v, float) and isinstance(u, int):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=rel), (i, c, x, y)
            else:
                assert u == v, (i, c, x, y)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).fetchall())
