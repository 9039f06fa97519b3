"""Helpers that compare a Spark result with a DuckDB result, order aside."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from revlens.sources.tables import ALL_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel_rows, duck_cols):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], (spark_df.columns, duck_cols)
    got = normalized(spark_df.collect())
    want = normalized(duck_rel_rows)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert all(same_value(x, y) for x, y in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}"
