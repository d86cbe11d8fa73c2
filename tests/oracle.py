"""Run reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, base_dir: str, sql: str, tol: float = 1e-6):
    """Spark rows equal DuckDB rows as multisets (columns by name)."""
    cols, drows = duck(base_dir, sql)
    scols = spark_df.columns
    assert [c.lower() for c in scols] == [c.lower() for c in cols], (scols, cols)
    srows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    drows = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    assert len(srows) == len(drows), f"{len(srows)} spark rows vs {len(drows)} reference rows"
    for s, d in zip(srows, drows):
        assert all(_close(a, b, tol) for a, b in zip(s, d)), f"spark {s} != reference {d}"
