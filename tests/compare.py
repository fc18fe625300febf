"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tessera.tables import RAW_TABLES, table_path


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-6) -> int:
    """The Spark result and the SQL result hold the same rows (as multisets,
    floats within a relative tolerance) under the same column names."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got)
