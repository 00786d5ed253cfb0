"""Helpers for comparing Spark results with DuckDB statements and literals."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("emp", "dept", "posts", "rec_requests", "landed_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> list:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str):
    """The Spark DataFrame and the SQL statement return the same multiset of
    rows with the same column names.

    The Spark result is written to Parquet in a fresh temporary folder and the
    two multisets are compared inside DuckDB, so large results never pass
    through Python.
    """
    import tempfile
    rel = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    names = [d[0] for d in rel.description]
    assert list(df.columns) == names, (df.columns, names)
    out = os.path.join(tempfile.mkdtemp(prefix="orgyard-test-"), "result")
    df.write.parquet(out)
    got = f"(SELECT * FROM read_parquet('{out}/*.parquet'))"
    want = f"({sql})"
    n_got = con.execute(f"SELECT count(*) FROM {got}").fetchall()[0][0]
    n_want = con.execute(f"SELECT count(*) FROM {want}").fetchall()[0][0]
    assert n_got == n_want, (n_got, n_want)
    extra = con.execute(f"SELECT * FROM {got} EXCEPT ALL SELECT * FROM {want} LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM {want} EXCEPT ALL SELECT * FROM {got} LIMIT 5").fetchall()
    assert not extra and not missing, f"only in Spark: {extra}; only in SQL: {missing}"
