"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from emporium.sources.market import RAW_TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()], list(df.columns)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()], list(rel.columns)


def compare(spark_df, con, sql, rel=1e-9, abs_tol=1e-6) -> list[str]:
    """Problems found; empty when the two results agree as multisets."""
    got, gcols = rows_of_spark(spark_df)
    want, wcols = rows_of_duck(con, sql)
    problems = []
    if [c.lower() for c in gcols] != [c.lower() for c in wcols]:
        problems.append(f"columns {gcols} != {wcols}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    bad = 0
    for g, w in zip(got, want):
        if not _close(g, w, rel, abs_tol):
            bad += 1
            if bad <= 3:
                problems.append(f"row {g} != {w}")
    if bad > 3:
        problems.append(f"... {bad} differing rows")
    return problems
