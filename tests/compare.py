"""Helpers to compare Spark results with DuckDB results or Python rows as
multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("risk_records", "cell_pages", "plan_pages", "plan_csv_lines", "units", "label_aliases")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda t: repr(t))


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: repr(t))


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
