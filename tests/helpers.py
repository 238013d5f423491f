"""Comparison helpers: run reference SQL on DuckDB over the same Parquet
tables and compare with a Spark result as multisets of normalised rows."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ("purchase_log", "holdout_log", "text_exports")


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        # Structs: values in field order, as Spark rows give them.
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def duckdb_rows(sql: str, data_dir: str, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def spark_rows(df, digits: int = 6):
    rows = df.collect()
    return df.columns, sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    scols, srows = spark_rows(df, digits)
    dcols, drows = duckdb_rows(sql, data_dir, digits)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if srows != drows:
        diff = [r for r in srows if r not in set(drows)][:5]
        other = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(f"rows differ; spark only {diff}; duckdb only {other}")
