"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["country_shapes", "panels", "sheets", "sheet_columns", "sheet_rows", "export_records",
          "view_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.10g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        rows.append(tuple(_norm(d[c]) for c in columns))
    return sorted(rows, key=repr)
