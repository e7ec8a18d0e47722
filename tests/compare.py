"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STORE_TABLES = ["activity_log", "activity_feed", "users", "products", "device_pings", "scan_requests"]


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in STORE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, sql_rows, name: str = "") -> None:
    a, b = normalize(spark_rows), normalize(sql_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{name}: {len(a)} Spark rows vs {len(b)} SQL rows; only in Spark {only_a}; only in SQL {only_b}"
        )
