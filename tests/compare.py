"""Helpers that run a DuckDB statement over raw tables and compare results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("employee", "department", "title", "salary", "department_employee", "department_manager")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(expected, actual, limit: int = 5) -> str:
    e, a = normalize(expected), normalize(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing={missing}\nextra={extra}"
