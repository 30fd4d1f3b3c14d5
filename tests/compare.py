"""Helpers that run a DuckDB statement over the Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from submetrics.schema import TABLE_NAMES


def duck_rows(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        location = os.path.join(path, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False) -> bool:
    a = [tuple(norm(v) for v in r) for r in left]
    b = [tuple(norm(v) for v in r) for r in right]
    return a == b if ordered else Counter(a) == Counter(b)


def diff(left: list[tuple], right: list[tuple], limit: int = 10):
    a = Counter(tuple(norm(v) for v in r) for r in left)
    b = Counter(tuple(norm(v) for v in r) for r in right)
    return list((a - b).items())[:limit], list((b - a).items())[:limit]
