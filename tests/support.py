"""Helpers for comparing a job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = (
    "providers_data",
    "receivers_data",
    "food_listings_data",
    "claims_data",
    "form_submissions",
    "profile_edits",
)


def duck_over(source: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed of ``source``."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(a), Counter(b)
    return ca - cb, cb - ca


def assert_same_rows(df, con, sql: str) -> None:
    a = spark_rows(df)
    b = duck_rows(con, sql)
    only_a, only_b = diff(a, b)
    assert not only_a and not only_b, (
        f"{len(a)} vs {len(b)} rows; only in Spark: {list(only_a.items())[:5]}; "
        f"only in SQL: {list(only_b.items())[:5]}"
    )
