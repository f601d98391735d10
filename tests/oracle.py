"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "staff", "shoppers", "products", "inventory", "shop_orders", "order_lines", "order_returns",
    "staff_tasks", "saved_products", "assistant_messages", "change_requests", "reply_log",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((_norm(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df: DataFrame, con, sql: str) -> int:
    got = rows_of(df)
    want = sql_rows(con, sql)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
