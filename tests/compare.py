"""Comparison helpers: run reference SQL in DuckDB and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("customers", "products", "purchases", "browsing", "drop_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_bag(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got, want = normalise(got_rows, digits), normalise(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
