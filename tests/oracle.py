"""Run reference SQL on DuckDB and compare it with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from marketlens.sources.tables import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "order_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.quantize(Decimal("0.01")) if v == v.to_integral_value() or True else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).quantize(Decimal("0.01")))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, columns=None):
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows; columns={columns}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
