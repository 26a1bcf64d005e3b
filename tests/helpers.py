"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TRADE_TABLES = ("report_pages", "raw_files", "imports_usd", "imports_quantity",
                "country_forms", "hs_code_mapping")


def duck(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRADE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{location}/{name}.parquet'")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in tuple(r)) for r in rows)


def assert_same_rows(spark_rows, duck_rows, places: int = 6) -> None:
    a, b = rows_of(spark_rows, places), rows_of(duck_rows, places)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}")
