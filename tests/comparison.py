"""Helpers that compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = (
    "countryregion",
    "stateprovince",
    "salesterritory",
    "salestaxrate",
    "customer_account",
    "individual",
    "contact",
    "customeraddress",
    "address",
    "salesorderheader",
    "salesorderdetail",
    "product",
    "productcosthistory",
)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per input table."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def multiset_difference(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal; otherwise a short report of rows found on one side only."""
    a, b = Counter(left), Counter(right)
    only_left, only_right = a - b, b - a
    if not only_left and not only_right:
        return ""
    return (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:limit]}; "
        f"{sum(only_right.values())} only in DuckDB, e.g. {list(only_right)[:limit]}"
    )
