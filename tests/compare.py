"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

VIEWS = ("web_hits", "feed_lines", "feed_objects", "landed_hits")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``data_dir`` as views, clock in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


def normalise(value):
    """One comparable form for values that Spark and DuckDB return as different Python types."""
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def difference(spark_rows: Counter, sql_rows: Counter, show: int = 5) -> str:
    """Empty when equal, else a short account of rows only one side has."""
    if spark_rows == sql_rows:
        return ""
    only_spark = list((spark_rows - sql_rows).items())[:show]
    only_sql = list((sql_rows - spark_rows).items())[:show]
    return (
        f"spark {sum(spark_rows.values())} rows, sql {sum(sql_rows.values())} rows\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
