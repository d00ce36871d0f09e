"""Comparing a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("ticket_raw", "raw_batches", "fine_schedule", "vehicle_sizes", "registered_vehicles", "fine_changes", "account_entries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if isinstance(x, float):
        if math.isnan(x):
            return "nan"
        return round(x, 6)
    if isinstance(x, decimal.Decimal):
        return round(float(x), 2)
    if isinstance(x, (list, tuple)):
        return tuple(_norm(y) for y in x)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    return x


def _same(x, y) -> bool:
    # The last digit may be rounded either way.
    return x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=0, abs_tol=1.01e-6))


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(map(_same, g, e)), (g, e)
