"""Helpers for the tests: table folders, DuckDB views over the same tables, row normalising."""

from __future__ import annotations

import math
import os
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb



def use_utc() -> None:
    """Read and write timestamps as UTC in this process (Python side of Spark and DuckDB)."""
    os.environ["TZ"] = "UTC"
    time.tzset()


use_utc()

TABLES = ("archive_lines", "posts", "post_arrivals", "snapshot_lines")


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, date):
        return value
    return value


def sort_key(row):
    return repr(row)


def spark_rows(df, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in df.collect()), key=sort_key)


def duck_rows(con, sql):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=sort_key)
    return columns, rows
