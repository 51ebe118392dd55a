"""Helpers to compare a Spark result with a DuckDB result row by row, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from growthlens.schemas import RAW

FLOAT_TOL = 1e-6


def duckdb_connection(data_dir: str, tables=RAW) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each raw table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty text when both row multisets are equal, else a short description of the difference."""
    a, b = normalize_rows(spark_rows), normalize_rows(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )


def parquet_rows(path: str) -> int:
    return pq.ParquetFile(path).metadata.num_rows
