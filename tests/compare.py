"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from rollwright.sources.schemas import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (missing_from_spark, extra_in_spark) samples and the column names."""
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return missing, extra, sum(got.values()), sum(want.values())
