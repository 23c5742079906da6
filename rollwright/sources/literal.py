"""Small literal tables: code lookups written as rows, and year spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A literal lookup table, marked for broadcast: it is written in code, so its size is known."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def year_series(spark: SparkSession, lo: int, hi: int, name: str = "year") -> DataFrame:
    """Inclusive spine of years ``lo``..``hi`` (one tiny partition)."""
    return spark.range(lo, hi + 1, numPartitions=1).select(F.col("id").cast("int").alias(name))
