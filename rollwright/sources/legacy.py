"""Readers for the legacy export tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions.core import parse_year
from rollwright.sources.schemas import SCHEMAS, YEAR_COLUMNS


# Partition column of landed tables: the tax year as an integer.
YEAR_COLUMN = "tax_year"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_legacy(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one legacy table, as exported or as landed, with its declared schema; nothing is inferred."""
    return _scan(spark, root, name).drop(YEAR_COLUMN)


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def with_tax_year(df: DataFrame, name: str, out: str = "year") -> DataFrame:
    """Add the integer tax year parsed from the table's text year column."""
    src = YEAR_COLUMNS[name]
    if src is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, parse_year(F.col(src)))


def scan_years(spark: SparkSession, root: str, name: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Scan a yearly table, keeping rows whose trimmed year text parses.

    ``lo``/``hi`` limit the scan to a year window. In a landed table the year is
    the partition column, so files of other years are never opened; in a raw
    export it is parsed from text and filtered next to the scan.
    """
    df = _scan(spark, root, name)
    if YEAR_COLUMN in df.columns:
        df = df.withColumn("year", F.col(YEAR_COLUMN).cast("int")).drop(YEAR_COLUMN)
    else:
        df = with_tax_year(df, name)
    cond = F.col("year").isNotNull()
    if lo is not None:
        cond = cond & (F.col("year") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("year") <= F.lit(hi))
    return df.filter(cond)


def of_kind(records: DataFrame, kind: str) -> DataFrame:
    """The records of one kind in a table that holds several."""
    return records.filter(F.col("RecordKind") == F.lit(kind))
