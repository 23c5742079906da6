"""Landing the legacy export: every table under its readable name, with a declared schema and an
integer tax year, plus row counts per table.

Each landing is written to a new folder and recorded in an append-only log
beside it; the newest logged landing is the current one. A re-run therefore
replaces the current landing without deleting or rewriting any earlier files,
and a landing that fails half way is never logged, so readers never see it.

Landed tables are partitioned by tax year and lie as in an export, so jobs can
read the current landing in place of the export, and a job with a year
window then reads only those years' files. Tables of mixed records are not landed.

Counts are built as one union of per-table aggregates, so Spark runs them as a
single job that reads only Parquet footers and row groups, not the columns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import parse_year
from rollwright.plans.base import typed
from rollwright.session import work_path
from rollwright.sources.legacy import YEAR_COLUMN, read_legacy, table_path
from rollwright.sources.schemas import LEGACY_TABLES, YEAR_COLUMNS
from rollwright.sources.sinks import path_exists, read_table, write_table

LANDING_THREADS = 4


def _counts(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias("table_name"), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


COUNT_SCHEMA = [("table_name", "string"), ("row_count", "bigint"), ("is_empty", "boolean")]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every legacy table (repeated rows included) and whether it is empty."""
    counts = _counts({name: read_legacy(spark, root, name) for name in LEGACY_TABLES}, "row_count")
    return typed(counts.withColumn("is_empty", F.col("row_count") == F.lit(0)), COUNT_SCHEMA)


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(spark, root)


def landed(df: DataFrame, name: str) -> DataFrame:
    """A legacy table as landed: all source columns unchanged plus the integer tax year where one exists."""
    src = YEAR_COLUMNS[name]
    return df if src is None else df.withColumn(YEAR_COLUMN, parse_year(F.col(src)))


def landing_root(spark: SparkSession, root: str) -> str:
    """The landing area of one source export; the same export always lands in the same area."""
    return work_path(spark, "landing", hashlib.sha1(root.encode()).hexdigest()[:16])


LOG_SCHEMA = "landed_at timestamp_ntz, run_id string, path string"


def _log_path(dest: str) -> str:
    return f"{dest.rstrip('/')}/_landings"


def current_landing(spark: SparkSession, dest: str) -> str | None:
    """Folder of the newest landing logged in the landing area ``dest`` (None before the first)."""
    if not path_exists(spark, _log_path(dest)):
        return None
    latest = read_table(spark, _log_path(dest), LOG_SCHEMA).orderBy(F.col("landed_at").desc(), F.col("run_id").desc())
    row = latest.select("path").first()
    return row["path"] if row else None


def land_tables(spark: SparkSession, root: str, run: str, names: Sequence[str]) -> dict[str, str]:
    """Write the named tables of an export to the new folder ``run``, partitioned by tax year, and return their paths."""
    def land(name: str) -> tuple[str, str]:
        path = table_path(run, name)
        write_table(landed(read_legacy(spark, root, name), name), path, partition_by=[YEAR_COLUMN] if YEAR_COLUMNS[name] else ())
        return name, path

    # The tables are independent, so their writes run as concurrent Spark jobs sharing the cluster.
    with ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        return dict(pool.map(land, names))


INGEST_SCHEMA = [("table_name", "string"), ("rows_landed", "bigint"), ("year_column", "string")]


def ingest_legacy_snapshot(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Land every legacy table in a new folder of the landing area ``dest``, log it as current, count what landed."""
    run_id = uuid.uuid4().hex
    run = f"{dest.rstrip('/')}/runs/{run_id}"

    paths = land_tables(spark, root, run, LEGACY_TABLES)
    # Logged only once every table has landed: a failed landing never becomes current.
    entry = spark.createDataFrame([(run_id, run)], "run_id string, path string").select(
        F.current_timestamp().cast("timestamp_ntz").alias("landed_at"), "run_id", "path")
    write_table(entry, _log_path(dest), mode="append")
    out = {name: read_table(spark, paths[name]) for name in LEGACY_TABLES}
    counts = _counts(out, "rows_landed")
    years = spark.createDataFrame([(n, YEAR_COLUMN if YEAR_COLUMNS[n] else None) for n in LEGACY_TABLES],
                                  "table_name string, year_column string")
    return typed(counts.join(F.broadcast(years), "table_name"), INGEST_SCHEMA)


def run_ingest_legacy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ingest_legacy_snapshot(spark, root, landing_root(spark, root))
