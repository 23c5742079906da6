"""Run settings kept as records, so that every job reads the same ones and earlier ones can be looked up.

A record is a JSON document. Changing a setting appends a new record in which
all other members keep their value and type; the newest record counts. Readers
take a setting as a one-row table, so that it can stand in a filter as a
scalar subquery, which prunes the partitions of a landed table while the job runs.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import patch_json
from rollwright.sources.sinks import write_table

RECORD_SCHEMA = "version bigint, settings string"


def store_settings(spark: SparkSession, folder: str, cfg: RunConfig = DEFAULT) -> None:
    """Begin the records in ``folder`` with the given settings."""
    first = spark.createDataFrame([(1, json.dumps(asdict(cfg)))], RECORD_SCHEMA)
    write_table(first, folder)


def current_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record."""
    return spark.read.schema(RECORD_SCHEMA).parquet(folder).orderBy(F.desc("version")).limit(1)


def record_setting(spark: SparkSession, folder: str, name: str, value: DataFrame) -> None:
    """Append a record in which setting ``name`` has the value of the one-row, one-column table ``value``."""
    new = F.lit(value.first()[0])
    changed = current_settings(spark, folder).select((F.col("version") + 1).alias("version"),
                                                     patch_json("settings", name, new).alias("settings"))
    # The record is read before the folder grows by it.
    write_table(spark.createDataFrame(changed.collect(), RECORD_SCHEMA), folder, mode="append")


def setting(spark: SparkSession, folder: str, name: str, dtype: str) -> DataFrame:
    """One setting of the newest record as a one-row table."""
    return current_settings(spark, folder).select(F.get_json_object("settings", f"$.{name}").cast(dtype).alias(name))
