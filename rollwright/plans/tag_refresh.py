"""A review tag table that the veteran cleanup reloads without touching tags that others set."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.config import DEFAULT
from rollwright.plans.base import typed
from rollwright.plans.qualifications import review_tags
from rollwright.sources.sinks import load_table, path_exists, read_table, replace_partitions, stamp

CLEANUP = "cleanup"
TAG_KEY = ["property_key", "year", "tag"]
TAG_SCHEMA = [("property_key", "bigint"), ("year", "int"), ("tag", "string"), ("created_by", "string")]


def cleanup_tags(eq: DataFrame, year: int) -> DataFrame:
    """Tags of one year's properties whose veteran code converts to the undetermined code, stamped with the load time."""
    tags = review_tags(eq, replace(DEFAULT, current_year=year))
    return stamp(tags.select("property_key", F.lit(year).alias("year"), "tag"), CLEANUP)


def register_tags(spark: SparkSession, tags: DataFrame, codes: str) -> None:
    """Add each tag that the code table at ``codes`` lacks, with an explanation; a second call adds nothing."""
    new = tags.select(F.col("tag").alias("code")).distinct().withColumn(
        "explanation", F.concat(F.lit("Veteran code to settle by hand: "), F.regexp_replace("code", "^[^:]*: ", ""),
                                F.lit(f" ({rules.UNDETERMINED_VETERAN} is undetermined)")))
    if path_exists(spark, codes):
        new = new.join(spark.read.parquet(codes).select("code"), "code", "left_anti")
    load_table(new, codes, CLEANUP)


def refresh_review_tags(spark: SparkSession, eq: DataFrame, table: str, codes: str, year: int = DEFAULT.current_year) -> DataFrame:
    """Replace the cleanup's tags in the tag table at ``table`` by those of ``year`` and return the whole table.

    The table is partitioned by who set a tag, so only the cleanup's own
    partition is rewritten. A tag that someone else has set already is not
    added again. Repeating the refresh changes nothing but the load time.
    """
    new = cleanup_tags(eq, year)
    register_tags(spark, new, codes)
    others = read_table(spark, table).filter(~F.col("created_by").eqNullSafe(CLEANUP))
    replace_partitions(spark, new.join(others.select(*TAG_KEY), TAG_KEY, "left_anti"), table, "created_by", [CLEANUP])
    return typed(read_table(spark, table), TAG_SCHEMA)
