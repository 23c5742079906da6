"""Recorded sales: deeds, sales per deed and date, and the properties each sale covers.

A deed is identified by its volume, page, instrument number, normalised seller
and buyer and its date, compared null-safely (Spark's grouping treats nulls as
equal). Party names differ in case and padding between rows of one deed, so
they are normalised before any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.functions import normalise_text, packed_date, upper_trim
from rollwright.operators import any_flag
from rollwright.plans.base import typed
from rollwright.sources.legacy import read_legacy

DEED_KEY = ["volume", "page", "instrument_number", "seller", "buyer", "deed_date"]


def sale_rows(sale: DataFrame) -> DataFrame:
    """Sale rows with the normalised deed key, sale date and price; exact copies stay, for every job on them to fold."""
    inst = normalise_text("DWINSTNUM")
    return sale.select(
        "PropertyKey", normalise_text("DWVOLUME").alias("volume"), normalise_text("RecordingPage").alias("page"),
        F.when(~inst.rlike("^0+$"), inst).alias("instrument_number"),
        normalise_text("DWSELLER1").alias("seller"), normalise_text("DWBUYER1").alias("buyer"),
        F.coalesce(packed_date("DeedDate"), packed_date("SaleDate")).alias("deed_date"),
        packed_date("SaleDate").alias("sale_date"), normalise_text("DWINSTYPE").alias("instrument_type"),
        "DWPRICE", "DWCONFSAL")


DEED_SCHEMA = [("volume", "string"), ("page", "string"), ("instrument_number", "string"), ("seller", "string"),
               ("buyer", "string"), ("deed_date", "date"), ("instrument_type", "string"), ("property_count", "bigint")]


def deeds(sale: DataFrame) -> DataFrame:
    """One deed per recorded instrument with its type and the number of properties it covers."""
    out = sale_rows(sale).groupBy(*DEED_KEY).agg(F.max("instrument_type").alias("instrument_type"),
                                                 F.count_distinct("PropertyKey").alias("property_count"))
    return typed(out, DEED_SCHEMA)


def run_deeds(spark: SparkSession, root: str) -> DataFrame:
    return deeds(read_legacy(spark, root, "appraisal_sale"))


SALE_SCHEMA = [("volume", "string"), ("page", "string"), ("instrument_number", "string"), ("seller", "string"),
               ("buyer", "string"), ("sale_date", "date"), ("price", "decimal(18,2)"), ("confirmed", "boolean"),
               ("multi_property", "boolean")]


def sales(sale: DataFrame) -> DataFrame:
    """One sale per deed and sale date at the highest price; multi-property when the deed covers several.

    Rows are folded per deed and date first; a window over those few rows then
    sees whether the deed's smallest and largest property differ.
    """
    per_sale = sale_rows(sale).groupBy(*DEED_KEY, "sale_date").agg(
        F.max("DWPRICE").alias("price"), any_flag(upper_trim("DWCONFSAL") == F.lit("Y")).alias("confirmed"),
        F.min("PropertyKey").alias("_low"), F.max("PropertyKey").alias("_high"))
    deed = Window.partitionBy(*DEED_KEY)
    several = F.coalesce(F.min("_low").over(deed) != F.max("_high").over(deed), F.lit(False))
    return typed(per_sale.withColumn("multi_property", several).filter(F.col("sale_date").isNotNull()), SALE_SCHEMA)


def run_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales(read_legacy(spark, root, "appraisal_sale"))


LINK_SCHEMA = [("property_key", "bigint"), ("sale_date", "date"), ("seller", "string"), ("buyer", "string")]


def sale_properties(sale: DataFrame) -> DataFrame:
    """Each sold property linked to its sale by date and normalised parties."""
    rows = sale_rows(sale).filter(F.col("sale_date").isNotNull())
    out = rows.select(F.col("PropertyKey").alias("property_key"), "sale_date", "seller", "buyer").distinct()
    return typed(out, LINK_SCHEMA)


def run_sale_properties(spark: SparkSession, root: str) -> DataFrame:
    return sale_properties(read_legacy(spark, root, "appraisal_sale"))
