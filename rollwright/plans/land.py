"""Land segments and their market-factor adjustments.

Each land row carries two pricing models: the market model (``MarketClass``)
and, for special-use land, the agricultural or timber model (``DWACLASS``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT
from rollwright.functions import blank_null, is_yes, upper_trim
from rollwright.operators import first_per_group, latest_version
from rollwright.plans.base import typed
from rollwright.sources.legacy import of_kind, scan_years

MONEY = "decimal(18,2)"
SIZE = "decimal(18,3)"
LAND_KEY = ["year", "PropertyKey", "DWLNDSEQ"]
# Special-use class prefixes and the model family they select.
SPECIAL_USE_FAMILIES = (("TIM", "TIM"), ("AG", "AG"))


def latest_land(land: DataFrame) -> DataFrame:
    return latest_version(land, LAND_KEY)


def special_use_family(cls: Column) -> Column:
    out = F.lit(None).cast("string")
    for prefix, family in reversed(SPECIAL_USE_FAMILIES):
        out = F.when(cls.startswith(prefix), F.lit(family)).otherwise(out)
    return out


# Pricing models by type; where a class is in several, the first of these types counts.
MODEL_TYPES = ("AC", "LOT", "AG", "FF", "TIM")
MODEL_SCHEMA = [("year", "int"), ("model_type", "string"), ("model_class", "string"), ("model_key", "bigint"), ("unit_price", MONEY)]


def land_models(codes: DataFrame) -> DataFrame:
    """The pricing models of all types (acreage, lot, agricultural, front foot, timber) as one table."""
    return typed(of_kind(codes, "land_model").select(
        "year", upper_trim("ModelType").alias("model_type"), upper_trim("ModelClass").alias("model_class"),
        F.col("ModelKey").alias("model_key"), F.col("UnitPrice").alias("unit_price")), MODEL_SCHEMA).distinct()


def fill_model_years(models: DataFrame, years: Sequence[int]) -> DataFrame:
    """The models, with copies for each of ``years`` that lacks a type: those of the nearest later year that has it.

    ``source_year`` is the year a model was made for. A type without a later year stays missing.
    """
    held = models.select("year", "model_type").distinct()
    wanted = held.select("model_type").distinct().select("model_type", F.explode(F.lit(list(years))).alias("filled"))
    later = (wanted.join(held, "model_type").filter("year >= filled").groupBy("model_type", "filled").agg(F.min("year").alias("year"))
             .filter("year > filled"))
    copies = models.join(later, ["model_type", "year"]).withColumn("source_year", F.col("year")).drop("year").withColumnRenamed("filled", "year")
    return models.withColumn("source_year", F.col("year")).unionByName(copies)


def run_land_models(spark: SparkSession, root: str) -> DataFrame:
    """Land models of the conversion window's years, none without those it needs as far as later years have them."""
    return fill_model_years(land_models(scan_years(spark, root, "code_record")), DEFAULT.years())


def model_of(models: DataFrame, side: str, types: Sequence[str]) -> DataFrame:
    """The one model of each year and class among ``types``, under the names that ``side`` of a land row gives it."""
    rank = F.array_position(F.lit(list(types)), F.col("model_type"))
    picked = first_per_group(models.filter(F.col("model_type").isin(*types)), ["year", "model_class"], [rank, "model_key"])
    return picked.select("year", F.col("model_class").alias(f"{side}_class"), F.col("model_type").alias(f"{side}_type"),
                         F.col("model_key").alias(f"{side}_key"))


SEGMENT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("land_seq", "int"), ("use_code", "string"),
                  ("market_model", "string"), ("special_use_class", "string"), ("special_use_model", "string"),
                  ("market_source", "string"), ("size", SIZE), ("homesite_size", SIZE), ("non_homesite_size", SIZE),
                  ("market_factor_pct", "decimal(12,6)"), ("unit_price", MONEY), ("market_value", MONEY),
                  ("special_use_value", MONEY), ("restricted_timber", "boolean"), ("market_model_type", "string"),
                  ("market_model_key", "bigint"), ("special_use_model_key", "bigint")]


def land_segments(land: DataFrame, models: DataFrame) -> DataFrame:
    """Land rows with both pricing models, size and the homesite split.

    The market value is the override when positive, else the flat value when
    positive, else the calculated value; the special-use value likewise takes
    its flat value before its calculated value. A homesite flag that is
    neither ``Y`` nor ``N`` counts the size on both sides, as the legacy load did.
    Land of a class that no model prices stays, without a model.
    """
    rows = latest_land(land)
    hs = upper_trim("DWHOMSITE")
    size = F.col("LandSize")
    aclass = F.upper(blank_null("DWACLASS"))
    c = F.col
    out = rows.select(
        "year", c("PropertyKey").alias("property_key"), c("DWLNDSEQ").alias("land_seq"),
        F.upper(blank_null("PropUse")).alias("use_code"), F.upper(blank_null("MarketClass")).alias("market_model"),
        aclass.alias("special_use_class"), special_use_family(aclass).alias("special_use_model"),
        upper_trim("DWMSOURCE").alias("market_source"), size.alias("size"),
        F.when(F.coalesce(hs, F.lit("")) != F.lit("N"), size).otherwise(F.lit(0)).alias("homesite_size"),
        F.when(F.coalesce(hs, F.lit("")) != F.lit("Y"), size).otherwise(F.lit(0)).alias("non_homesite_size"),
        F.coalesce(c("DWMFACTOR") * F.lit(100), F.lit(100)).alias("market_factor_pct"),
        c("DWMUNIT").alias("unit_price"),
        F.when(c("DWMOVER") > 0, c("DWMOVER")).when(c("MarketFlatValue") > 0, c("MarketFlatValue"))
        .otherwise(c("DWMCALC")).alias("market_value"),
        F.when(aclass.isNull(), F.lit(None)).when(c("DWAFLAT") > 0, c("DWAFLAT")).otherwise(c("DWACALC"))
        .alias("special_use_value"),
        is_yes("DWRTIMBER").alias("restricted_timber"))
    market = model_of(models, "market_model", MODEL_TYPES).withColumnRenamed("market_model_class", "market_model")
    special = model_of(models, "special_use_model", ("AG", "TIM")).withColumnRenamed("special_use_model_class", "special_use_class")
    priced = out.join(market, ["year", "market_model"], "left").join(special, ["year", "special_use_class"], "left")
    return typed(priced, SEGMENT_SCHEMA)


def run_land_segments(spark: SparkSession, root: str) -> DataFrame:
    return land_segments(scan_years(spark, root, "appraisal_land"), land_models(scan_years(spark, root, "code_record")))


ADJUSTMENT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("land_seq", "int"),
                     ("adjustment_percent", "decimal(12,6)")]


def land_adjustments(land: DataFrame) -> DataFrame:
    """An adjustment of 100 x the market factor for the latest land rows whose factor is below one."""
    rows = latest_land(land).filter(F.col("DWMFACTOR") < 1)
    out = rows.select("year", F.col("PropertyKey").alias("property_key"), F.col("DWLNDSEQ").alias("land_seq"),
                      (F.col("DWMFACTOR") * F.lit(100)).alias("adjustment_percent"))
    return typed(out, ADJUSTMENT_SCHEMA)


def run_land_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return land_adjustments(scan_years(spark, root, "appraisal_land"))
