"""Reinvestment zones: the base value that each taxing unit has frozen, and what the properties inside are worth since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import blank_null, upper_trim
from rollwright.operators import latest_version
from rollwright.plans.base import account_rows, accounts_of, typed
from rollwright.sources.legacy import of_kind, scan_years

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
LINK_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("zone_code", "string"), ("unit_code", "string"),
               ("land_value", MONEY), ("improvement_value", MONEY)]
ZONE_SCHEMA = [("year", "int"), ("zone_code", "string"), ("unit_code", "string"), ("description", "string"), ("base_year", "int"),
               ("base_value", MONEY), ("property_count", "bigint"), ("land_total", TOTAL), ("improvement_total", TOTAL)]


def zone_values(codes: DataFrame) -> DataFrame:
    """Base value per year, zone and taxing unit; zone codes ignore case."""
    zones = of_kind(codes, "zone_value").select(
        "year", upper_trim("ZoneCode").alias("zone_code"), F.trim("JurisdictionCode").alias("unit_code"),
        blank_null("ZoneDescription").alias("description"), F.col("BaseYear").alias("base_year"), F.col("BaseValue").alias("base_value"))
    key = ["year", "zone_code", "unit_code"]
    return zones.groupBy(*key).agg(F.max(F.struct("base_year", "base_value", "description")).alias("z")).select(*key, "z.*")


def zone_properties(records: DataFrame, codes: DataFrame, aa: DataFrame) -> DataFrame:
    """Land and building value of each property in a zone, for each unit that takes part in the zone and taxes the property.

    A property in several zones counts in the one with the lowest code. Values
    come from the unit's own latest account row.
    """
    zoned = of_kind(records, "property_zone").filter(F.trim("ZoneCode") != "").groupBy("year", "PropertyKey").agg(
        F.min(upper_trim("ZoneCode")).alias("zone_code"))
    units = zone_values(codes).select("year", "zone_code", "unit_code")
    inside = account_rows(aa).select("year", "PropertyKey", "unit_code", "cID", "TotalLandVal", "TotalImprovementVal").join(
        zoned.join(units, ["year", "zone_code"]), ["year", "PropertyKey", "unit_code"])
    rows = latest_version(inside, ["year", "PropertyKey", "unit_code"])
    return typed(rows.select("year", F.col("PropertyKey").alias("property_key"), "zone_code", "unit_code",
                             F.col("TotalLandVal").alias("land_value"), F.col("TotalImprovementVal").alias("improvement_value")), LINK_SCHEMA)


def reinvestment_zones(records: DataFrame, codes: DataFrame, aa: DataFrame) -> DataFrame:
    """Each zone's base value per unit and year beside the number and values of the properties linked to it."""
    key = ["year", "zone_code", "unit_code"]
    linked = zone_properties(records, codes, aa).groupBy(*key).agg(
        F.count(F.lit(1)).alias("property_count"), F.sum("land_value").alias("land_total"), F.sum("improvement_value").alias("improvement_total"))
    return typed(zone_values(codes).join(linked, key, "left").fillna(0, ["property_count", "land_total", "improvement_total"]), ZONE_SCHEMA)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return scan_years(spark, root, "property_record"), scan_years(spark, root, "code_record"), accounts_of(spark, root)


def run_zone_properties(spark: SparkSession, root: str) -> DataFrame:
    return zone_properties(*_tables(spark, root))


def run_reinvestment_zones(spark: SparkSession, root: str) -> DataFrame:
    return reinvestment_zones(*_tables(spark, root))
