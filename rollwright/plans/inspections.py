"""Property inspections opened from legacy account flags.

Each flag (a year, a property and a flag type and code, described through an
optional code table) asks for an inspection. Per property and flag description
the earliest flagged year from the first inspection year on opens one
inspection, active from 1 January of that year. It is complete when the
property's latest appraisal-district appraisal, of any year, is on or after
that date. Properties without an appraisal-district row get no inspection.

Both the earliest year per (property, description) and the latest appraisal
per property are aggregates with map-side combine, so a property or a
description with very many flags is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import blank_null, packed_date, upper_trim, year_start
from rollwright.plans.base import accounts_of, typed
from rollwright.sources.legacy import of_kind, read_legacy, scan_years

INSPECTION_SCHEMA = [("property_key", "bigint"), ("active_date", "date"), ("reason", "string"), ("notes", "string"),
                     ("completed", "boolean")]
# Every inspection opened from a legacy flag carries this reason.
LEGACY_REASON = "Legacy"
# Flags before this year open no inspection.
FIRST_INSPECTION_YEAR = 2019
FLAG_COLUMNS = ("year", "PropertyKey", "flag_type", "flag_code")


def latest_appraisals(aa: DataFrame) -> DataFrame:
    """Latest appraisal date per property over its appraisal-district rows of every year (null if none parse)."""
    cad = aa.filter(F.trim(F.col("JurisdictionType")) == F.lit("CAD"))
    return cad.groupBy("PropertyKey").agg(F.max(packed_date("AppraisalDt")).alias("latest_appraisal"))


def inspections(flags: DataFrame, aa: DataFrame, codes: DataFrame | None = None,
                cfg: RunConfig = DEFAULT) -> DataFrame:
    """One inspection per property and flag description, from its earliest flagged year.

    ``flags`` holds ``year, PropertyKey, flag_type, flag_code``; ``codes``
    (``flag_type, flag_code, description``, one row per type and code)
    describes them, and a flag without a description is described by null.
    """
    f = flags.select(*FLAG_COLUMNS).filter(F.col("year").between(FIRST_INSPECTION_YEAR, cfg.last_year))
    if codes is not None:
        f = f.join(codes.select("flag_type", "flag_code", "description"), ["flag_type", "flag_code"], "left")
    else:
        f = f.withColumn("description", F.lit(None).cast("string"))
    earliest = f.groupBy("PropertyKey", "description").agg(F.min("year").alias("year"))
    joined = earliest.join(latest_appraisals(aa), "PropertyKey")
    active = year_start(F.col("year"))
    out = joined.select(
        F.col("PropertyKey").alias("property_key"), active.alias("active_date"), F.lit(LEGACY_REASON).alias("reason"),
        F.col("description").alias("notes"),
        F.coalesce(F.col("latest_appraisal") >= active, F.lit(False)).alias("completed"))
    return typed(out, INSPECTION_SCHEMA)


def run_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Inspections from the account flags of the export, described by its flag codes."""
    flags = of_kind(scan_years(spark, root, "property_record"), "account_flag").select(
        "year", "PropertyKey", upper_trim("FlagType").alias("flag_type"), upper_trim("FlagCode").alias("flag_code"))
    codes = of_kind(read_legacy(spark, root, "code_record"), "flag_code").groupBy(
        upper_trim("FlagCategoryType").alias("flag_type"), upper_trim("FlagCode").alias("flag_code")).agg(
        F.max(blank_null("FlagDescription")).alias("description"))
    return inspections(flags, accounts_of(spark, root), codes)
