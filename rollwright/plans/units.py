"""Taxing units: the unit directory, yearly rates, granted exemptions and a re-runnable version load.

``taxing_jurisdiction`` is a small fixed dimension (a few hundred rows per
year), so these jobs are cheap; the latest-version picks still run as keyed
windows so they scale with any number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import decode, upper_trim
from rollwright.operators import first_per_group
from rollwright.plans.base import typed, unit_versions
from rollwright.session import work_path
from rollwright.sources.legacy import scan_years
from rollwright.sources.sinks import path_exists, read_table, write_table

MONEY = "decimal(18,2)"
RATE = "decimal(9,6)"


def _units(tj: DataFrame) -> DataFrame:
    return tj.withColumn("unit_code", F.trim(F.col("JurisdictionCode")))


UNIT_SCHEMA = [("unit_code", "string"), ("unit_name", "string"), ("unit_type_code", "string"),
               ("unit_type_name", "string"), ("last_year", "int"), ("active", "boolean")]


def taxing_units(tj: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per unit code from its last year's latest version; inactive if last seen before the window."""
    last = first_per_group(_units(tj), ["unit_code"], [F.col("year").desc(), F.col("cID").desc()])
    type_code = F.trim(F.col("JurisdictionType"))
    out = last.select(
        "unit_code", F.trim(F.col("JurisdictionName")).alias("unit_name"), type_code.alias("unit_type_code"),
        decode(type_code, rules.UNIT_TYPE_NAMES).alias("unit_type_name"), F.col("year").alias("last_year"),
        (F.col("year") >= F.lit(cfg.first_year)).alias("active"))
    return typed(out, UNIT_SCHEMA)


def run_taxing_units(spark: SparkSession, root: str) -> DataFrame:
    return taxing_units(scan_years(spark, root, "taxing_jurisdiction"))


RATE_SCHEMA = [("unit_code", "string"), ("year", "int"), ("total_rate", RATE), ("is_rate", RATE), ("mo_rate", RATE),
               ("has_ceiling", "boolean")]


def unit_tax_rates(tj: DataFrame) -> DataFrame:
    """Rate breakdown and tax-ceiling flag per unit and year from the latest version."""
    v = unit_versions(tj)
    out = v.select("unit_code", "year", F.col("TotalTaxRate").alias("total_rate"),
                   F.col("JurisdictionISRate").alias("is_rate"), F.col("MORate").alias("mo_rate"),
                   F.coalesce(upper_trim("FrozenTaxCeilingFlag") == F.lit("Y"), F.lit(False)).alias("has_ceiling"))
    return typed(out, RATE_SCHEMA)


def run_unit_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    return unit_tax_rates(scan_years(spark, root, "taxing_jurisdiction"))


# Exemptions a unit grants: code, local amount, state amount, local percent (homestead only).
UNIT_GRANTS = (
    ("HS", "LocalGenHSValGrnt", "StateGenHSValGrnt", "LocalGenHSPctGrnt"),
    ("OV65", "LocalOV65ValGrnt", "StateOV65ValGrnt", None),
    ("DP", "LocalDPValGrnt", "StateDPValGrnt", None),
)

GRANT_SCHEMA = [("unit_code", "string"), ("year", "int"), ("exemption_code", "string"), ("local_amount", MONEY),
                ("state_amount", MONEY), ("local_percent", "decimal(12,6)")]


def unit_exemptions(tj: DataFrame) -> DataFrame:
    """One row per unit, year and granted exemption whose local or state amount is positive."""
    v = unit_versions(tj)
    groups = []
    for code, local, state, pct in UNIT_GRANTS:
        groups.append(F.struct(
            (F.coalesce(F.col(local) > 0, F.lit(False)) | F.coalesce(F.col(state) > 0, F.lit(False))).alias("keep"),
            F.lit(code).alias("exemption_code"),
            F.coalesce(F.col(local), F.lit(0)).cast(MONEY).alias("local_amount"),
            F.coalesce(F.col(state), F.lit(0)).cast(MONEY).alias("state_amount"),
            ((F.col(pct) * F.lit(100)) if pct else F.lit(None)).cast("decimal(12,6)").alias("local_percent")))
    rows = v.select("unit_code", "year", F.inline(F.filter(F.array(*groups), lambda s: s["keep"])))
    return typed(rows, GRANT_SCHEMA)


def run_unit_exemptions(spark: SparkSession, root: str) -> DataFrame:
    return unit_exemptions(scan_years(spark, root, "taxing_jurisdiction"))


VERSION_SCHEMA = [("unit_code", "string"), ("year", "int"), ("unit_name", "string"), ("source_cid", "bigint")]


def unit_version_rows(tj: DataFrame) -> DataFrame:
    """Load candidates: trimmed code and name with the legacy version."""
    return _units(tj).select("unit_code", "year", F.trim(F.col("JurisdictionName")).alias("unit_name"),
                             F.col("cID").alias("source_cid"))


def load_unit_versions(spark: SparkSession, tj: DataFrame, dest: str) -> DataFrame:
    """Append the unit-years that the table at ``dest`` lacks (lowest version of a repeated key) and return the table.

    Rows already there are never rewritten, so loading the same source again adds nothing.
    """
    ddl = ", ".join(f"{n} {t}" for n, t in VERSION_SCHEMA)
    key = ["unit_code", "year"]
    new = typed(first_per_group(unit_version_rows(tj), key, [F.col("source_cid").asc()]), VERSION_SCHEMA)
    if path_exists(spark, dest):
        new = new.join(read_table(spark, dest, ddl).select(*key).distinct(), key, "left_anti").select(*new.columns)
    write_table(new, dest, mode="append")
    return read_table(spark, dest, ddl)


def run_unit_versions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the unit versions twice into one table; the second load adds nothing."""
    tj = scan_years(spark, root, "taxing_jurisdiction")
    dest = work_path(spark, "unit_versions", fresh=True)
    load_unit_versions(spark, tj, dest)
    return load_unit_versions(spark, tj, dest)
