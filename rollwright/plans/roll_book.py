"""The roll book: every account of a year in the order of its owners' names, as it is printed and certified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import upper_trim
from rollwright.operators import latest_version
from rollwright.operators.ordering import in_order, number_in_order
from rollwright.plans.base import account_rows, typed
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years

ROLL_SCHEMA = [("year", "int"), ("line_number", "bigint"), ("owner_name", "string"), ("property_key", "bigint"),
               ("owner_key", "bigint"), ("market_value", "decimal(18,2)"), ("appraised_value", "decimal(18,2)"),
               ("carried_forward", "decimal(28,2)")]


def appraisal_roll(aa: DataFrame, ov: DataFrame, folder: str) -> DataFrame:
    """Accounts of the appraisal district by year and owner name, with line numbers and the appraised value carried forward.

    Confidential owners are listed as such, unknown ones without a name.
    ``folder`` takes the sorted lines while they are numbered.
    """
    cad = account_rows(aa).filter(F.col("unit_code") == F.lit("CAD"))
    accounts = latest_version(cad.select("year", "PropertyKey", "OwnerKey", "cID", "TotalMarketVal", "TotalAppraisedVal"),
                              ["year", "PropertyKey", "OwnerKey"])
    hidden = F.coalesce(upper_trim("ConfidentialOwner") == F.lit("T"), F.lit(False))
    names = latest_version(ov.select("OwnerKey", "cID", "OwnerNameOne", "ConfidentialOwner"), ["OwnerKey"]).select(
        "OwnerKey", F.when(hidden, F.lit("CONFIDENTIAL OWNER")).otherwise(upper_trim("OwnerNameOne")).alias("owner_name"))
    lines = accounts.join(names, "OwnerKey", "left").select(
        "year", F.coalesce("owner_name", F.lit("")).alias("owner_name"), F.col("PropertyKey").alias("property_key"),
        F.col("OwnerKey").alias("owner_key"), F.col("TotalMarketVal").alias("market_value"),
        F.col("TotalAppraisedVal").alias("appraised_value"))
    numbered = number_in_order(lines, ["owner_name", "property_key", "owner_key"], folder, within=["year"],
                               running={"carried_forward": "appraised_value"})
    return typed(numbered, ROLL_SCHEMA)


def write_roll(roll: DataFrame, dest: str) -> None:
    """Write the roll with a folder for each year; its files, in the order of their names, hold the lines in order."""
    in_order(roll, ["year", "line_number"]).write.partitionBy("year").parquet(dest)


def run_appraisal_roll(spark: SparkSession, root: str) -> DataFrame:
    folder = work_path(spark, "roll", fresh=True)
    roll = appraisal_roll(scan_years(spark, root, "appraisal_account"), read_legacy(spark, root, "owner_version"), f"{folder}/lines")
    write_roll(roll, f"{folder}/roll")
    return typed(spark.read.parquet(f"{folder}/roll"), ROLL_SCHEMA)
