"""Yearly notices of appraised value, one for each owner of each property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import blank_null
from rollwright.operators import filter_by_scalar, latest_version, nest_children
from rollwright.plans.base import account_rows, typed
from rollwright.plans.settings import record_setting, setting, store_settings
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years

MONEY = "decimal(18,2)"
NOTICE_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("owner_name", "string"),
                 ("address_lines", "array<string>"), ("city", "string"), ("state", "string"), ("postal_code", "string"),
                 ("country", "string"), ("market_value", MONEY), ("appraised_value", MONEY), ("prior_market_value", MONEY),
                 ("prior_appraised_value", MONEY),
                 ("units", f"array<struct<unit_code:string,taxable_value:{MONEY},levy:{MONEY}>>")]
ADDRESS = ("Attention", "Address1", "Address2", "Address3")


def value_notices(aa: DataFrame, ov: DataFrame, current_year: DataFrame) -> DataFrame:
    """Address, this and last year's values, and what every taxing unit takes, for each owner of the current year.

    ``current_year`` is a one-row table. The property's values are those of its
    latest appraisal-district row, whoever owns it; a missing row gives nulls.
    Owners without a name on file have no address lines.
    """
    year = current_year.columns[0]
    two_years = filter_by_scalar(filter_by_scalar(aa, "year", current_year, "<="), "year", current_year.select(F.col(year) - 1), ">=")
    rows = account_rows(two_years).select("year", "PropertyKey", "OwnerKey", "unit_code", "cID", "TotalMarketVal", "TotalAppraisedVal",
                                          "TotalTaxableVal", "TotalTaxLevy")
    this_year = F.col("year") == current_year.scalar()
    district = F.col("unit_code") == F.lit("CAD")

    def latest(value: str, when: Column) -> Column:
        return F.max_by(value, F.when(when, F.col("cID")))

    values = rows.filter(district).groupBy("PropertyKey").agg(
        latest("TotalMarketVal", this_year).alias("market_value"), latest("TotalAppraisedVal", this_year).alias("appraised_value"),
        latest("TotalMarketVal", ~this_year).alias("prior_market_value"), latest("TotalAppraisedVal", ~this_year).alias("prior_appraised_value"))
    owned = latest_version(rows.filter(this_year & (F.col("OwnerKey") != 0)), ["year", "PropertyKey", "OwnerKey", "unit_code"])
    units = nest_children(
        owned.select("year", "PropertyKey", "OwnerKey", F.when(~district, F.struct(
            "unit_code", F.col("TotalTaxableVal").alias("taxable_value"), F.col("TotalTaxLevy").alias("levy"))).alias("unit")),
        ["year", "PropertyKey", "OwnerKey"], ["unit"], "units")
    lines = F.array(*[blank_null(c) for c in ADDRESS])
    owners = latest_version(ov, ["OwnerKey"]).select(
        "OwnerKey", blank_null("OwnerNameOne").alias("owner_name"), F.filter(lines, lambda line: line.isNotNull()).alias("address_lines"),
        blank_null("City").alias("city"), blank_null("State").alias("state"), blank_null("PostalCode").alias("postal_code"),
        blank_null("Country").alias("country"))
    out = (units.join(values, "PropertyKey", "left").join(owners, "OwnerKey", "left")
           .withColumns({"property_key": F.col("PropertyKey"), "owner_key": F.col("OwnerKey"),
                         "address_lines": F.coalesce("address_lines", F.array().cast("array<string>")),
                         "units": F.filter("units.unit", lambda u: u.isNotNull())}))
    return typed(out, NOTICE_SCHEMA)


def run_value_notices(spark: SparkSession, root: str) -> DataFrame:
    """Record the latest tax year of the accounts as the current one and write the notices of the recorded year."""
    accounts, settings = scan_years(spark, root, "appraisal_account"), work_path(spark, "settings", fresh=True)
    store_settings(spark, settings)
    record_setting(spark, settings, "current_year", accounts.agg(F.max("year")))
    return value_notices(accounts, read_legacy(spark, root, "owner_version"), setting(spark, settings, "current_year", "int"))
