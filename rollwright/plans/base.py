"""Shared derivations of the legacy hub tables used by several jobs.

* account rows: one per year, property, owner and trimmed jurisdiction code,
  the highest legacy version winning;
* appraisal-district (CAD) rows: one per year and property;
* unit versions: one per trimmed unit code and year.

Each takes the columns it needs, so the shuffle that picks the latest version
carries only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.operators import latest_version
from rollwright.sources.legacy import scan_years

ACCOUNT_KEY = ("year", "PropertyKey", "OwnerKey", "unit_code")
PROPERTY_KEY = ("year", "PropertyKey")


def account_rows(aa: DataFrame) -> DataFrame:
    """Account rows (already year-parsed) with the trimmed jurisdiction code as ``unit_code``."""
    return aa.withColumn("unit_code", F.trim(F.col("JurisdictionCd")))


def latest_accounts(aa: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Highest-version row per year, property, owner and unit."""
    rows = account_rows(aa)
    if cols is not None:
        rows = rows.select(*dict.fromkeys([*ACCOUNT_KEY, "cID", *cols]))
    return latest_version(rows, list(ACCOUNT_KEY))


def latest_account_values(aa: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Highest-version row per account key, carrying only values computed from each row.

    The values are computed before the shuffle that picks the version, so the
    shuffle moves the key, the version and those values instead of the source
    columns they come from.
    """
    rows = account_rows(aa).select(*ACCOUNT_KEY, "cID", *[e.alias(n) for n, e in values.items()])
    return latest_version(rows, list(ACCOUNT_KEY))


def cad_rows(aa: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Highest-version appraisal-district row (trimmed code ``CAD``) per year and property."""
    rows = account_rows(aa).filter(F.col("unit_code") == F.lit("CAD"))
    if cols is not None:
        rows = rows.select(*dict.fromkeys([*PROPERTY_KEY, "cID", *cols]))
    return latest_version(rows, list(PROPERTY_KEY))


def unit_versions(tj: DataFrame) -> DataFrame:
    """Highest-version taxing-unit row per trimmed code and year."""
    return latest_version(tj.withColumn("unit_code", F.trim(F.col("JurisdictionCode"))), ["unit_code", "year"])


def accounts_of(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return scan_years(spark, root, "appraisal_account", lo, hi)


def typed(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Project to the output schema: named columns cast to their declared types, in order.

    A value that does not fit its declared type (an overflowing product of
    dirty factors, say) becomes null instead of failing the whole run, as a
    plain cast would under ANSI mode.
    """
    return df.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in schema])
