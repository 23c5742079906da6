"""Audits of the account table: taxable balance, orphans, flag profile, unconverted amounts,
value identities, re-issued rows and row validation with quarantine.

Each audit is one pass over the latest account rows (or the raw rows where
the audit is about the raw values) and reports only the failing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.functions import blank_null, is_yes, not_blank
from rollwright.functions.core import NBSP
from rollwright.operators.ordering import in_order
from rollwright.plans.base import ACCOUNT_KEY, accounts_of, latest_account_values, latest_accounts, typed
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years
from rollwright.sources.sinks import read_table, write_table

MONEY = "decimal(18,2)"


def _account_key() -> list[Column]:
    return [F.col("year"), F.col("PropertyKey").alias("property_key"), F.col("OwnerKey").alias("owner_key"),
            F.col("unit_code")]


def group_fires(g: rules.ExemptionGroup) -> Column:
    return not_blank(g.flag) if g.flag == rules.VETERAN_FLAG else is_yes(g.flag)


def exemption_total() -> Column:
    """Sum of the amounts of every firing exemption group (null amounts count as 0)."""
    total = F.lit(0).cast(MONEY)
    for g in rules.EXEMPTION_GROUPS:
        for amount in g.amounts:
            total = total + F.when(group_fires(g), F.coalesce(F.col(amount), F.lit(0))).otherwise(F.lit(0))
    return total


BALANCE_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
                  ("market_value", MONEY), ("net_appraised", MONEY), ("exemption_total", MONEY),
                  ("taxable_value", MONEY), ("difference", MONEY)]


def audit_taxable_balance(aa: DataFrame) -> DataFrame:
    """Latest account rows whose net appraised value minus exemptions (floored at 0) is not the taxable value.

    The exemption total is summed where each row is read, so the version pick
    shuffles one total instead of the thirty flag and amount columns.
    """
    acc = latest_account_values(aa, {c: F.col(c) for c in ["TotalMarketVal", "TotalAppraisedVal", "TotalTaxableVal"]}
                                | {"exemption_total": exemption_total()})
    net = F.col("TotalAppraisedVal") - F.col("exemption_total")
    expected = F.when(net.isNotNull(), F.greatest(net, F.lit(0)))
    acc = acc.withColumn("expected", expected)
    bad = ~F.coalesce(F.col("expected") == F.col("TotalTaxableVal"), F.lit(False))
    out = acc.filter(bad).select(
        *_account_key(), F.col("TotalMarketVal").alias("market_value"), F.col("TotalAppraisedVal").alias("net_appraised"),
        "exemption_total", F.col("TotalTaxableVal").alias("taxable_value"),
        (F.col("TotalTaxableVal") - F.col("expected")).alias("difference"))
    return typed(out, BALANCE_SCHEMA)


def run_audit_taxable_balance(spark: SparkSession, root: str) -> DataFrame:
    """Write the audit with the largest market values first, over as many files as it needs, and return it."""
    report = audit_taxable_balance(accounts_of(spark, root))
    folder = work_path(spark, "balance-audit", fresh=True)
    in_order(report, [F.desc("market_value"), *map(F.asc, ("year", "property_key", "owner_key", "unit_code"))]).write.parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


ORPHAN_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
                 ("reason", "string")]


def audit_orphans(aa: DataFrame, tj: DataFrame) -> DataFrame:
    """Latest account rows whose unit is unknown in that year or whose owner is missing (key 0)."""
    units = tj.select(F.trim(F.col("JurisdictionCode")).alias("unit_code"), "year").distinct() \
        .withColumn("_known", F.lit(True))
    acc = latest_accounts(aa, []).join(units, ["unit_code", "year"], "left")
    no_unit = F.col("_known").isNull()
    no_owner = F.col("OwnerKey") == F.lit(0)
    reason = (F.when(no_unit & no_owner, F.lit("no_unit_no_owner")).when(no_unit, F.lit("no_unit"))
              .when(no_owner, F.lit("no_owner")))
    out = acc.select(*_account_key(), reason.alias("reason")).filter(F.col("reason").isNotNull())
    return typed(out, ORPHAN_SCHEMA)


def run_audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    return audit_orphans(accounts_of(spark, root), scan_years(spark, root, "taxing_jurisdiction"))


PROFILE_SCHEMA = [("column_name", "string"), ("value", "string"), ("row_count", "bigint"), ("fires", "boolean")]


def audit_code_profile(aa_raw: DataFrame) -> DataFrame:
    """Frequency of every raw value of each exemption flag column, with whether the ledger fires on it.

    The flag columns are unpivoted in one pass; the aggregation is partial on
    the map side, so only (column, value, count) triples are shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(g.flag).alias("column_name"), F.col(g.flag).alias("value"),
                               group_fires(g).alias("fires")) for g in rules.EXEMPTION_GROUPS])
    # Copies share their version (cID), so distinct (version, flags) equals distinct whole rows, with a narrow shuffle.
    flags = [g.flag for g in rules.EXEMPTION_GROUPS]
    rows = aa_raw.select("cID", *flags).distinct().select(F.inline(pairs))
    out = rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"), F.max("fires").alias("fires"))
    return typed(out, PROFILE_SCHEMA)


def run_audit_code_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit_code_profile(read_legacy(spark, root, "appraisal_account"))


UNCONVERTED_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
                      ("column_name", "string"), ("amount", MONEY)]


def audit_unconverted_exemptions(aa: DataFrame) -> DataFrame:
    """Latest account rows carrying a positive amount in a column the ledger never converts."""
    acc = latest_accounts(aa, list(rules.UNCONVERTED_AMOUNTS))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(MONEY).alias("amount"))
                        for c in rules.UNCONVERTED_AMOUNTS])
    rows = acc.select(*_account_key(), F.inline(F.filter(entries, lambda s: F.coalesce(s["amount"] > 0, F.lit(False)))))
    return typed(rows, UNCONVERTED_SCHEMA)


def run_audit_unconverted_exemptions(spark: SparkSession, root: str) -> DataFrame:
    return audit_unconverted_exemptions(accounts_of(spark, root))


SOURCE_CHECK_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
                       ("check_name", "string")]


def audit_source_values(aa: DataFrame, py: DataFrame) -> DataFrame:
    """Latest account rows that break the value identities, carry both caps, or lack a state code."""
    acc = latest_accounts(aa, ["TotalAppraisedVal", "TotalMarketVal", "ProductivityLossVal", "LimitedAppraisedVal",
                               "HomesiteCapLossVal"])
    states = py.groupBy("year", "PropertyKey").agg(F.max(blank_null("StateCd")).alias("_state"))
    acc = acc.join(states, ["year", "PropertyKey"], "left")
    c = F.col
    limitation = F.when(c("LimitedAppraisedVal") > 0, c("TotalMarketVal") - c("LimitedAppraisedVal")).otherwise(F.lit(0))
    limitation = F.when(c("LimitedAppraisedVal").isNotNull(), limitation)
    net_ok = c("TotalAppraisedVal") == (c("TotalMarketVal") - c("ProductivityLossVal")) - limitation
    # Either value missing fails the check, also where the other alone would settle the comparison.
    both_caps = (c("HomesiteCapLossVal").isNull() | limitation.isNull()
                 | ((c("HomesiteCapLossVal") > 0) & ((limitation - c("HomesiteCapLossVal")) > 0)))
    checks = F.array(
        F.struct(F.lit("net_identity").alias("check_name"), (~F.coalesce(net_ok, F.lit(False))).alias("failed")),
        F.struct(F.lit("both_caps").alias("check_name"), F.coalesce(both_caps, F.lit(True)).alias("failed")),
        F.struct(F.lit("no_state_code").alias("check_name"), c("_state").isNull().alias("failed")))
    rows = acc.select(*_account_key(), F.inline(F.filter(checks, lambda s: s["failed"]))).drop("failed")
    return typed(rows, SOURCE_CHECK_SCHEMA)


def run_audit_source_values(spark: SparkSession, root: str) -> DataFrame:
    return audit_source_values(accounts_of(spark, root), scan_years(spark, root, "property_year"))


CORRECTION_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
                     ("column_name", "string"), ("old_cid", "bigint"), ("new_cid", "bigint"), ("old_value", "string"),
                     ("new_value", "string")]
COMPARED_VALUES = ("TotalMarketVal", "TotalAppraisedVal", "TotalTaxableVal", "TotalTaxLevy")


def account_corrections(aa: DataFrame) -> DataFrame:
    """Re-issued account rows: values of the first and the latest version where they differ.

    One aggregation per account key picks both versions with ``min_by`` and
    ``max_by`` on the version, so no self-join is needed. Each value is picked by
    itself: unlike a struct of them, fixed-width values aggregate by hash, without a sort.
    """
    rows = aa.withColumn("unit_code", F.trim(F.col("JurisdictionCd")))
    per = rows.groupBy(*ACCOUNT_KEY).agg(
        F.min("cID").alias("old_cid"), F.max("cID").alias("new_cid"),
        *[F.min_by(c, "cID").alias(f"_old_{c}") for c in COMPARED_VALUES],
        *[F.max_by(c, "cID").alias(f"_new_{c}") for c in COMPARED_VALUES])
    per = per.filter(F.col("old_cid") != F.col("new_cid"))
    diffs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old_value"),
                               F.col(f"_new_{c}").cast("string").alias("new_value"),
                               (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("changed"))
                      for c in COMPARED_VALUES])
    out = per.select(*_account_key(), "old_cid", "new_cid", F.inline(F.filter(diffs, lambda s: s["changed"])))
    return typed(out, CORRECTION_SCHEMA)


def run_account_corrections(spark: SparkSession, root: str) -> DataFrame:
    return account_corrections(accounts_of(spark, root))


# --- validation with quarantine -----------------------------------------------------------------------------

QUARANTINE_SCHEMA = [("cid", "bigint"), ("property_key", "bigint"), ("check_name", "string"), ("raw_value", "string")]


def account_checks() -> Column:
    """The named row checks of an account row as an array of (check_name, failed, raw_value)."""
    year_ok = F.coalesce(F.trim(F.col("TaxYear")).rlike("^[0-9]{4}$"), F.lit(False))
    share_text = F.col("UndividedIntFrac")
    # Compared before any rounding, and also without a digit before the point.
    share_digits = F.regexp_replace(share_text, "[, \\t" + NBSP + "]", "")
    share = F.when(share_digits.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), share_digits.try_cast("double"))
    share_ok = (F.trim(F.coalesce(share_text, F.lit(""))) == F.lit("")) | F.coalesce(share.between(0, 1), F.lit(False))
    dt = F.trim(F.col("AppraisalDt"))
    date_ok = (F.coalesce(dt, F.lit("")).isin("", "0")
               | F.coalesce(dt.rlike("^[0-9]{8}$") & F.try_to_date(dt, "yyyyMMdd").isNotNull(), F.lit(False)))
    checks = [("bad_year", ~year_ok, F.col("TaxYear")),
              ("null_market", F.col("TotalMarketVal").isNull(), F.col("TotalMarketVal").cast("string")),
              ("bad_share", ~share_ok, share_text),
              ("bad_date", ~date_ok, F.col("AppraisalDt"))]
    return F.array(*[F.struct(F.lit(n).alias("check_name"), f.alias("failed"), v.alias("raw_value"))
                     for n, f, v in checks])


def validate_accounts(aa_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw account rows into clean rows (unchanged) and failed checks (one row per version and check)."""
    checked = aa_raw.withColumn("_checks", F.filter(account_checks(), lambda s: s["failed"]))
    clean = checked.filter(F.size("_checks") == 0).drop("_checks")
    failed = checked.filter(F.size("_checks") > 0).select(
        F.col("cID").alias("cid"), F.col("PropertyKey").alias("property_key"), F.inline("_checks")).drop("failed")
    return clean, typed(failed.distinct(), QUARANTINE_SCHEMA)


def run_quarantine_account_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write clean rows to the validated table and failures to the quarantine table; return the quarantine."""
    clean, failed = validate_accounts(read_legacy(spark, root, "appraisal_account"))
    base = work_path(spark, "validation", fresh=True)
    write_table(clean, f"{base}/validated_accounts")
    write_table(failed, f"{base}/quarantined_accounts")
    ddl = ", ".join(f"{n} {t}" for n, t in QUARANTINE_SCHEMA)
    return read_table(spark, f"{base}/quarantined_accounts", ddl)
