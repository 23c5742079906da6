"""Owners: the owner directory, delivery addresses, yearly portfolios and partial-homestead groups.

``owner_version`` holds several versions per owner; every job takes the
highest version per ``OwnerKey`` with one keyed window. Names are split with
``substring_index`` / ``regexp_extract`` on the JVM, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import blank_null, is_yes, six_digit_hash, upper_trim
from rollwright.operators import latest_version
from rollwright.plans.base import account_rows, accounts_of, latest_accounts, typed
from rollwright.sources.legacy import read_legacy, scan_years

CONFIDENTIAL_NAME = "CONFIDENTIAL OWNER"
DOMESTIC_COUNTRY = "USA"
DOMESTIC_SPELLINGS = ("", "US", "USA")
# Address lines that start like these are delivery lines, not names.
ADDRESS_STARTS = ("PO BOX", "BOX", "PMB", "#")


def latest_owners(ov: DataFrame) -> DataFrame:
    """Highest version per owner, deleted or not."""
    return latest_version(ov, ["OwnerKey"])


def _first_word(c: Column) -> Column:
    return blank_null(F.regexp_extract(c, r"^\s*(\S+)", 1))


OWNER_SCHEMA = [("owner_id", "bigint"), ("full_name", "string"), ("last_name", "string"), ("first_name", "string"),
                ("spouse_first_name", "string"), ("confidential", "boolean"), ("country", "string"),
                ("is_international", "boolean")]


def owners(ov: DataFrame) -> DataFrame:
    """One row per owner whose latest version is not deleted: split names, masked display name, country."""
    cur = latest_owners(ov).filter(~is_yes("DeletedFlag"))
    name = F.trim(F.col("OwnerNameOne"))
    confidential = F.coalesce(upper_trim("ConfidentialOwner") == F.lit("T"), F.lit(False))
    after_comma = F.substring_index(name, ",", -1)
    has_amp = F.instr(name, "&") > 0
    domestic = F.coalesce(upper_trim("Country"), F.lit("")).isin(*DOMESTIC_SPELLINGS)
    out = cur.select(
        F.col("OwnerKey").alias("owner_id"),
        F.when(confidential, F.lit(CONFIDENTIAL_NAME)).otherwise(name).alias("full_name"),
        F.trim(F.substring_index(name, ",", 1)).alias("last_name"),
        F.trim(F.substring_index(after_comma, "&", 1)).alias("first_name"),
        F.when(has_amp, _first_word(F.substring_index(name, "&", -1))).alias("spouse_first_name"),
        confidential.alias("confidential"),
        F.when(domestic, F.lit(DOMESTIC_COUNTRY)).otherwise(F.trim(F.col("Country"))).alias("country"),
        (~domestic).alias("is_international"))
    return typed(out, OWNER_SCHEMA)


def run_owners(spark: SparkSession, root: str) -> DataFrame:
    return owners(read_legacy(spark, root, "owner_version"))


ADDRESS_SCHEMA = [("owner_id", "bigint"), ("secondary_name", "string"), ("delivery_line", "string"),
                  ("postal_code", "string"), ("touched", "boolean")]


def _joined(*lines: Column) -> Column:
    text = F.concat_ws(" ", *lines)
    return F.when(text != F.lit(""), text)


def looks_like_address(line: Column) -> Column:
    """A delivery line starts with a digit, a PO box, a box, a private mailbox or a suite mark."""
    starts = line.rlike("^[0-9]")
    for prefix in ADDRESS_STARTS:
        starts = starts | line.startswith(prefix)
    return F.coalesce(starts, F.lit(False))


def zip_plus_four(c: Column) -> Column:
    """Nine bare digits become ``12345-6789``; other codes stay trimmed."""
    t = F.trim(c)
    return F.when(t.rlike("^[0-9]{9}$"), F.concat(F.substring(t, 1, 5), F.lit("-"), F.substring(t, 6, 4))).otherwise(t)


def owner_addresses(ov: DataFrame) -> DataFrame:
    """Care-of name and delivery line for each owner's latest address."""
    cur = latest_owners(ov)
    a1, a2, a3 = blank_null("Address1"), blank_null("Address2"), blank_null("Address3")
    attention = blank_null("Attention")
    care_of = F.coalesce(a1.startswith("%"), F.lit(False))
    pmb = F.coalesce(a1.startswith("PMB"), F.lit(False))
    secondary = (F.when(attention.isNotNull(), attention)
                 .when(care_of | ~looks_like_address(a1), a1))
    suite_first = F.coalesce(a2.startswith("#"), F.lit(False))
    delivery = (F.when(care_of, F.when(suite_first, _joined(a3, a2)).otherwise(_joined(a2, a3)))
                .when(pmb, _joined(a1, a2, a3))
                .otherwise(_joined(F.coalesce(a2, a1), a3)))
    touched = (attention.isNotNull() | F.coalesce(F.col("Address1").contains("%"), F.lit(False))
               | (a2.isNotNull() & F.coalesce(a1.rlike("^[A-Za-z]"), F.lit(False))))
    out = cur.select(F.col("OwnerKey").alias("owner_id"), secondary.alias("secondary_name"),
                     delivery.alias("delivery_line"), zip_plus_four(F.col("PostalCode")).alias("postal_code"),
                     touched.alias("touched"))
    return typed(out, ADDRESS_SCHEMA)


def run_owner_addresses(spark: SparkSession, root: str) -> DataFrame:
    return owner_addresses(read_legacy(spark, root, "owner_version"))


PORTFOLIO_SCHEMA = [("owner_key", "bigint"), ("year", "int"), ("owner_name", "string"), ("property_count", "bigint"),
                    ("unit_count", "bigint"), ("market_total", "decimal(28,2)")]


def owner_portfolio_summary(aa: DataFrame, ov: DataFrame) -> DataFrame:
    """Properties, units and appraisal-district market value per owner and year.

    The aggregation is partial on the map side, so a single owner holding a
    large share of the rows is pre-combined before the shuffle; the distinct
    counts expand by property and unit, which spreads that owner over tasks.
    """
    acc = latest_accounts(aa, ["TotalMarketVal"])
    per = acc.groupBy("OwnerKey", "year").agg(
        F.count_distinct("PropertyKey").alias("property_count"),
        F.count_distinct("unit_code").alias("unit_count"),
        F.coalesce(F.sum(F.when(F.col("unit_code") == F.lit("CAD"), F.col("TotalMarketVal"))),
                   F.lit(0)).alias("market_total"))
    names = latest_owners(ov).select("OwnerKey", F.trim(F.col("OwnerNameOne")).alias("owner_name"))
    out = per.join(names, "OwnerKey", "left").select(F.col("OwnerKey").alias("owner_key"), "year", "owner_name",
                                                      "property_count", "unit_count", "market_total")
    return typed(out, PORTFOLIO_SCHEMA)


def run_owner_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return owner_portfolio_summary(accounts_of(spark, root), read_legacy(spark, root, "owner_version"))


GROUP_PREFIX = "LEGACY HS: "


def partial_homesteads(aa: DataFrame, ov: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Partial homesteads of the grouping unit with the owner's current name (year, PropertyKey, owner_name).

    A candidate is the latest row per year, property and owner in the unit,
    with the homestead flag set and a share below one that is not one half.
    """
    rows = account_rows(aa).filter(F.col("unit_code") == F.lit(cfg.homestead_unit))
    cand = latest_accounts(rows, ["GenHSExemption", "GenHSExemptionPct"])
    pct = F.col("GenHSExemptionPct")
    cand = cand.filter(is_yes("GenHSExemption") & (pct < F.lit(1)) & (pct != F.lit(0.5)))
    names = latest_owners(ov).select("OwnerKey", F.upper(F.trim(F.col("OwnerNameOne"))).alias("owner_name"))
    return (cand.join(names, "OwnerKey").filter(F.col("owner_name") != F.lit(""))
            .select("year", "PropertyKey", "owner_name").distinct())


def _name_spread(cand: DataFrame) -> DataFrame:
    return cand.groupBy("owner_name").agg(F.count_distinct("PropertyKey").alias("_n"))


HOMESTEAD_SCHEMA = [("owner_name", "string"), ("year", "int"), ("property_key", "bigint"), ("group_name", "string"),
                    ("group_hash", "string")]


def homestead_groups(aa: DataFrame, ov: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Yearly groups of partial homesteads sharing an owner name across at least two properties.

    Each (name, year) group is built once with its sorted member list and
    then exploded back to its members, so members are not joined back to
    their groups. Whether a name qualifies is an exact distinct count, which
    Spark computes with partial aggregation rather than by gathering lists.
    """
    cand = partial_homesteads(aa, ov, cfg)
    names = _name_spread(cand).filter(F.col("_n") >= 2).select("owner_name")
    groups = cand.join(names, "owner_name", "left_semi").groupBy("owner_name", "year").agg(
        F.array_sort(F.collect_set("PropertyKey")).alias("_members"))
    groups = groups.withColumn("group_name", F.concat(F.lit(GROUP_PREFIX), F.array_join("_members", ",")))
    out = groups.select("owner_name", "year", F.explode("_members").alias("property_key"), "group_name",
                        six_digit_hash(F.col("group_name")).alias("group_hash"))
    return typed(out, HOMESTEAD_SCHEMA)


def run_homestead_groups(spark: SparkSession, root: str) -> DataFrame:
    return homestead_groups(accounts_of(spark, root), read_legacy(spark, root, "owner_version"))


UNGROUPED_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_name", "string")]


def audit_ungrouped_homesteads(aa: DataFrame, ov: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Partial homesteads whose owner name holds no second property in any year."""
    cand = partial_homesteads(aa, ov, cfg)
    single = _name_spread(cand).filter(F.col("_n") == 1).select("owner_name")
    out = cand.join(single, "owner_name", "left_semi").select("year", F.col("PropertyKey").alias("property_key"),
                                                               "owner_name")
    return typed(out, UNGROUPED_SCHEMA)


def run_audit_ungrouped_homesteads(spark: SparkSession, root: str) -> DataFrame:
    return audit_ungrouped_homesteads(accounts_of(spark, root), read_legacy(spark, root, "owner_version"))
