"""Taxable values and the exemption ledger.

``taxable_values`` is the market-to-taxable value breakdown per account and
taxing unit, with the unit's rate; ``exemption_ledger`` turns each account's
fifteen exemption column groups into ledger rows in a single pass (one
generator over an array of group structs instead of one scan per group).
``resolve_veteran_overlap`` and ``flag_exemption_counts`` correct the ledger
with keyed window passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.functions import is_yes, not_blank, packed_date, share_fraction, year_start
from rollwright.operators import group_rows
from rollwright.plans.base import ACCOUNT_KEY, accounts_of, latest_account_values, latest_accounts, typed, unit_versions
from rollwright.session import work_path
from rollwright.sources.legacy import scan_years
from rollwright.sources.sinks import read_table, write_table

MONEY = "decimal(18,2)"

TAXABLE_SCHEMA = [
    ("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
    ("market_value", MONEY), ("land_nhs_value", MONEY), ("su_value", MONEY), ("appraised_value", MONEY),
    ("limitation_value", MONEY), ("hs_limitation", MONEY), ("cb_limitation", MONEY), ("net_appraised", MONEY),
    ("taxable_value", MONEY), ("actual_tax", MONEY), ("is_udi", "boolean"), ("total_rate", "decimal(9,6)"),
]

TAXABLE_SOURCE_COLUMNS = [
    "TotalMarketVal", "OtherLandVal", "UnqualAgTimberLandVal", "AgLandProdVal", "TimberLandProdVal",
    "RestrictedUseTimberProdVal", "ProductivityLossVal", "LimitedAppraisedVal", "HomesiteCapLossVal",
    "TotalAppraisedVal", "TotalTaxableVal", "TotalTaxLevy", "UndividedIntFrac",
]


def unit_rates(tj: DataFrame) -> DataFrame:
    """Total tax rate per trimmed unit code and year, from the unit's latest version."""
    return unit_versions(tj).select("unit_code", "year", F.col("TotalTaxRate").alias("rate"))


def limitation(market: F.Column, limited: F.Column) -> F.Column:
    """Value lost to the appraisal limit: market minus limited value when a limit applies, else 0."""
    return F.when(limited > F.lit(0), market - limited).otherwise(F.lit(0))


def taxable_values(aa: DataFrame, tj: DataFrame, with_version: bool = False) -> DataFrame:
    """Value breakdown per account row and taxing unit (sums are not null-guarded).

    ``with_version`` adds ``source_cid``, the legacy version each row came
    from, which incremental loads need to let the highest version win.
    """
    acc = latest_accounts(aa, TAXABLE_SOURCE_COLUMNS)
    rates = unit_rates(tj)
    c = F.col
    lim = limitation(c("TotalMarketVal"), c("LimitedAppraisedVal"))
    out = acc.join(rates, on=["unit_code", "year"], how="left").select(
        c("year"), c("PropertyKey").alias("property_key"), c("OwnerKey").alias("owner_key"), c("unit_code"),
        c("TotalMarketVal").alias("market_value"),
        (c("OtherLandVal") + c("UnqualAgTimberLandVal")).alias("land_nhs_value"),
        (c("AgLandProdVal") + c("TimberLandProdVal") + c("RestrictedUseTimberProdVal")).alias("su_value"),
        (c("TotalMarketVal") - c("ProductivityLossVal")).alias("appraised_value"),
        lim.alias("limitation_value"),
        c("HomesiteCapLossVal").alias("hs_limitation"),
        (lim - c("HomesiteCapLossVal")).alias("cb_limitation"),
        c("TotalAppraisedVal").alias("net_appraised"),
        c("TotalTaxableVal").alias("taxable_value"),
        c("TotalTaxLevy").alias("actual_tax"),
        F.coalesce(share_fraction("UndividedIntFrac") * F.lit(100) != F.lit(100), F.lit(False)).alias("is_udi"),
        F.coalesce(c("rate"), F.lit(0)).alias("total_rate"),
        c("cID").alias("source_cid"),
    )
    return typed(out, TAXABLE_SCHEMA + ([("source_cid", "bigint")] if with_version else []))


def run_taxable_values(spark: SparkSession, root: str) -> DataFrame:
    """Build the taxable table, write it partitioned by year, and return the written table.

    The rows leave the version pick hash-distributed by account key, which is
    already balanced, so they are written as they are (each task sorts its rows
    by year and property) instead of being shuffled a second time.
    """
    df = taxable_values(accounts_of(spark, root), scan_years(spark, root, "taxing_jurisdiction"))
    dest = work_path(spark, "taxable_values", fresh=True)
    write_table(df, dest, partition_by=["year"], sort_within=["property_key"], spread_by=())
    ddl = ", ".join(f"{n} {t}" for n, t in TAXABLE_SCHEMA)
    return read_table(spark, dest, ddl).select(*[n for n, _ in TAXABLE_SCHEMA])


LEDGER_SCHEMA = [
    ("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("unit_code", "string"),
    ("exemption_code", "string"), ("calc_type", "string"), ("amount", MONEY), ("allocation_factor", "decimal(12,6)"),
    ("prorated", "boolean"),
]


def veteran_code(code: F.Column) -> F.Column:
    """Account veteran code to the ledger code; unlisted codes pass through trimmed."""
    t = F.trim(code)
    out = t
    for src, dst in reversed(list(rules.VETERAN_CODES.items())):
        out = F.when(t == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def _prorated(begin: str, end: str) -> F.Column:
    """Begin date inside the tax year but not 1 January, or an end date other than '0' (blank counts)."""
    b = packed_date(begin)
    starts_late = (F.year(b) == F.col("year")) & (b != year_start(F.col("year")))
    ends = F.col(end) != F.lit("0")
    return F.coalesce(starts_late, F.lit(False)) | F.coalesce(ends, F.lit(False))


def _ledger_groups() -> list[dict[str, F.Column]]:
    groups = []
    for g in rules.EXEMPTION_GROUPS:
        if g.flag == rules.VETERAN_FLAG:
            fires, code = not_blank(g.flag), veteran_code(F.col(g.flag))
        else:
            fires, code = is_yes(g.flag), F.lit(g.code)
        prorated = _prorated(g.begin, g.end)
        factor = (F.coalesce(F.col(g.pct), F.lit(1)) * F.lit(100)).cast("decimal(12,6)")
        parts = [("Local", g.amounts[0]), ("State", g.amounts[1])] if g.split else [(None, g.amounts[0])]
        for part, amount in parts:
            plain = F.concat(code, F.lit(f"-{part}")) if part else code
            groups.append({
                "keep": fires,
                "exemption_code": code,
                "calc_type": F.when(prorated, F.concat(code, F.lit("-Prorated"))).otherwise(plain),
                "amount": F.col(amount).cast(MONEY),
                "allocation_factor": factor,
                "prorated": prorated,
            })
    return groups


def exemption_ledger(aa: DataFrame) -> DataFrame:
    """Ledger rows of every firing exemption group of each latest account row; identical rows once.

    Each account row's ledger entries are built where the row is read, as a
    small array, and only key, version and that array are shuffled to pick
    the latest version; the about ninety exemption columns never cross the
    network. Each latest account row has its own key, so equal ledger rows can
    only come from one account row; they are removed inside the row
    (``array_distinct``) rather than by a shuffle over the whole ledger.
    """
    acc = latest_account_values(aa, {"_entries": group_rows(_ledger_groups(), distinct=True)})
    rows = acc.select(*ACCOUNT_KEY, F.inline("_entries"))
    out = rows.select(
        "year", F.col("PropertyKey").alias("property_key"), F.col("OwnerKey").alias("owner_key"), "unit_code",
        "exemption_code", "calc_type", "amount", "allocation_factor", "prorated")
    return typed(out, LEDGER_SCHEMA)


def run_exemption_ledger(spark: SparkSession, root: str) -> DataFrame:
    return exemption_ledger(accounts_of(spark, root))


TAXABLE_ROW = ["year", "property_key", "owner_key", "unit_code"]


def veteran_rank_order() -> list[F.Column]:
    """DV-UD, DVHS, DVHSS first, then other veteran codes by code descending."""
    code = F.col("exemption_code")
    prio = F.lit(len(rules.VETERAN_PRIORITY))
    for i, c in reversed(list(enumerate(rules.VETERAN_PRIORITY))):
        prio = F.when(code == F.lit(c), F.lit(i)).otherwise(prio)
    return [prio, code.desc()]


def resolve_veteran_overlap(ledger: DataFrame) -> DataFrame:
    """Zero the amounts of veteran entries ranked below the top one within each taxable row.

    Veteran entries (codes starting ``DV``) are ranked per taxable row; ties at
    rank 1 all keep their amounts. Other entries pass through with rank null.
    """
    is_vet = F.coalesce(F.col("exemption_code").startswith("DV"), F.lit(False))
    # One pass: veteran and other entries rank in separate window groups of the same taxable row.
    w = Window.partitionBy(*TAXABLE_ROW, is_vet.alias("_vet")).orderBy(*veteran_rank_order())
    rank = F.when(is_vet, F.rank().over(w))
    ranked = ledger.withColumn("veteran_rank", rank)
    return ranked.withColumn("amount", F.when(is_vet & (F.col("veteran_rank") != 1), F.lit(0).cast(MONEY))
                             .otherwise(F.col("amount")))


def run_resolve_veteran_overlap(spark: SparkSession, root: str) -> DataFrame:
    return resolve_veteran_overlap(exemption_ledger(accounts_of(spark, root)))


def flag_exemption_counts(ledger: DataFrame) -> DataFrame:
    """Mark one entry per taxable row and exemption code (the largest amount) as the one that counts.

    Local and state parts of one exemption then count once; ties go to the
    lowest calculation type.
    """
    w = Window.partitionBy(*TAXABLE_ROW, "exemption_code").orderBy(
        F.col("amount").desc_nulls_last(), F.col("calc_type"), F.col("prorated"))
    return ledger.withColumn("counts", F.row_number().over(w) == F.lit(1))


def run_flag_exemption_counts(spark: SparkSession, root: str) -> DataFrame:
    return flag_exemption_counts(resolve_veteran_overlap(exemption_ledger(accounts_of(spark, root))))
