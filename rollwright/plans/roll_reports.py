"""Reports on a finished roll: certified totals per taxing unit, and how close appraisals come to sale prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.functions import blank_null, packed_date, upper_trim
from rollwright.plans.base import accounts_of, cad_rows, latest_account_values, typed, unit_versions
from rollwright.session import ensure_checkpoint_dir
from rollwright.sources.legacy import read_legacy, scan_years

TOTAL = "decimal(28,2)"
TOTALS = {"market_total": "TotalMarketVal", "appraised_total": "TotalAppraisedVal", "taxable_total": "TotalTaxableVal",
          "levy_total": "TotalTaxLevy"}
CERTIFIED_SCHEMA = [("year", "int"), ("unit_code", "string"), ("property_type", "string"), ("unit_name", "string"),
                    ("account_count", "bigint"), *[(t, TOTAL) for t in TOTALS]]
ALL_TYPES = "ALL"


def certified_totals(aa: DataFrame, tj: DataFrame) -> DataFrame:
    """Account count and value totals per year, taxing unit and property type, and over all types of the unit.

    The overall rows are summed from the rows by type, so they always agree
    and accounts are aggregated once.
    """
    first = F.substring(upper_trim("PropType"), 1, 1)
    kind = F.when(first == "R", "R").when(first.isin("I", "P"), "P").when(first == "M", "MN").otherwise("OTHER")
    accounts = latest_account_values(aa, {"property_type": kind} | {t: F.col(c) for t, c in TOTALS.items()})
    by_type = accounts.groupBy("year", "unit_code", "property_type").agg(
        F.count(F.lit(1)).alias("account_count"), *[F.coalesce(F.sum(t), F.lit(0)).cast(TOTAL).alias(t) for t in TOTALS])
    both = by_type.withColumn("property_type", F.explode(F.array("property_type", F.lit(ALL_TYPES))))
    totals = both.groupBy("year", "unit_code", "property_type").agg(*[F.sum(c).alias(c) for c in ("account_count", *TOTALS)])
    names = unit_versions(tj).select("year", "unit_code", F.trim(F.col("JurisdictionName")).alias("unit_name"))
    return typed(totals.join(names, ["year", "unit_code"], "left"), CERTIFIED_SCHEMA)


def run_certified_totals(spark: SparkSession, root: str) -> DataFrame:
    return certified_totals(accounts_of(spark, root), scan_years(spark, root, "taxing_jurisdiction"))


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str, bins_per_unit: int = 1000) -> DataFrame:
    """Exact median per key (the mean of the middle two if even) without ordering a whole group in one task.

    Counts per narrow bin show which bins hold the middle values; only the distinct values of those are ordered.
    """
    binned = df.withColumn("_bin", F.floor(F.col(value) * bins_per_unit))
    whole = Window.partitionBy(*keys)
    bins = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    bins = bins.withColumns({"_last": F.sum("_n").over(whole.orderBy("_bin")), "_all": F.sum("_n").over(whole)})
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = bins.filter((F.col("_last") >= low) & (F.col("_last") - F.col("_n") < high)).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bin").alias("_b"), (F.col("_last") - F.col("_n")).alias("_before"),
        low.alias("_low"), high.alias("_high"))
    same = [binned[k].eqNullSafe(middle[f"_k_{k}"]) for k in keys]
    values = binned.join(middle, [*same, binned["_bin"] == middle["_b"]]).groupBy(
        *keys, "_bin", "_before", "_low", "_high", value).agg(F.count(F.lit(1)).alias("_n"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bin").orderBy(value))
    holds = lambda rank: (F.col("_last") >= F.col(rank)) & (F.col("_last") - F.col("_n") < F.col(rank))
    return values.withColumn("_last", last).groupBy(*keys).agg(
        ((F.max(F.when(holds("_low"), F.col(value))) + F.max(F.when(holds("_high"), F.col(value)))) / 2).alias(name))


RATIO_SCHEMA = [("year", "int"), ("property_class", "string"), ("sale_count", "bigint"), ("median_ratio", "double"),
                ("dispersion", "double"), ("price_differential", "double")]


def sale_ratios(sale: DataFrame, aa: DataFrame, py: DataFrame) -> DataFrame:
    """Value and price of every sale of a single property, with the year and the property's class.

    A sale is a property and sale date at its highest price; sales in which the
    same parties traded another property that day say nothing about one
    property's price and are left out.
    """
    party = lambda c: F.coalesce(upper_trim(c), F.lit(""))
    deals = sale.select("PropertyKey", packed_date("SaleDate").alias("sale_date"), party("DWSELLER1").alias("_seller"),
                        party("DWBUYER1").alias("_buyer"), "DWPRICE").filter(F.col("sale_date").isNotNull())
    # Parties that traded one property that day: its lowest and highest key are the same.
    single = deals.groupBy("sale_date", "_seller", "_buyer").agg(
        F.min("PropertyKey").alias("PropertyKey"), F.max("PropertyKey").alias("_last"), F.max("DWPRICE").alias("price")
    ).filter((F.col("PropertyKey") == F.col("_last")) & (F.col("price") > 0))
    sales = (single.groupBy("PropertyKey", "sale_date").agg(F.max("price").cast("double").alias("price"))
             .withColumn("year", F.year("sale_date")))
    values = cad_rows(aa, ["TotalMarketVal"]).filter(F.col("TotalMarketVal") > 0).select(
        "year", "PropertyKey", F.col("TotalMarketVal").cast("double").alias("value"))
    classes = py.groupBy("year", "PropertyKey").agg(F.substring(F.max(F.upper(blank_null("StateCd"))), 1, 1).alias("property_class"))
    return (sales.join(values, ["year", "PropertyKey"]).join(classes, ["year", "PropertyKey"], "left")
            .select("year", "property_class", "value", "price", (F.col("value") / F.col("price")).alias("ratio")))


def sales_ratio_study(sale: DataFrame, aa: DataFrame, py: DataFrame) -> DataFrame:
    """Level and evenness of appraisals per sale year and property class.

    ``dispersion`` is the mean distance from the median ratio in percent of it;
    ``price_differential`` is above 1 where dear properties are valued lower than cheap ones.
    """
    ensure_checkpoint_dir(sale.sparkSession)
    # Three passes follow over what is one short row a sale.
    ratios = sale_ratios(sale, aa, py).checkpoint()
    keys = ["year", "property_class"]
    middle = medians(ratios, keys, "ratio", "median_ratio").select(F.col("year").alias("_y"), F.col("property_class").alias("_c"),
                                                                    "median_ratio")
    joined = ratios.join(middle, [ratios["year"].eqNullSafe(middle["_y"]), ratios["property_class"].eqNullSafe(middle["_c"])])
    out = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sale_count"), F.max("median_ratio").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.max("median_ratio")).alias("dispersion"),
        (F.avg("ratio") / (F.sum("value") / F.sum("price"))).alias("price_differential"))
    return typed(out, RATIO_SCHEMA)


def run_sales_ratio_study(spark: SparkSession, root: str) -> DataFrame:
    return sales_ratio_study(read_legacy(spark, root, "appraisal_sale"), accounts_of(spark, root),
                             scan_years(spark, root, "property_year"))
