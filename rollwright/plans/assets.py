"""Business personal property: value each listed asset from its attributes and the depreciation schedule.

Asset attributes arrive as name-value rows; one keyed aggregation pivots them
with conditional ``max``. The schedule step for an asset's age is an as-of
join against the small, fixed schedule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.functions import blank_null, upper_trim
from rollwright.operators import join_asof, latest_version
from rollwright.plans.base import typed
from rollwright.sources.legacy import of_kind, scan_years

FACTOR = "decimal(12,6)"
COST = "decimal(28,9)"
ASSET_KEY = ["year", "PropertyKey", "PerPropSeq", "ALPSEQ"]
SCHEMA = [("year", "int"), ("property_key", "bigint"), ("segment_seq", "int"), ("asset_seq", "int"), ("age", "int"),
          ("factor", "decimal(12,6)"), ("unit_cost", "decimal(18,3)"), ("unit_value", "decimal(18,2)"),
          ("total_value", "decimal(18,0)")]


def pivot_assets(attrs: DataFrame) -> DataFrame:
    """One row per asset with its cost, unit cost, year acquired, quantity and category."""
    kw = upper_trim("AssetListKeyword")
    field = F.lit(None).cast("string")
    for keyword, name in reversed(list(rules.ASSET_KEYWORDS.items())):
        field = F.when(kw == F.lit(keyword), F.lit(name)).otherwise(field)
    rows = attrs.withColumn("_field", field)
    names = list(dict.fromkeys(rules.ASSET_KEYWORDS.values()))
    return rows.groupBy(*ASSET_KEY).agg(
        *[F.max(F.when(F.col("_field") == F.lit(n), F.col("NumericValue"))).alias(n) for n in names],
        F.max(upper_trim("SegmentCategory")).alias("category"))


def schedule_steps(steps: DataFrame) -> DataFrame:
    """Steps of the schedule in use: factor as a fraction (a percent above 1 is divided by 100)."""
    f = F.col("DepreciationFactor")
    return (steps.filter(F.trim(F.col("DepreciationScheduleCode")) == F.lit(rules.DEPRECIATION_SCHEDULE))
            .select("year", F.trim(F.col("CategoryCode")).alias("category"), F.col("DSCAGE").alias("step_age"),
                    F.col("DSCLIF").alias("life"), F.when(f > 1, f / F.lit(100)).otherwise(f).cast(FACTOR).alias("step_factor")))


def valued_assets(attrs: DataFrame, steps: DataFrame) -> DataFrame:
    """Each asset with its segment category, age, factor, unit cost, and unit and total value."""
    assets = pivot_assets(attrs)
    # An acquisition year outside the integer range is as unknown as a missing one.
    acquired = F.col("year_acquired").try_cast("int")
    age = F.when(acquired.isNull() | (acquired == 0), F.lit(0)).otherwise(F.greatest(F.coalesce(F.try_subtract(F.col("year"), acquired), F.lit(0)), F.lit(0)))
    assets = assets.withColumn("age", age)
    valued = join_asof(assets, schedule_steps(steps), ["year", "category"], "age", "step_age",
                       ["step_factor"])
    # Values are computed from the cost before it is rounded to its column.
    factor = F.coalesce(F.col("step_factor"), F.lit(0)).cast(FACTOR)
    unit_cost = F.coalesce(F.col("unit_cost"), F.try_divide(F.col("hist_cost"), F.col("quantity")), F.col("hist_cost"),
                           F.lit(0)).cast(COST)
    return valued.select(
        "year", F.col("PropertyKey").alias("property_key"), F.col("PerPropSeq").alias("segment_seq"),
        F.col("ALPSEQ").alias("asset_seq"), "category", "age", factor.alias("factor"), unit_cost.alias("unit_cost"),
        F.round(unit_cost * factor, 2).alias("unit_value"),
        F.round(unit_cost * factor * F.coalesce(F.col("quantity"), F.lit(1)), 0).alias("total_value"))


def asset_depreciation(attrs: DataFrame, steps: DataFrame) -> DataFrame:
    """Unit and total value of each asset: unit cost times the schedule factor for the asset's age."""
    return typed(valued_assets(attrs, steps), SCHEMA)


def run_asset_depreciation(spark: SparkSession, root: str) -> DataFrame:
    return asset_depreciation(scan_years(spark, root, "asset_attribute"), scan_years(spark, root, "depreciation_step"))


# Business segment categories by the first keyword found in the segment description, in priority order.
SEGMENT_CATEGORIES = (("INVENTORY", "303"), ("SUPPLIES", "303"), ("VEHICLE", "299"), ("ASSETS", "305"))

DETAIL_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("segment_seq", "int"), ("category", "string"),
                 ("category_code", "string"), ("asset_count", "bigint"), ("market_value", "decimal(18,0)")]


def segment_category_code(category: F.Column) -> F.Column:
    out = F.lit(None).cast("string")
    for keyword, code in reversed(SEGMENT_CATEGORIES):
        out = F.when(category.contains(keyword), F.lit(code)).otherwise(out)
    return out


def personal_details(attrs: DataFrame, steps: DataFrame) -> DataFrame:
    """Business segments at flat market value: the sum of their assets' depreciated values.

    The asset rows carry their category along, so the attributes are read once
    and a segment's value always equals the sum of its assets.
    """
    values = typed(valued_assets(attrs, steps), [*SCHEMA, ("category", "string")])
    segs = values.groupBy("year", "property_key", "segment_seq").agg(
        F.count(F.lit(1)).alias("asset_count"), F.sum("total_value").alias("market_value"), F.max("category").alias("category"))
    out = segs.select("year", "property_key", "segment_seq", "category",
                        segment_category_code(F.col("category")).alias("category_code"), "asset_count", "market_value")
    return typed(out, DETAIL_SCHEMA)


BUSINESS_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("segment_seq", "int"), ("description", "string"), ("category_code", "string"),
                   ("state_code", "string"), ("business_code", "string"), ("value_source", "string"), ("market_value", "decimal(18,2)"),
                   ("rendered_value", "decimal(18,2)")]
FLAT_SOURCE = "F"


def business_segments(records: DataFrame) -> DataFrame:
    """Segments of business properties at the flat market value of their latest version, with a category from their description.

    A rendered value of 0 means that nothing was rendered.
    """
    rows = latest_version(of_kind(records, "personal_segment"), ["year", "PropertyKey", "DWPERSEQ"])
    description = F.upper(blank_null("PersonalPropertyDescription"))
    return typed(rows.select(
        "year", F.col("PropertyKey").alias("property_key"), F.col("DWPERSEQ").alias("segment_seq"), description.alias("description"),
        segment_category_code(description).alias("category_code"), F.upper(blank_null("ClientComptrollerCategoryCode")).alias("state_code"),
        F.upper(blank_null("DqBusinessType")).alias("business_code"), F.lit(FLAT_SOURCE).alias("value_source"),
        F.col("MarketValue").alias("market_value"), F.nullif(F.col("RenderedValue"), F.lit(0)).alias("rendered_value")), BUSINESS_SCHEMA)


def run_business_segments(spark: SparkSession, root: str) -> DataFrame:
    return business_segments(scan_years(spark, root, "property_record"))


def run_personal_details(spark: SparkSession, root: str) -> DataFrame:
    return personal_details(scan_years(spark, root, "asset_attribute"), scan_years(spark, root, "depreciation_step"))
