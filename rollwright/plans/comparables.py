"""Recently sold properties most like a protested one, as evidence for the review board.

The buildings of a class are too many to pair with every protest of that class. They are
numbered by size instead: a protested building then finds its nearest ones at
the numbers just below and above its own place, whatever the size of the class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.functions import packed_date, upper_trim
from rollwright.operators.ordering import number_in_order
from rollwright.plans.base import typed
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years

COMPARABLES = 5
SCHEMA = [("year", "int"), ("property_key", "bigint"), ("rank", "int"), ("comparable_key", "bigint"), ("sale_date", "date"),
          ("price", "decimal(18,2)"), ("size_difference", "decimal(18,3)"), ("unit_price", "double")]


def main_buildings(improvements: DataFrame) -> DataFrame:
    """Class and size of each property-year's first building, where it has both."""
    first = F.struct(F.col("ImprovementSeq"), (-F.col("cID")).alias("version"))
    picked = improvements.groupBy("year", "PropertyKey").agg(
        F.min_by(F.struct(upper_trim("Class").alias("class"), F.col("SquareFootage").alias("size")), first).alias("building"))
    return picked.select("year", "PropertyKey", "building.*").filter((F.col("size") > 0) & (F.col("class") != ""))


def sales_before(sales: DataFrame) -> DataFrame:
    """Each property's latest sale in the two calendar years before a year, at that day's highest price."""
    several = F.coalesce(F.col("DWMULTACC") == F.lit("Y"), F.lit(False))
    sold = sales.select("PropertyKey", packed_date("SaleDate").alias("sale_date"), F.col("DWPRICE").alias("price"), several.alias("several"))
    sold = sold.filter(F.col("sale_date").isNotNull() & (F.col("price") > 0) & ~F.col("several"))
    following = F.explode(F.array(F.year("sale_date") + 1, F.year("sale_date") + 2)).alias("year")
    return (sold.select("PropertyKey", "sale_date", "price", following).groupBy("year", "PropertyKey")
            .agg(F.max(F.struct("sale_date", "price")).alias("sale")).select("year", "PropertyKey", "sale.*"))


def comparable_sales(protests: DataFrame, improvements: DataFrame, sales: DataFrame, folder: str, first: int = COMPARABLES) -> DataFrame:
    """The ``first`` sold properties whose building is nearest in size to the protested one's, of the same class and year.

    Equally near ones are ranked by the later sale, then the lower key.
    ``folder`` takes the buildings of each class while they are numbered.
    """
    buildings = main_buildings(improvements)
    sold = buildings.join(sales_before(sales), ["year", "PropertyKey"])
    subjects = protests.select("year", "PropertyKey").distinct().join(buildings, ["year", "PropertyKey"])
    # Of equal sizes the better comparable comes later, and a subject after all of them.
    lines = sold.withColumn("is_sold", F.lit(1)).unionByName(subjects.withColumn("is_sold", F.lit(0)), allowMissingColumns=True)
    order = [F.asc("size"), F.desc("is_sold"), F.asc("sale_date"), F.desc("PropertyKey")]
    group = ["year", "class"]
    placed = number_in_order(lines, order, folder, "line", within=group, running={"place": "is_sold"})
    # Going down from a subject meets the best of equal sizes first; going up needs their order reversed.
    same = Window.partitionBy(*group, "size")
    candidates = placed.filter("is_sold = 1").withColumn("upward", F.min("place").over(same) + F.max("place").over(same) - F.col("place"))
    # One place more on either side, as the subject itself may be among those sold.
    reach = F.sequence(F.lit(0), F.lit(first))
    near = placed.filter("is_sold = 0").select(
        *group, F.col("PropertyKey").alias("subject"), F.col("size").alias("subject_size"),
        F.inline(F.concat(F.transform(reach, lambda i: F.struct(F.lit("down").alias("way"), (F.col("place") - i).alias("at"))),
                          F.transform(reach, lambda i: F.struct(F.lit("up").alias("way"), (F.col("place") + 1 + i).alias("at"))))))
    both = F.inline(F.array(F.struct(F.lit("down").alias("way"), F.col("place").alias("at")),
                            F.struct(F.lit("up").alias("way"), F.col("upward").alias("at"))))
    found = near.join(candidates.select(*group, "PropertyKey", "size", "sale_date", "price", both), [*group, "way", "at"])
    found = found.filter(F.col("PropertyKey") != F.col("subject")).withColumn("size_difference", F.abs(F.col("size") - F.col("subject_size")))
    best = Window.partitionBy("year", "subject").orderBy("size_difference", F.desc("sale_date"), "PropertyKey")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= first)
    return typed(ranked.select("year", F.col("subject").alias("property_key"), "rank", F.col("PropertyKey").alias("comparable_key"), "sale_date",
                               "price", "size_difference", (F.col("price").cast("double") / F.col("size").cast("double")).alias("unit_price")), SCHEMA)


def run_comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    return comparable_sales(scan_years(spark, root, "arb_protest"), scan_years(spark, root, "appraisal_improvement"),
                            read_legacy(spark, root, "appraisal_sale"), work_path(spark, "comparables", fresh=True))
