"""Legal descriptions: lots, block and subdivision parsed from free text, and subdivision prefixes.

Parsing uses Spark's array and regular-expression functions on the JVM: the
description is split into words once, and the word after each ``LOT``/``LOTS``
or ``BLK`` is picked with higher-order functions, so even descriptions of
thousands of characters stay in one vectorised expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import blank_null
from rollwright.operators import ordered_list
from rollwright.plans.base import typed
from rollwright.sources.legacy import of_kind, read_legacy, scan_years

LOT_WORDS = ("LOT", "LOTS")
# The subdivision name is the text before the first of these words.
SUBDIVISION_STOP = r"(?is)^(.*?)(?:^|\s)(?:LOT|LOTS|PT)(?:\s|$)"
# Account references that carry a subdivision prefix: five digits, no hyphen, not starting 4, 5, 7 or 8.
PREFIX_PATTERN = r"^[0-9]{5}"
EXCLUDED_PREFIX_STARTS = ("4", "5", "7", "8")


def words(text: Column) -> Column:
    return F.filter(F.split(F.trim(text), r"\s+"), lambda w: w != F.lit(""))


def words_after(ws: Column, markers: tuple[str, ...]) -> Column:
    """Every word that directly follows one of ``markers`` (compared upper-cased).

    ``ws`` should be a column reference (not an expression) so the words are
    split once per row; each word is paired with its successor by zipping the
    array with itself shifted by one.
    """
    n = F.greatest(F.size(ws) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(ws, 1, n).alias("w"), F.slice(ws, 2, n).alias("nxt"))
    return F.transform(F.filter(pairs, lambda p: F.upper(p["w"]).isin(*markers)), lambda p: p["nxt"])


def lot_list(ws: Column) -> Column:
    """Distinct upper-cased lots, split on commas, ordered by leading number (none first) then text."""
    lots = F.flatten(F.transform(words_after(ws, LOT_WORDS), lambda w: F.split(F.upper(w), ",")))
    lots = F.array_distinct(F.filter(lots, lambda w: w != F.lit("")))
    keyed = F.transform(lots, lambda w: F.struct(
        F.regexp_extract(w, r"^([0-9]+)", 1).try_cast("decimal(38,0)").alias("n"), w.alias("t")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["t"])
    return F.when(F.size(ordered) > 0, F.concat(F.lit("LOT "), F.array_join(ordered, ", ")))


def subdivision_name(text: Column) -> Column:
    """Upper-cased trimmed text before the first ``LOT``, ``LOTS`` or ``PT`` word; null if empty."""
    before = F.when(text.rlike(SUBDIVISION_STOP), F.regexp_extract(text, SUBDIVISION_STOP, 1)).otherwise(text)
    return blank_null(F.upper(before))


LOT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("lots", "string"), ("block", "string"),
              ("subdivision", "string")]


def legal_lots(py: DataFrame) -> DataFrame:
    """Lot list, block and subdivision per property and year (the largest description when a year repeats)."""
    desc = py.groupBy("year", "PropertyKey").agg(F.max("LegalDescription").alias("d"))
    desc = desc.withColumn("_ws", words(F.col("d")))
    ws = F.col("_ws")
    out = desc.select(
        "year", F.col("PropertyKey").alias("property_key"), lot_list(ws).alias("lots"),
        F.upper(F.try_element_at(words_after(ws, ("BLK",)), F.lit(1))).alias("block"),
        subdivision_name(F.col("d")).alias("subdivision"))
    return typed(out, LOT_SCHEMA)


def run_legal_lots(spark: SparkSession, root: str) -> DataFrame:
    return legal_lots(scan_years(spark, root, "property_year"))


def subdivision_prefixes(py: DataFrame) -> DataFrame:
    """Year, name and prefix of rows whose account reference carries a subdivision prefix."""
    ref = F.trim(F.col("AcctXRef"))
    ok = ref.rlike(PREFIX_PATTERN) & ~ref.contains("-") & ~F.substring(ref, 1, 1).isin(*EXCLUDED_PREFIX_STARTS)
    rows = py.filter(ok).select("year", subdivision_name(F.col("LegalDescription")).alias("name"),
                                F.substring(ref, 1, 5).alias("prefix"))
    return rows.filter(F.col("name").isNotNull())


SUBDIVISION_SCHEMA = [("year", "int"), ("name", "string"), ("prefix", "string"), ("prefixes", "string")]


def subdivisions(py: DataFrame) -> DataFrame:
    """A row per subdivision name, prefix and year, with all of the name's prefixes listed."""
    rows = subdivision_prefixes(py).distinct()
    # Names are joined to their list row by row: expanding them from it would hold all copies of a long list at once.
    # A merge join keeps the rows of a name together, so that Parquet stores a list once and not in every row.
    lists = (rows.select("name", "prefix").distinct().groupBy("name")
             .agg(F.array_join(F.array_sort(F.collect_list("prefix")), ",").alias("prefixes")))
    return typed(rows.join(lists.hint("merge"), "name"), SUBDIVISION_SCHEMA)


def run_subdivisions(spark: SparkSession, root: str) -> DataFrame:
    return subdivisions(scan_years(spark, root, "property_year"))


AMBIGUOUS_SCHEMA = [("year", "int"), ("prefix", "string"), ("name_count", "bigint"), ("names", "string")]


def audit_ambiguous_subdivisions(py: DataFrame) -> DataFrame:
    """Prefixes with more than one subdivision name in a year."""
    rows = subdivision_prefixes(py).distinct()
    out = rows.groupBy("year", "prefix").agg(F.count(F.lit(1)).alias("name_count"),
                                             ordered_list(F.col("name"), "; ").alias("names"))
    return typed(out.filter(F.col("name_count") > 1), AMBIGUOUS_SCHEMA)


def run_audit_ambiguous_subdivisions(spark: SparkSession, root: str) -> DataFrame:
    return audit_ambiguous_subdivisions(scan_years(spark, root, "property_year"))


MARKET_AREA_SCHEMA = [("area_name", "string"), ("year", "int"), ("land_pct", "decimal(12,6)"),
                      ("building_pct", "decimal(12,6)")]
FULL_FACTOR = 100


def market_areas(codes: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Neighbourhoods by their description (case and outer blanks do not matter) with a row per window year at 100%.

    Years are generated per name with ``sequence`` and ``explode``; there is no join.
    """
    names = of_kind(codes, "neighborhood").select(F.upper(blank_null("NeighborhoodDescription")).alias("area_name")).dropna().distinct()
    out = names.select("area_name", F.explode(F.sequence(F.lit(cfg.first_year), F.lit(cfg.last_year))).alias("year"),
                       F.lit(FULL_FACTOR).alias("land_pct"), F.lit(FULL_FACTOR).alias("building_pct"))
    return typed(out, MARKET_AREA_SCHEMA)


def run_market_areas(spark: SparkSession, root: str) -> DataFrame:
    return market_areas(read_legacy(spark, root, "code_record"))
