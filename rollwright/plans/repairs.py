"""Backfills on loaded building tables: state codes, building types, flat values and missing segment areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import blank_null, decode
from rollwright.operators import changed_rows, latest_version, update_from
from rollwright.plans.base import typed
from rollwright.plans.buildings import BUILDING_KEY, MONEY, SEGMENT_KEY, flat_value, latest_buildings
from rollwright.sources.sinks import read_table, write_table

# Building type (residential, mobile home, commercial) by two-character state code.
BUILDING_TYPES = {
    "A1": "R", "A3": "R", "A4": "R", "A5": "R", "A6": "R", "A7": "R", "B1": "R", "B2": "R", "D2": "R", "E1": "R", "E3": "R",
    "A2": "M", "E2": "M", "M1": "M", "M2": "M", "M3": "M", "F1": "C", "F2": "C", "F3": "C", "F4": "C"}
AREA = "decimal(18,3)"
KEY = ["year", "property_key", "improvement_seq"]
BUILDINGS = [("year", "int"), ("property_key", "bigint"), ("improvement_seq", "int"), ("state_code", "string"), ("building_type", "string"),
             ("flat_value", MONEY)]
SEGMENTS = [("year", "int"), ("property_key", "bigint"), ("improvement_seq", "int"), ("segment_seq", "int"), ("area", AREA), ("repaired", "boolean")]
REPAIR_SCHEMA = [*BUILDINGS, ("area", "decimal(28,3)"), ("repaired_segments", "bigint")]


def loaded_shape(df: DataFrame, legacy_key: Sequence[str], values: dict[str, Column], schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Legacy rows under the loaded table's key and columns."""
    names = [name for name, _ in schema[:len(legacy_key)]]
    return typed(df.select(*[F.col(c).alias(n) for c, n in zip(legacy_key, names)], *[v.alias(n) for n, v in values.items()]), schema)


def repaired_buildings(imp: DataFrame) -> DataFrame:
    state = F.substring(F.upper(blank_null("PropUse")), 1, 2)
    return loaded_shape(latest_buildings(imp), BUILDING_KEY, {
        "state_code": state, "building_type": decode(state, BUILDING_TYPES), "flat_value": flat_value()}, BUILDINGS)


def repaired_segments(seg: DataFrame) -> DataFrame:
    """Segments take the override size where the calculated one is missing or not above 0, and are marked as repaired."""
    size = F.col("CalculatedSize")
    measured = F.coalesce(size > 0, F.lit(False))
    return loaded_shape(latest_version(seg, SEGMENT_KEY), SEGMENT_KEY, {
        "area": F.when(measured, size).otherwise(F.col("OverrideSize")), "repaired": ~measured}, SEGMENTS)


def backfill(spark: SparkSession, table: str, source: DataFrame, key: Sequence[str], cols: Sequence[str]) -> None:
    """Give the rows at ``table`` the source's values, rewriting only years in which a value changes.

    Repeating it with the same source writes nothing.
    """
    held = read_table(spark, table)
    old = held.select(*key, *[F.col(c).alias(f"old_{c}") for c in cols])
    differs = changed_rows([(F.col(f"old_{c}"), F.col(c)) for c in cols])
    stale = [r.year for r in old.join(source, list(key)).filter(differs).select("year").distinct().collect()]
    if stale:
        new = update_from(held.filter(F.col("year").isin(stale)), source, key, {c: c for c in cols})
        write_table(new, table, partition_by=["year"], mode="overwrite", sort_within=["property_key"])


def repair_improvements(spark: SparkSession, imp: DataFrame, seg: DataFrame, buildings: str, segments: str) -> DataFrame:
    """Backfill the loaded building and segment tables and return each building with its total area.

    ``buildings`` and ``segments`` are tables partitioned by year. Unknown
    state codes have no building type. ``repaired_segments`` counts segments
    that had no calculated size; a building without segments has no area.
    """
    backfill(spark, buildings, repaired_buildings(imp), KEY, ["state_code", "building_type", "flat_value"])
    backfill(spark, segments, repaired_segments(seg), [*KEY, "segment_seq"], ["area", "repaired"])
    areas = read_table(spark, segments).groupBy(*KEY).agg(
        F.sum("area").alias("area"), F.count(F.when(F.col("repaired"), 1)).alias("repaired_segments"))
    return typed(read_table(spark, buildings).join(areas, KEY, "left").fillna(0, ["repaired_segments"]), REPAIR_SCHEMA)
