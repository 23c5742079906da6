"""The whole roll in one run: every target table converted from one state of the export, then counted.

The export is landed first, so that all tables see the same rows even if new
files arrive meanwhile, and each job opens only the years it needs. Every run
writes new folders; the same sources give the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.plans import (agents, appeals, assets, buildings, land, notes, owners, properties, qualifications, sales, taxable,
                              units)
from rollwright.plans.base import typed
from rollwright.plans.landing import LANDING_THREADS, land_tables
from rollwright.session import work_path
from rollwright.sources.schemas import SCHEMAS
from rollwright.sources.sinks import write_table

TARGETS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "owners": owners.run_owners,
    "taxing_units": units.run_taxing_units,
    "unit_tax_rates": units.run_unit_tax_rates,
    "unit_exemptions": units.run_unit_exemptions,
    "properties": properties.run_properties,
    "property_accounts": properties.run_property_accounts,
    "property_taxing_units": properties.run_property_taxing_units,
    "market_values": properties.run_market_values,
    "situs_addresses": properties.run_situs_addresses,
    "account_exemptions": qualifications.run_account_exemptions,
    "taxable_values": taxable.run_taxable_values,
    "exemption_ledger": taxable.run_exemption_ledger,
    "tax_ceilings": qualifications.run_tax_ceilings,
    "valuations": properties.run_valuations,
    "improvements": buildings.run_improvements,
    "improvement_additives": buildings.run_improvement_additives,
    "improvement_details": buildings.run_improvement_details,
    "improvement_features": buildings.run_improvement_features,
    "land_segments": land.run_land_segments,
    "asset_depreciation": assets.run_asset_depreciation,
    "deeds": sales.run_deeds,
    "sales": sales.run_sales,
    "sale_properties": sales.run_sale_properties,
    "appeals": appeals.run_appeals,
    "appeal_reasons": appeals.run_appeal_reasons,
    "appeal_events": appeals.run_appeal_events,
    "note_events": notes.run_note_events,
    "agents": agents.run_agents,
}
REPORT_SCHEMA = [("table_name", "string"), ("row_count", "bigint"), ("orphan_count", "bigint")]


def convert_roll(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Write every target table under the new folder ``folder`` and return the written tables.

    Tables do not build on each other, so a few are converted at a time and share the cluster.
    """
    land_tables(spark, root, f"{folder}/sources", list(SCHEMAS))

    def convert(name: str) -> tuple[str, DataFrame]:
        table = TARGETS[name](spark, f"{folder}/sources")
        write_table(table, f"{folder}/{name}")
        return name, spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        return dict(pool.map(convert, TARGETS))


def conversion_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, and how many of them belong to a property-year that ``properties`` lacks."""
    known = tables["properties"].select("year", "property_key", F.lit(True).alias("known")).distinct()
    parts = []
    for name, table in tables.items():
        yearly = {"year", "property_key"} <= set(table.columns)
        rows = table.join(known, ["year", "property_key"], "left") if yearly else table.withColumn("known", F.lit(True))
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("known").isNull()).alias("orphan_count"))
                     .withColumn("table_name", F.lit(name)))
    return typed(reduce(DataFrame.unionByName, parts), REPORT_SCHEMA)


def run_full_conversion(spark: SparkSession, root: str) -> DataFrame:
    return conversion_report(convert_roll(spark, root, work_path(spark, "conversion", fresh=True)))
