"""Keys and links between converted tables: the appraisal-year calendar, valuation records,
deed-to-property links and event-to-appeal links.

Surrogate keys are hashes of natural keys (``operators.assign_keys``), so
children can be linked without a global counter, which would force every row
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import year_start
from rollwright.operators import assign_keys
from rollwright.operators.ordering import number_in_order
from rollwright.plans.appeals import case_comments
from rollwright.plans.base import accounts_of, typed
from rollwright.plans.history import run_account_events
from rollwright.plans.notes import run_note_events
from rollwright.plans.properties import valuations
from rollwright.plans.sales import DEED_KEY, sale_rows
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years

YEAR_SCHEMA = [("year", "int"), ("status", "string"), ("certified_date", "date"), ("is_current", "boolean")]


def appraisal_years(aa: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per tax year in the account data: the current year and later ones open, earlier years
    certified on 1 January."""
    years = aa.select("year").distinct()
    current, past = F.col("year") == F.lit(cfg.current_year), F.col("year") < F.lit(cfg.current_year)
    out = years.select("year", F.when(past, F.lit("Certified")).otherwise(F.lit("Open")).alias("status"),
                       F.when(past, year_start(F.col("year"))).alias("certified_date"), current.alias("is_current"))
    return typed(out, YEAR_SCHEMA)


def run_appraisal_years(spark: SparkSession, root: str) -> DataFrame:
    return appraisal_years(accounts_of(spark, root))


LINK_SCHEMA = [("valuation_id", "string"), ("year", "int"), ("property_key", "bigint"), ("value_type", "string"),
               ("record", "string"), ("market_value", "decimal(18,2)"), ("appraised_value", "decimal(18,2)"),
               ("rendered_value", "decimal(18,2)")]


def valuation_links(aa: DataFrame) -> DataFrame:
    """Per valuation: a property link, plus a cost record for ``cost-local`` rows and a business record
    for ``bpp`` rows, which carries the market value in its three value columns."""
    v = assign_keys(valuations(aa), ["year", "property_key", "value_type"], "valuation_id")
    is_cost, is_bpp = F.col("value_type") == F.lit("cost-local"), F.col("value_type") == F.lit("bpp")
    records = F.array(
        F.struct(F.lit("property").alias("record"), F.lit(True).alias("keep")),
        F.struct(F.lit("cost").alias("record"), is_cost.alias("keep")),
        F.struct(F.lit("business").alias("record"), is_bpp.alias("keep")))
    rows = v.select("valuation_id", "year", "property_key", "value_type", "market_value",
                    F.inline(F.filter(records, lambda s: s["keep"]))).drop("keep")
    business = F.col("record") == F.lit("business")
    out = rows.select("valuation_id", "year", "property_key", "value_type", "record",
                      F.when(business, F.col("market_value")).alias("market_value"),
                      F.when(business, F.col("market_value")).alias("appraised_value"),
                      F.when(business, F.col("market_value")).alias("rendered_value"))
    return typed(out, LINK_SCHEMA)


def run_valuation_links(spark: SparkSession, root: str) -> DataFrame:
    return valuation_links(accounts_of(spark, root))


DEED_LINK_SCHEMA = [("deed_id", "string"), ("property_key", "bigint"), ("sale_date", "date"), ("deed_order", "bigint")]


def deed_properties(sale: DataFrame, folder: str) -> DataFrame:
    """Link every sold property to its deed (keyed by the hashed deed key) and sale date.

    ``deed_order`` numbers all links without gaps, the latest sale first and
    links without a date last; ``folder`` takes the sorted links while they are numbered.
    """
    rows = assign_keys(sale_rows(sale), DEED_KEY, "deed_id")
    out = rows.select("deed_id", F.col("PropertyKey").alias("property_key"), "sale_date").distinct()
    latest_first = [F.desc_nulls_last("sale_date"), F.asc("deed_id"), F.asc("property_key")]
    return typed(number_in_order(out, latest_first, folder, "deed_order"), DEED_LINK_SCHEMA)


def run_deed_properties(spark: SparkSession, root: str) -> DataFrame:
    return deed_properties(read_legacy(spark, root, "appraisal_sale"), work_path(spark, "deed-order", fresh=True))


EVENT_LINK_SCHEMA = [("event_id", "string"), ("from_kind", "string"), ("from_id", "bigint"), ("property_key", "bigint"),
                     ("kind", "string"), ("event_date", "date")]


def event_links(arb: DataFrame, notes: DataFrame, account: DataFrame) -> DataFrame:
    """Link every event to its property and to what it belongs to: an appeal, a note or an account event.

    ``arb`` has the protests whose year is known; comments on others have no appeal to link to. ``notes``
    and ``account`` are note events and account events.
    """
    def linked(events: DataFrame, key: list[str], source: str, source_id: str, kind: str) -> DataFrame:
        return assign_keys(events, key, "event_id").select(
            "event_id", F.lit(source).alias("from_kind"), F.col(source_id).alias("from_id"), "property_key",
            (F.col(kind) if kind in events.columns else F.lit(kind)).alias("kind"), "event_date")

    out = (linked(case_comments(arb), ["case_key", "kind"], "appeal", "case_key", "kind")
           .unionByName(linked(notes, ["property_key", "notes_key", "note_seq"], "note", "notes_key", "note"))
           .unionByName(linked(account.withColumnRenamed("event_id", "legacy_id"), ["legacy_id"], "account", "legacy_id", "event_code")))
    return typed(out, EVENT_LINK_SCHEMA)


def run_event_links(spark: SparkSession, root: str) -> DataFrame:
    return event_links(scan_years(spark, root, "arb_protest"), run_note_events(spark, root), run_account_events(spark, root))
