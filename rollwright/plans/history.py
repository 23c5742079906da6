"""Dated facts as events: what happened to an account, and one history per property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.config import DEFAULT
from rollwright.functions import any_case, blank_null, is_yes, packed_date, upper_trim
from rollwright.plans.base import accounts_of, cad_rows, typed
from rollwright.sources.legacy import of_kind, read_legacy, scan_years

# Event kinds of an account row: the date, and the flag that has to be set for it to count.
ACCOUNT_DATES = (("appraisal", "AppraisalDt", None), ("deferral", "TaxDeferralDt", None), ("rendition", "RenditionRcvdDt", None),
                 ("extension_1", "Renditiont1Dt", "Renditiont1"), ("extension_2", "Renditiont2Dt", "Renditiont2"))

EVENT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("kind", "string"), ("event_date", "date")]


def dated(kinds: dict[str, Column]) -> Column:
    """Generator of ``kind`` and ``event_date`` for each kind whose date is known."""
    events = F.array(*[F.struct(F.lit(k).alias("kind"), d.alias("event_date")) for k, d in kinds.items()])
    return F.inline(F.filter(events, lambda e: e["event_date"].isNotNull()))


def account_dates(aa: DataFrame) -> DataFrame:
    """Appraisals, deferrals, renditions and extension requests of each property-year as dated events."""
    cad = cad_rows(aa, [c for _, date, flag in ACCOUNT_DATES for c in (date, flag) if c])
    kinds = {kind: packed_date(date) if flag is None else F.when(is_yes(flag), packed_date(date))
             for kind, date, flag in ACCOUNT_DATES}
    return typed(cad.select("year", F.col("PropertyKey").alias("property_key"), dated(kinds)), EVENT_SCHEMA)


def run_account_dates(spark: SparkSession, root: str) -> DataFrame:
    return account_dates(accounts_of(spark, root))


LEGACY_EVENT_SCHEMA = [("event_id", "bigint"), ("year", "int"), ("property_key", "bigint"), ("event_code", "string"),
                       ("description", "string"), ("event_date", "date"), ("created_by", "string")]
# The common codes that describe account events.
EVENT_CODES = "AEVCOD"
DESCRIPTION_CHARS = 500


def account_events(records: DataFrame, codes: DataFrame) -> DataFrame:
    """One event per legacy account event, described by its code.

    The event is dated by the date that staff gave it, else by the time it was
    entered. An unknown code, or one without a description, leaves the description empty.
    Codes match whatever their case and outer blanks; accents make another code.
    """
    text = F.regexp_replace(F.trim("CCD_Description"), '^"+|"+$', "")
    names = of_kind(codes, "common_code").filter(upper_trim("CCD_Type") == EVENT_CODES).groupBy(
        any_case("CCD_Code").alias("_code")).agg(F.max(blank_null(F.substring(text, 1, DESCRIPTION_CHARS))).alias("description"))
    events = of_kind(records, "account_event").dropDuplicates(["cID"]).select(
        F.col("cID").alias("event_id"), "year", F.col("PropertyKey").alias("property_key"), upper_trim("AccountEventCode").alias("event_code"),
        F.coalesce(packed_date("AccountEventOverrideDesc"), packed_date(F.substring(F.trim("BeginningTs"), 1, 8))).alias("event_date"),
        blank_null("UserCd").alias("created_by"))
    return typed(events.join(names, any_case("event_code") == F.col("_code"), "left"), LEGACY_EVENT_SCHEMA)


def run_account_events(spark: SparkSession, root: str) -> DataFrame:
    return account_events(scan_years(spark, root, "property_record", DEFAULT.first_year, DEFAULT.last_year),
                          read_legacy(spark, root, "code_record"))


TIMELINE_SCHEMA = [("property_key", "bigint"), ("event_number", "bigint"), ("event_date", "date"), ("kind", "string")]


def property_timeline(aa: DataFrame, sale: DataFrame, arb: DataFrame) -> DataFrame:
    """Each property's account events, sales, hearings and decisions, numbered by date, then kind.

    Events of one kind and date count once, so repeated rows change nothing
    and no property has more rows than days times kinds.
    """
    key = F.col("PropertyKey").alias("property_key")
    events = (account_dates(aa).drop("year")
              .unionByName(sale.select(key, dated({"sale": packed_date("SaleDate")})))
              .unionByName(arb.select(key, dated({"hearing": packed_date("ScheduledDate"),
                                                  "decision": packed_date("ArbDispositionDate")})))).distinct()
    number = F.row_number().over(Window.partitionBy("property_key").orderBy("event_date", "kind"))
    return typed(events.withColumn("event_number", number), TIMELINE_SCHEMA)


def run_property_timeline(spark: SparkSession, root: str) -> DataFrame:
    return property_timeline(accounts_of(spark, root), read_legacy(spark, root, "appraisal_sale"),
                             read_legacy(spark, root, "arb_protest"))
