"""Review-board appeals: cases, their reasons and their comments as dated events.

Reasons and comment kinds are column groups of one protest row, so each job is
a single generator pass (``inline`` over an array of structs) rather than one
scan per column. Events go to an event table partitioned by source, and a
re-run replaces only the appeal partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.functions import blank_null, cut, hmm_timestamp, is_yes, packed_date
from rollwright.plans.base import typed
from rollwright.session import work_path
from rollwright.sources.legacy import read_legacy, scan_years
from rollwright.sources.sinks import read_table, replace_partitions

MONEY = "decimal(18,2)"

APPEAL_SCHEMA = [("case_key", "bigint"), ("year", "int"), ("property_key", "bigint"), ("scheduled_date", "date"),
                 ("hearing_start", "timestamp_ntz"), ("hearing_end", "timestamp_ntz"), ("finalised", "boolean"),
                 ("final_value", MONEY), ("notice_value", MONEY), ("owner_value", MONEY), ("disposition", "string")]


def appeals(arb: DataFrame) -> DataFrame:
    """One row per case with hearing times; the selected value counts only once the case is decided."""
    cases = arb.dropDuplicates(["ARB_CaseKey"])
    day = packed_date("ScheduledDate")
    finalised = packed_date("ArbDispositionDate").isNotNull()
    out = cases.select(
        F.col("ARB_CaseKey").alias("case_key"), "year", F.col("PropertyKey").alias("property_key"),
        day.alias("scheduled_date"), hmm_timestamp(day, F.col("HearingStartTime")).alias("hearing_start"),
        hmm_timestamp(day, F.col("HearingEndTime")).alias("hearing_end"), finalised.alias("finalised"),
        F.when(finalised, F.coalesce(F.col("SelectedValue"), F.lit(0))).alias("final_value"),
        F.col("DWNOTCVAL").alias("notice_value"), F.col("DWOWNVAL").alias("owner_value"),
        blank_null("DWDISCODE").alias("disposition"))
    return typed(out, APPEAL_SCHEMA)


def run_appeals(spark: SparkSession, root: str) -> DataFrame:
    return appeals(scan_years(spark, root, "arb_protest"))


REASON_SCHEMA = [("case_key", "bigint"), ("reason_code", "string")]


def appeal_reasons(arb: DataFrame) -> DataFrame:
    """One row per case and reason whose flag is ``Y``."""
    flags = F.array(*[F.when(is_yes(col), F.lit(code)) for code, col in rules.APPEAL_REASONS])
    out = arb.select(F.col("ARB_CaseKey").alias("case_key"),
                     F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("reason_code")).distinct()
    return typed(out, REASON_SCHEMA)


def run_appeal_reasons(spark: SparkSession, root: str) -> DataFrame:
    return appeal_reasons(read_legacy(spark, root, "arb_protest"))


EVENT_SCHEMA = [("case_key", "bigint"), ("kind", "string"), ("text", "string"), ("event_date", "date"),
                ("appraiser", "string"), ("payload", "string")]
APPEAL_SOURCE = "appeal"


def case_comments(arb: DataFrame) -> DataFrame:
    """Non-blank case comments as dated events with a JSON payload of kind and text, and the property of their case."""
    cases = arb.dropDuplicates(["ARB_CaseKey"])
    kinds = []
    for kind, cols in rules.APPEAL_EVENT_TEXTS:
        text = blank_null(F.concat_ws(" ", *[blank_null(c) for c in cols]))
        kinds.append(F.struct(F.lit(kind).alias("kind"), cut(text, rules.EVENT_TEXT_WIDTH).alias("text")))
    rows = cases.select("ARB_CaseKey", "PropertyKey", "ArbDispositionDate", "DWAPRID",
                        F.inline(F.filter(F.array(*kinds), lambda s: s["text"].isNotNull())))
    return rows.select(
        F.col("ARB_CaseKey").alias("case_key"), "kind", "text", packed_date("ArbDispositionDate").alias("event_date"),
        blank_null("DWAPRID").alias("appraiser"), F.to_json(F.struct("kind", "text")).alias("payload"),
        F.col("PropertyKey").alias("property_key"))


def appeal_events(arb: DataFrame) -> DataFrame:
    """The case comments as rows of the event table."""
    return typed(case_comments(arb), EVENT_SCHEMA)


def write_appeal_events(spark: SparkSession, events: DataFrame, dest: str) -> DataFrame:
    """Replace the appeal partition of the event table at ``dest``; events of other sources stay."""
    replace_partitions(spark, events.withColumn("source", F.lit(APPEAL_SOURCE)), dest, "source", [APPEAL_SOURCE])
    ddl = ", ".join(f"{n} {t}" for n, t in EVENT_SCHEMA) + ", source string"
    return read_table(spark, dest, ddl).filter(F.col("source") == F.lit(APPEAL_SOURCE)).select(
        *[n for n, _ in EVENT_SCHEMA])


def run_appeal_events(spark: SparkSession, root: str) -> DataFrame:
    dest = work_path(spark, "events", fresh=True)
    return write_appeal_events(spark, appeal_events(read_legacy(spark, root, "arb_protest")), dest)
