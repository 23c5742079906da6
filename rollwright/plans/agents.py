"""Tax agents: the directory, and who appointed them for which accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.config import DEFAULT
from rollwright.functions import blank_null, packed_date, upper_trim
from rollwright.plans.base import accounts_of, typed
from rollwright.sources.legacy import of_kind, read_legacy

# What an agent receives, and may do, by the legacy flag that says so.
AUTHORITIES = {"mail_from_units": "AgentReceivesInfoFromJurisdictions", "mail_from_board": "AgentReceivesInfoFromArb",
               "mail_from_district": "AgentReceivesInfoFromCad", "may_settle": "AgentNegotiatesTaxMatters",
               "may_see_confidential": "AgentReceivesConfidentialInfo", "may_protest": "AgentFilesNoticeOfProtest"}
DIRECTORY = [("agent_key", "bigint"), ("company_name", "string"), ("delivery_line", "string"), ("city", "string"), ("postal_code", "string")]
APPOINTMENT = [("property_key", "bigint"), ("effective_date", "date"), ("application_date", "date"), ("end_date", "date"),
               *[(name, "boolean") for name in AUTHORITIES], ("comment", "string")]


def is_true(flag: str) -> Column:
    return F.coalesce(upper_trim(flag) == F.lit("T"), F.lit(False))


def agent_directory(codes: DataFrame) -> DataFrame:
    """One row per agent; both address lines, as stored, make one delivery line."""
    agents = of_kind(codes, "tax_agent").dropDuplicates(["DWAGNKEY"])
    return typed(agents.select(
        F.col("DWAGNKEY").alias("agent_key"), blank_null("DWAGENT").alias("company_name"),
        blank_null(F.concat_ws("", "Address1", "Address2")).alias("delivery_line"),
        blank_null("City").alias("city"), blank_null("DWPOSTAL").alias("postal_code")), DIRECTORY)


def appointments(records: DataFrame) -> DataFrame:
    """Appointments of an agent for a property, each once: from when, applied for when, until when, and with which authority."""
    began = F.substring(F.trim("BeginningTs"), 1, 8)
    out = of_kind(records, "account_agent").select(
        F.col("AgentKey").alias("agent_key"), F.col("PropertyKey").alias("property_key"), packed_date(began).alias("effective_date"),
        packed_date("ApplicationReceivedDate").alias("application_date"), packed_date("AgentEndDate").alias("end_date"),
        *[is_true(flag).alias(name) for name, flag in AUTHORITIES.items()], blank_null("OtherAgentRole").alias("comment"))
    return typed(out, [("agent_key", "bigint"), *APPOINTMENT]).distinct()


def agents(codes: DataFrame, records: DataFrame) -> DataFrame:
    """The agent directory with each agent's appointments; agents without any have one row.

    Appointments of agents that the directory lacks are left out.
    """
    return typed(agent_directory(codes).join(appointments(records), "agent_key", "left"), [*DIRECTORY, *APPOINTMENT])


def run_agents(spark: SparkSession, root: str) -> DataFrame:
    return agents(read_legacy(spark, root, "code_record"), read_legacy(spark, root, "property_record"))


ACCOUNT_AGENT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("agent_key", "bigint"), *APPOINTMENT[1:]]


def account_agents(aa: DataFrame, codes: DataFrame, records: DataFrame) -> DataFrame:
    """Agents of each account (a year, property and owner); an appointment holds for every year of its property."""
    known = appointments(records).join(agent_directory(codes).select("agent_key"), "agent_key", "left_semi")
    accounts = aa.filter(F.col("OwnerKey") != 0).select(
        "year", F.col("PropertyKey").alias("property_key"), F.col("OwnerKey").alias("owner_key")).distinct()
    return typed(accounts.join(known, "property_key"), ACCOUNT_AGENT_SCHEMA)


def run_account_agents(spark: SparkSession, root: str) -> DataFrame:
    return account_agents(accounts_of(spark, root, DEFAULT.first_year, DEFAULT.last_year), read_legacy(spark, root, "code_record"),
                          read_legacy(spark, root, "property_record"))
