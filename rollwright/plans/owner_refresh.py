"""Keep a loaded owner table current, with a preview of every change before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import blank_null
from rollwright.operators import latest_version, preview_changes
from rollwright.plans.base import typed
from rollwright.sources.sinks import read_table, write_table

COMPARED = ("OwnerNameOne", "Attention", "Address1", "Address2", "Address3", "City", "State", "Country", "PostalCode", "DeletedFlag")
PREVIEW_SCHEMA = [("owner_key", "bigint"), ("column_name", "string"), ("old_value", "string"), ("new_value", "string"), ("is_new", "boolean")]


def loaded_owners(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each owner in the table at ``table``, which keeps the versions it had before."""
    return latest_version(read_table(spark, table), ["OwnerKey"])


def owner_changes(loaded: DataFrame, latest: DataFrame) -> DataFrame:
    """A row per owner and column that would change; outer blanks do not count, blank is missing, case matters."""
    compared = lambda df: df.select(F.col("OwnerKey").alias("owner_key"), *[blank_null(c).alias(c) for c in COMPARED])
    return typed(preview_changes(compared(loaded), compared(latest), ["owner_key"], COMPARED, added="is_new"), PREVIEW_SCHEMA)


def refresh_owners(spark: SparkSession, ov: DataFrame, table: str, preview: str) -> DataFrame:
    """Write the pending owner changes to the new folder ``preview``, apply them to ``table`` and return the preview.

    The preview is complete before the table changes. Only owners with a newer
    version are written: they are appended, and readers take an owner's latest version, so
    a lost run leaves the table as it was. Repeating the refresh previews nothing and appends nothing.
    """
    latest = latest_version(ov, ["OwnerKey"])
    loaded = loaded_owners(spark, table)
    held = loaded.select("OwnerKey", F.col("cID").alias("held"))
    newer = latest.join(held, "OwnerKey", "left").filter(F.col("held").isNull() | (F.col("cID") > F.col("held"))).select(*ov.columns)
    write_table(owner_changes(loaded, latest), preview)
    write_table(newer, table, mode="append")
    return typed(read_table(spark, preview), PREVIEW_SCHEMA)
