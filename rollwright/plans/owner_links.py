"""One owner under several keys: owners linked by equal names or equal mailing addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.functions import is_yes, normalise_text
from rollwright.operators import latest_version
from rollwright.operators.components import components
from rollwright.plans.base import typed
from rollwright.sources.legacy import read_legacy

CLUSTER_SCHEMA = [("owner_key", "bigint"), ("cluster_id", "bigint"), ("cluster_size", "bigint")]
ADDRESS = ("Address1", "Address2", "Address3", "City", "State", "zip")


def links_by(owners: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A link from each owner to the lowest key among the owners with equal ``cols``.

    Links to one member connect a group as well as links between all pairs, so
    a name shared by very many owners gives one link for each of them.
    """
    lowest = owners.groupBy(*cols).agg(F.min("owner_key").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return owners.join(lowest, list(cols)).select(F.col("owner_key").alias("a"), "b")


def owner_clusters(ov: DataFrame) -> DataFrame:
    """The cluster of each owner: all owners connected to it by equal names or equal addresses.

    The latest version of an owner counts, deleted owners are left out. Case
    and white space do not matter, accents do. Blank names link nobody, nor do
    addresses without a first line or a postal code.
    """
    text = {c: F.coalesce(normalise_text(c), F.lit("")) for c in ("OwnerNameOne", "Address1", "Address2", "Address3", "City", "State")}
    owners = latest_version(ov, ["OwnerKey"]).filter(~is_yes("DeletedFlag")).select(
        F.col("OwnerKey").alias("owner_key"), *[t.alias(c) for c, t in text.items()],
        F.substring(F.coalesce(normalise_text("PostalCode"), F.lit("")), 1, 5).alias("zip"))
    links = links_by(owners.filter("OwnerNameOne <> ''"), ["OwnerNameOne"]).unionByName(
        links_by(owners.filter("Address1 <> '' and zip <> ''"), ADDRESS))
    found = components(links).select(F.col("node").alias("owner_key"), F.col("component").alias("cluster_id"))
    members = owners.select("owner_key").join(found, "owner_key", "left").withColumn("cluster_id", F.coalesce("cluster_id", "owner_key"))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return typed(members.join(sizes, "cluster_id"), CLUSTER_SCHEMA)


def run_owner_clusters(spark: SparkSession, root: str) -> DataFrame:
    return owner_clusters(read_legacy(spark, root, "owner_version"))
