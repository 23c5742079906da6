"""Invariants of the jobs: unique grains, plans free of Python and Cartesian products,
results independent of the shuffle partition count, and re-runs that replace rather than append."""

from __future__ import annotations

import importlib
import pkgutil
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import rollwright.plans as plans
import rollwright.streaming as streaming
from rollwright.plans.appeals import EVENT_SCHEMA, appeal_events, write_appeal_events
from rollwright.plans.taxable import exemption_ledger
from rollwright.plans.base import accounts_of
from rollwright.sources.legacy import read_legacy, scan_years
from tests.compare import rows_of


def runner(name: str):
    for pkg in (plans, streaming):
        for mod in pkgutil.iter_modules(pkg.__path__):
            fn = getattr(importlib.import_module(f"{pkg.__name__}.{mod.name}"), f"run_{name}", None)
            if fn is not None:
                return fn
    raise LookupError(name)


def test_ledger_is_one_generator_pass(spark, data_dir):
    plan = exemption_ledger(accounts_of(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate ") == 1
    assert plan.count("FileScan parquet") == 1


def test_appeal_events_rerun_replaces_only_appeal_partition(spark, data_dir):
    dest = tempfile.mkdtemp(prefix="events-", dir="/tmp") + "/events"
    ddl = ", ".join(f"{n} {t}" for n, t in EVENT_SCHEMA)
    # A made-up event of another source that an appeal re-run must leave alone.
    other = spark.createDataFrame([(1, "note", "made-up note", None, None, "{}", "property")], ddl + ", source string")
    other.write.partitionBy("source").parquet(dest)
    events = appeal_events(read_legacy(spark, f"{data_dir}/odd", "arb_protest"))
    first = write_appeal_events(spark, events, dest).count()
    second = write_appeal_events(spark, events, dest).count()
    assert first == second == events.count()
    assert spark.read.parquet(dest).filter(F.col("source") == "property").count() == 1


def test_shuffle_partitions_follow_input_size(spark, data_dir):
    from rollwright.session import input_bytes, size_shuffles_for_input

    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, root)
        assert size > 0
        n = size_shuffles_for_input(spark, root, bytes_per_partition=max(1, size // 50))
        assert n >= 50
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_ledger_shuffle_carries_entries_not_source_columns(spark, data_dir):
    plan = exemption_ledger(accounts_of(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # Lines before the exchange in the printed tree are the operators after the shuffle.
    after_shuffle = "\n".join(lines[:exchange + 1])
    assert "LocalGenHomesteadVal" not in after_shuffle
    assert "_entries" in after_shuffle


def test_relanding_replaces_current_landing_and_keeps_earlier_files(spark, data_dir):
    import os

    from rollwright.plans.landing import current_landing, ingest_legacy_snapshot

    root = f"{data_dir}/odd"
    dest = f"{tempfile.mkdtemp(prefix='landing-', dir='/tmp')}/area"
    assert current_landing(spark, dest) is None
    first = rows_of(ingest_legacy_snapshot(spark, root, dest).collect())
    first_run = current_landing(spark, dest)
    first_files = sorted(os.listdir(f"{first_run}/appraisal_account.parquet"))
    second = rows_of(ingest_legacy_snapshot(spark, root, dest).collect())
    second_run = current_landing(spark, dest)
    assert second_run != first_run
    assert first == second
    assert sorted(os.listdir(f"{first_run}/appraisal_account.parquet")) == first_files
    landed = spark.read.parquet(f"{second_run}/appraisal_account.parquet")
    assert landed.count() == read_legacy(spark, root, "appraisal_account").count()
    assert "tax_year" in landed.columns
    # Jobs read the landing like an export, and a year window opens only its own partitions.
    window = accounts_of(spark, second_run, 2023, 2024)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*tax_year[^]]*2023", plan), plan
    wanted = accounts_of(spark, root, 2023, 2024)
    assert rows_of(window.select(wanted.columns).collect()) == rows_of(wanted.collect())


# Jobs whose result is one global count per table: the final merge of per-task counts runs in one task.
GLOBAL_COUNTS = {"table_row_counts", "ingest_legacy_snapshot"}


def test_every_latest_account_is_taxable_and_orphans_are_a_subset(spark, data_dir):
    from rollwright.plans.audits import audit_orphans
    from rollwright.plans.base import latest_accounts
    from rollwright.plans.taxable import taxable_values

    root = f"{data_dir}/odd"
    aa = accounts_of(spark, root)
    tj = scan_years(spark, root, "taxing_jurisdiction")
    key = ["year", "property_key", "owner_key", "unit_code"]
    latest = latest_accounts(aa, []).select(
        "year", F.col("PropertyKey").alias("property_key"), F.col("OwnerKey").alias("owner_key"), "unit_code")
    taxable = taxable_values(aa, tj).select(*key)
    orphans = audit_orphans(aa, tj).select(*key)
    assert rows_of(taxable.collect()) == rows_of(latest.collect())
    assert orphans.join(taxable, key, "left_anti").count() == 0
    assert orphans.count() > 0
