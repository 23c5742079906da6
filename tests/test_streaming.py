"""The streamed taxable table ends equal to a batch run, whatever the arrival order and batch sizes.

Account rows are split into several files that arrive one per micro-batch:
corrections (higher version) arrive both before and after the rows they
correct, exact repeats arrive in separate batches, and the stream is stopped
and restarted from its checkpoint half way.
"""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from rollwright.plans.taxable import taxable_values
from rollwright.sources.legacy import read_legacy, scan_years
from rollwright.sources.schemas import SCHEMAS
from rollwright.streaming import read_current_taxable, start_taxable_stream
from rollwright.streaming.taxable_stream import STREAM_COLUMNS, compact_taxable, run_taxable_values_stream, taxable_stream_rows, write_batch
from tests.compare import rows_of


def _split(spark, df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` files in a shuffled order; returns the file folders in arrival order."""
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    names = []
    for i, p in enumerate(order):
        name = f"{folder}/batch_{i:03d}"
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(name)
        names.append(name)
    return names


def _arrive(spark, src: str, dest: str, name: str) -> None:
    spark.read.schema(SCHEMAS["appraisal_account"]).parquet(src).coalesce(1).write.parquet(f"{dest}/{name}")


def test_stream_final_state_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    aa = read_legacy(spark, root, "appraisal_account")
    tj = scan_years(spark, root, "taxing_jurisdiction")
    # Made-up late arrivals: a copy of some rows with a version below every real one, so they must never win.
    stale = aa.sample(fraction=0.2, seed=7).withColumn("cID", F.col("cID") - F.lit(10**12)) \
        .withColumn("TotalTaxableVal", F.lit(-1).cast("decimal(18,2)"))
    work = tempfile.mkdtemp(prefix="taxable-stream-", dir="/tmp")
    staged = _split(spark, aa.unionByName(aa.sample(fraction=0.3, seed=3)).unionByName(stale), f"{work}/staged", 8, 11)
    landing = f"{work}/landing"
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for i, folder in enumerate(staged[:4]):
        _arrive(spark, folder, landing, f"part_{i:03d}")
    start_taxable_stream(spark, landing, tj, target, checkpoint, file_glob="*.parquet",
                         max_files_per_trigger=1).awaitTermination()
    for i, folder in enumerate(staged[4:], start=4):
        _arrive(spark, folder, landing, f"part_{i:03d}")
    start_taxable_stream(spark, landing, tj, target, checkpoint, file_glob="*.parquet",
                         max_files_per_trigger=2).awaitTermination()
    got = read_current_taxable(spark, target)
    want = taxable_values(scan_years(spark, root, "appraisal_account"), tj).select(*STREAM_COLUMNS)
    assert rows_of(got.collect()) == rows_of(want.collect())


def _files(table: str) -> set[str]:
    return {f"{folder}/{f}" for folder, _, files in os.walk(table) for f in files if f.endswith(".parquet")}


def test_correction_leaves_earlier_batches_untouched(spark, data_dir):
    root = f"{data_dir}/odd"
    aa = read_legacy(spark, root, "appraisal_account")
    tj = scan_years(spark, root, "taxing_jurisdiction")
    work = tempfile.mkdtemp(prefix="taxable-batches-", dir="/tmp")
    target = f"{work}/table"
    write_batch(taxable_stream_rows(aa, tj, 0), target)
    before, rows = _files(target), read_current_taxable(spark, target).count()
    one = aa.filter(F.trim("TaxYear").try_cast("int").isNotNull()).orderBy("PropertyKey", "cID").limit(1)
    # A made-up correction: the same account row re-issued with a higher version and a new taxable value.
    fix = one.withColumn("cID", F.col("cID") + F.lit(10**12)).withColumn("TotalTaxableVal", F.lit(12345).cast("decimal(18,2)"))
    for _ in range(2):  # the second time as a replay after a restart
        write_batch(taxable_stream_rows(fix, tj, 1), target)
        assert before < _files(target)
        assert read_current_taxable(spark, target).count() == rows
    row = one.select(F.trim("TaxYear").cast("int").alias("y"), "PropertyKey", "OwnerKey").first()
    compact_taxable(spark, target, f"{work}/compacted")
    for table in (target, f"{work}/compacted"):
        got = read_current_taxable(spark, table).filter(
            (F.col("year") == row["y"]) & (F.col("property_key") == row["PropertyKey"])
            & (F.col("owner_key") == row["OwnerKey"])).select("taxable_value").collect()
        assert {float(r[0]) for r in got} >= {12345.0}


def test_first_batch_without_a_valid_year(spark, data_dir):
    aa = read_legacy(spark, f"{data_dir}/odd", "appraisal_account")
    tj = scan_years(spark, f"{data_dir}/odd", "taxing_jurisdiction")
    target = f"{tempfile.mkdtemp(prefix='taxable-empty-', dir='/tmp')}/table"
    assert read_current_taxable(spark, target).count() == 0
    write_batch(taxable_stream_rows(aa.limit(5).withColumn("TaxYear", F.lit("none")), tj, 0), target)
    assert read_current_taxable(spark, target).count() == 0
    write_batch(taxable_stream_rows(aa, tj, 1), target)
    assert read_current_taxable(spark, target).count() > 0


def test_account_table_of_several_files(spark, data_dir):
    root = tempfile.mkdtemp(prefix="taxable-parts-", dir="/tmp")
    for name in ("appraisal_account", "taxing_jurisdiction"):
        read_legacy(spark, f"{data_dir}/odd", name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    want = run_taxable_values_stream(spark, f"{data_dir}/odd")
    assert rows_of(run_taxable_values_stream(spark, root).collect()) == rows_of(want.collect())
