"""The taxable table kept current while account rows arrive as a stream.

Account rows land as Parquet files in a folder. A file-source stream picks
them up in micro-batches. Each batch is written beside the earlier ones, in a
partition of its own, together with the legacy version every row came from; reading
the table takes the highest version of each account and unit. So

* a late correction (higher version) wins whenever it arrives,
* an older or repeated row changes nothing, and
* a batch replayed after a restart or a failed write replaces its own partition
  and touches no other, while the stream checkpoint makes sure no file is skipped.

``compact_taxable`` writes the current rows as one batch of a new table, for
streams that have run for long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwright.operators import latest_version
from rollwright.plans.base import typed
from rollwright.plans.taxable import TAXABLE_SCHEMA, taxable_values
from rollwright.session import work_path
from rollwright.sources.legacy import scan_years
from rollwright.sources.legacy import with_tax_year
from rollwright.sources.schemas import SCHEMAS
from rollwright.sources.sinks import folder_exists, read_table, write_table

STREAM_COLUMNS = ["year", "property_key", "owner_key", "unit_code", "market_value", "appraised_value", "taxable_value",
                  "total_rate"]
STREAM_SCHEMA = [(n, t) for n, t in TAXABLE_SCHEMA if n in STREAM_COLUMNS]
STORED_SCHEMA = [*STREAM_SCHEMA, ("source_cid", "bigint"), ("batch", "bigint")]
TABLE_KEY = ["year", "property_key", "owner_key", "unit_code"]
PARTITIONS = ["batch", "year"]
COMPACTED = -1


def taxable_stream_rows(batch: DataFrame, tj: DataFrame, batch_id: int = 0) -> DataFrame:
    """Taxable rows of one batch of raw account rows, with the version they came from and their batch."""
    rows = with_tax_year(batch, "appraisal_account").filter(F.col("year").isNotNull())
    return typed(taxable_values(rows, tj, with_version=True).withColumn("batch", F.lit(batch_id)), STORED_SCHEMA)


def _ddl(schema) -> str:
    return ", ".join(f"{n} {t}" for n, t in schema)


def write_batch(rows: DataFrame, target: str) -> None:
    """Write one batch's rows to the table at ``target``; an earlier attempt at the same batch is replaced."""
    write_table(rows, target, partition_by=PARTITIONS, sort_within=["property_key"], mode="overwrite")


def account_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw account rows arriving as Parquet files in ``source_dir`` (declared schema, nothing inferred)."""
    reader = (spark.readStream.schema(SCHEMAS["appraisal_account"]).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_taxable_stream(spark: SparkSession, source_dir: str, tj: DataFrame, target: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the taxable table at ``target`` current.

    ``tj`` is the static taxing-unit table. With ``available_now`` the stream processes
    every file present and stops; otherwise it keeps running.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(taxable_stream_rows(batch, tj, batch_id), target)

    writer = account_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream \
        .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_stored(spark: SparkSession, target: str) -> DataFrame:
    """The highest version of every account and unit, as stored; no rows while no batch was written."""
    if not folder_exists(spark, target):
        return spark.createDataFrame([], _ddl(STORED_SCHEMA))
    return latest_version(read_table(spark, target, _ddl(STORED_SCHEMA)), TABLE_KEY, version="source_cid")


def read_current_taxable(spark: SparkSession, target: str) -> DataFrame:
    """The taxable table as the stream left it (without the stored source version and batch)."""
    return latest_stored(spark, target).select(*STREAM_COLUMNS)


def compact_taxable(spark: SparkSession, target: str, dest: str) -> None:
    """Write the current rows of the table at ``target`` as one batch of a new table at ``dest``.

    Run it while the stream is stopped and start the stream again with ``dest`` and the same checkpoint.
    """
    write_table(latest_stored(spark, target).withColumn("batch", F.lit(COMPACTED).cast("bigint")), dest,
                partition_by=PARTITIONS, sort_within=["property_key"])


def run_taxable_values_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the account table of an export folder into a fresh taxable table and return its final state."""
    base = work_path(spark, "taxable_stream", fresh=True)
    # Written as a pattern, the path may be one file or a folder of part files.
    source = f"{root.rstrip('/')}/appraisal_account.parque[t]"
    query = start_taxable_stream(spark, source, scan_years(spark, root, "taxing_jurisdiction"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_current_taxable(spark, f"{base}/table")
