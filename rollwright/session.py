"""Session construction and shared work folders.

Jobs that must materialise data (written tables, stream checkpoints, lineage
cuts) place it under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test) is a fresh local folder
created and recorded in the session.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "rollwright", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ANSI mode stays on (invalid input is handled with ``try_*`` expressions),
    adaptive execution re-plans joins and partition counts at run time, and
    time stamps are read without a zone.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set.

    A local folder is only made for a local master (a laptop, a test): on a
    cluster the executors could not see the driver's disk, so an unset
    setting is an error there.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder on storage every executor can reach")
        current = tempfile.mkdtemp(prefix="rollwright-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the checkpoint directory; ``fresh`` adds a unique run id."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    tail = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([base, "rollwright", *tail])


# Shuffle input per task that a default executor core holds without spilling much.
SHUFFLE_BYTES_PER_PARTITION = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, root: str) -> int:
    """Bytes stored under ``root``, from the file listing only.

    The ``binaryFile`` source reads no file content when only ``length`` is
    selected, so this costs a listing, not a scan.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def size_shuffles_for_input(spark: SparkSession, root: str,
                            bytes_per_partition: int = SHUFFLE_BYTES_PER_PARTITION) -> int:
    """Set the shuffle partition count from the size of the export under ``root`` and return it.

    Adaptive execution merges small shuffle partitions but never splits large
    ones (apart from skewed join partitions), so the initial count must follow
    the data: one partition per ``bytes_per_partition`` of input, never fewer
    than the cluster's cores or the count already configured. Compressed
    Parquet expands when decoded, and jobs shuffle only the columns they use,
    so input bytes are a fair proxy for shuffle bytes.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = max(cores, configured, math.ceil(input_bytes(spark, root) / bytes_per_partition))
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(wanted))
    return wanted
