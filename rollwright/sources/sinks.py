"""Writing converted tables.

Parquet tables cannot be updated in place, so each mutation produces the
table's next state and a writer lays it down. Yearly tables are partitioned by
``year`` and written with dynamic partition overwrite, so a load replaces only
the years it carries.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def stamp(df: DataFrame, author: str, when: str | None = None) -> DataFrame:
    """Provenance columns: who loaded the rows and when (a fixed literal for repeatable runs)."""
    ts = F.lit(when).cast("timestamp_ntz") if when else F.current_timestamp().cast("timestamp_ntz")
    return df.withColumns({"created_by": F.lit(author), "created_at": ts})


def write_table(df: DataFrame, dest: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                sort_within: Sequence[str] = (), spread_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet; with ``partition_by`` an overwrite replaces only the partitions written.

    By default a write refuses to replace existing data; callers that maintain
    a table pass ``mode="overwrite"`` to replace the partitions they write.

    ``sort_within`` clusters rows inside each file (for example by property key)
    so that readers of one property touch few row groups.

    Rows are never shuffled by the partition columns alone: a year, or a
    constant such as an event source, would then land whole in one task. With
    a clustering key the rows are hash-spread by partition columns and key
    together (all rows of one key in one file per partition, tasks as many as
    shuffle partitions); without one, each input task writes its own file per
    partition value. ``spread_by`` names other columns to spread by, for
    example when a partition column is itself a hash bucket, so that each
    partition is written by one task as one file.
    """
    out = df
    if spread_by is not None:
        spread = list(spread_by)
    else:
        spread = [*partition_by, *sort_within] if partition_by and sort_within else []
    if spread:
        out = out.repartition(*[F.col(c) for c in spread])
    if partition_by or sort_within:
        # Partition columns first, so the file writer finds its required order and adds no sort of its own.
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


def load_table(df: DataFrame, dest: str, author: str, mode: str = "append", partition_by: Sequence[str] = (),
               when: str | None = None) -> None:
    """Append to, or replace, a table with provenance columns stamped on every row."""
    write_table(stamp(df, author, when), dest, partition_by=partition_by, mode=mode)


def read_table(spark: SparkSession, dest: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(dest)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, also a table without rows or files."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException:
        return False
    return True


def table_files(spark: SparkSession, path: str) -> set[str]:
    """The data files of the table at ``path``; none if there is no table."""
    return set(spark.read.parquet(path).inputFiles()) if path_exists(spark, path) else set()


def replace_partitions(spark: SparkSession, rows: DataFrame, dest: str, column: str, chosen: Sequence | None,
                       sort_within: Sequence[str] = ()) -> None:
    """Replace the chosen partitions (None: all) of the table at ``dest`` by ``rows``; others stay as they are.

    A chosen partition for which there are no rows any more ends up empty: a dynamic
    overwrite leaves it alone, so it is overwritten by an empty file. Its files tell, as they are
    still there after the write; ``rows`` is computed once.
    """
    before = table_files(spark, dest)
    write_table(rows, dest, partition_by=[column], mode="overwrite", sort_within=sort_within)
    folders = {unquote(file.rsplit("/", 2)[1]) for file in before & table_files(spark, dest)}
    for folder in sorted(folders if chosen is None else folders & {f"{column}={value}" for value in chosen}):
        rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{dest.rstrip('/')}/{folder}")


def reload_years(spark: SparkSession, new: DataFrame, dest: str, years: Sequence[int] | None,
                 sort_within: Sequence[str] = ()) -> None:
    """Rewrite chosen year partitions of a table and leave the others untouched.

    On a first run (no table yet) every year is written. Re-running with the
    same input gives the same table, because each chosen partition is replaced
    whole, also by nothing when the source has no rows of that year any more.
    """
    first_run = not path_exists(spark, dest)
    rows = new if first_run or years is None else new.filter(F.col("year").isin(list(years)))
    replace_partitions(spark, rows, dest, "year", years, sort_within)
