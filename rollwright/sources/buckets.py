"""Tables kept ready for picks by property: bucketed and sorted by property key.

Most jobs begin by picking the latest version of each account, building or
land row, which shuffles the table by property. Written once into buckets by
property key, a table already lies as those picks need it, and none of them shuffles it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROPERTY = "PropertyKey"


def store_by_property(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as table ``table`` of the session's catalog, and return it.

    ``buckets`` is how many tasks later picks have; 256 MiB a bucket suit a
    cluster. A property's rows share a bucket, which no property fills alone.
    Each bucket is written as one file, so that readers need not sort it.
    """
    (df.repartition(buckets, PROPERTY).write.format("parquet").option("path", path)
     .bucketBy(buckets, PROPERTY).sortBy(PROPERTY).saveAsTable(table))
    return stored(df.sparkSession, table)


def stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
