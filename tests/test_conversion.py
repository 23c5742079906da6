"""A full conversion writes what each job returns, finds orphans, and gives the same tables when run again."""

from collections import Counter


from rollwright.plans.conversion import conversion_report, convert_roll
from rollwright.sources.schemas import SCHEMAS


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_repeated_source_rows_change_nothing(spark, data_dir, tmp_path):
    twice = f"{tmp_path}/twice"
    for name in SCHEMAS:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.unionByName(table).write.parquet(f"{twice}/{name}.parquet")
    once = conversion_report(convert_roll(spark, f"{data_dir}/sf0.001", f"{tmp_path}/once")).orderBy("table_name").collect()
    assert conversion_report(convert_roll(spark, twice, f"{tmp_path}/again")).orderBy("table_name").collect() == once
