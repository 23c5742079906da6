"""Numbers and running totals of a global order do not depend on how rows are dealt to tasks."""

import random

import pytest
from pyspark.sql import functions as F

from rollwright.operators.ordering import number_in_order


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_numbers_have_no_gaps_for_any_number_of_tasks(spark, tmp_path, tasks):
    draw = random.Random(4)
    # One group holds most rows, many sort keys are tied, and some amounts and groups are null.
    rows = [(draw.choice([2023] * 5 + [2024, None]), draw.randint(0, 9), i, draw.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "year int, name int, id int, amount bigint").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = number_in_order(df, [F.desc("name"), F.asc("id")], f"{tmp_path}/rows", "n", within=["year"], running={"total": "amount"})
        found = {r.id: (r.n, r.total) for r in got.collect()}
        assert number_in_order(df.limit(0), ["id"], f"{tmp_path}/none").collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    wanted = {}
    for year in (None, 2023, 2024):
        total = None
        for n, (_, _, i, amount) in enumerate(sorted((r for r in rows if r[0] == year), key=lambda r: (-r[1], r[2])), 1):
            total = total if amount is None else (total or 0) + amount
            wanted[i] = (n, total)
    assert found == wanted
