"""Global orders without one task that sees every row.

Rows are dealt to tasks by ranges of the sort key and written once, each with
its place in its task. Counts and sums per task are few, so running totals over
them turn places into numbers of the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the task in the bits above these.
_TASK_BITS = 33


def in_order(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Rows dealt to tasks by ranges of ``order`` and sorted there: files written from them are in order, task by task."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def number_in_order(df: DataFrame, order: Sequence[str | Column], folder: str, number: str = "line_number",
                    within: Sequence[str] = (), running: Mapping[str, str] | None = None) -> DataFrame:
    """Number rows from 1 without gaps under ``order``, anew for each value of the ``within`` columns.

    ``running`` maps new columns to columns whose sum over all lines up to and
    including this one they hold. ``order`` should leave only equal rows tied,
    so that numbers are the same on every run and for any number of tasks. The
    sorted rows are written to ``folder``, which must not exist: places in a task stay the same when executors are lost.
    """
    spark, running = df.sparkSession, dict(running or {})
    in_order(df, [*within, *order]).withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("_task", F.shiftright("_place", _TASK_BITS))
    here = ["_task", *within]
    up_to = Window.partitionBy(*here).orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*[F.col(c) for c in within]).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sums = {number: F.count(F.lit(1)), **{out: F.sum(c) for out, c in running.items()}}
    before = rows.groupBy(*here).agg(*[total.alias(name) for name, total in sums.items()]).select(
        *[F.col(c).alias(f"_of_{c}") for c in here], *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums])
    numbered = rows.withColumns({name: total.over(up_to) for name, total in sums.items()})
    joined = numbered.join(before, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in here])

    def whole(name: str) -> Column:
        own, earlier_total = F.col(name), F.col(f"_before_{name}")
        return F.when(earlier_total.isNull(), own).when(own.isNull(), earlier_total).otherwise(own + earlier_total).alias(name)

    return joined.select(*df.columns, *[whole(name) for name in sums])
