"""Exports of one table whose columns changed over the years, landed as one table.

Each export is read with its own schema, renamed and cast to the template's
columns and appended as a partition of its own, so exports land side by side
and a later one never rewrites an earlier one. What changed is reported per export.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollwright.operators import add_column_if_missing, align_columns, template_names
from rollwright.plans.landing import LANDING_THREADS
from rollwright.sources.sinks import write_table

EXPORT_COLUMN = "export"
REPORT_SCHEMA = "export string, column_name string, change string, exported_name string"


def column_changes(columns: list[str], template: list[str]) -> list[tuple[str, str, str | None]]:
    """Column, change (``missing``, ``renamed`` or ``extra``) and exported name where an export differs from the template."""
    names = template_names(columns, template)
    held = {n.lower() for n in names}
    changes = [(t, "missing", None) for t in template if t.lower() not in held]
    for name, column in zip(names, columns, strict=True):
        if name not in template:
            changes.append((name, "extra", column))
        elif name.lower() != column.lower():
            changes.append((name, "renamed", column))
    return changes


def merge_exports(spark: SparkSession, exports: Mapping[str, str], template: StructType, dest: str) -> tuple[DataFrame, DataFrame]:
    """Land the Parquet exports (name to path) in ``dest`` with the template's columns and types.

    Returns the merged table and the report of changes. Missing columns are
    null, and so is a value that does not fit its type. Extra columns are kept
    as text after the template's, null in exports without them; ``export`` holds the export's name.
    """
    names = [f.name for f in template]
    given = {export: spark.read.parquet(path) for export, path in exports.items()}
    changes = {export: column_changes(df.columns, names) for export, df in given.items()}
    extras: dict[str, str] = {}
    for found in changes.values():
        for name, change, _ in found:
            if change == "extra":
                extras.setdefault(name.lower(), name)

    def land(export: str) -> None:
        rows = align_columns(given[export], names)
        for field in template:
            rows = add_column_if_missing(rows, field.name, field.dataType.simpleString())
        held = {c.lower() for c in rows.columns}
        aligned = rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in template],
                              *[F.col(f"`{name}`").cast("string").alias(name) for key, name in extras.items() if key in held])
        write_table(aligned, f"{dest.rstrip('/')}/{EXPORT_COLUMN}={export}")

    # Exports do not depend on each other, so they land as concurrent jobs.
    with ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        list(pool.map(land, exports))
    schema = StructType([*template.fields])
    for name in extras.values():
        schema = schema.add(name, "string")
    merged = spark.read.schema(schema.add(EXPORT_COLUMN, "string")).parquet(dest)
    return merged, spark.createDataFrame([(e, *c) for e, found in changes.items() for c in found], REPORT_SCHEMA)
