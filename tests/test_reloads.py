"""Jobs that are run again replace, or add to, exactly what they own."""

import tempfile

from rollwright.plans.appeals import EVENT_SCHEMA, write_appeal_events
from rollwright.plans.units import load_unit_versions
from rollwright.sources.legacy import scan_years
from rollwright.sources.sinks import reload_years


def _folder() -> str:
    return f"{tempfile.mkdtemp(prefix='reloads-', dir='/tmp')}/table"


def test_year_that_left_the_source_is_emptied(spark):
    dest = _folder()
    rows = spark.createDataFrame([(2023, 1), (2024, 2), (2025, 3)], "year int, v int")
    reload_years(spark, rows, dest, None)
    reload_years(spark, rows.filter("year = 2024").selectExpr("year", "v + 10 as v"), dest, [2024, 2025])
    assert sorted(tuple(r) for r in spark.read.schema("v int, year int").parquet(dest).collect()) == [(1, 2023), (12, 2024)]
    reload_years(spark, rows, dest, [2025])
    assert sorted(r.v for r in spark.read.schema("v int, year int").parquet(dest).collect()) == [1, 3, 12]


def test_appeal_events_that_left_the_source_are_removed(spark):
    dest = _folder()
    events = spark.createDataFrame([(1, "note", "text", None, None, None)], ", ".join(f"{n} {t}" for n, t in EVENT_SCHEMA))
    assert write_appeal_events(spark, events, dest).count() == 1
    assert write_appeal_events(spark, events.limit(0), dest).count() == 0
    assert write_appeal_events(spark, events, dest).count() == 1


def test_units_loaded_twice_are_there_once(spark, data_dir):
    dest, units = _folder(), scan_years(spark, f"{data_dir}/odd", "taxing_jurisdiction")
    half = load_unit_versions(spark, units.filter("year < 2023"), dest).count()
    once = load_unit_versions(spark, units, dest)
    rows = once.count()
    assert half < rows == once.select("unit_code", "year").distinct().count()
    assert load_unit_versions(spark, units, dest).count() == rows
