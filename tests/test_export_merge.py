"""Three made-up exports of one table: a column missing, one renamed in place, one in another case, one extra."""

from decimal import Decimal

from rollwright.plans.export_merge import merge_exports


def test_exports_land_with_the_templates_columns(spark, tmp_path):
    template = spark.createDataFrame([], "Id bigint, Class string, Built int, Price decimal(18,2)").schema
    exports = {}

    def export(name, rows, schema):
        exports[name] = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, schema).write.parquet(exports[name])

    export("2020", [(1, "1990", 5.25)], "Id int, BUILT string, Price double")
    export("2021", [(2, "A", 2001, 7, "late"), (3, None, None, None, None)], "Id bigint, Class string, DWYRBLT int, Price int, Note string")
    export("2022", [("x", "B", 2002, "8.5", "n/a")], "Id string, Class string, Built int, Price string, note string")
    merged, report = merge_exports(spark, exports, template, f"{tmp_path}/merged")
    assert merged.columns == ["Id", "Class", "Built", "Price", "Note", "export"]
    assert [f.dataType for f in merged.schema][:4] == [f.dataType for f in template]
    assert sorted(map(tuple, merged.collect()), key=lambda r: (r[-1], r[0])) == [
        (1, None, 1990, Decimal("5.25"), None, "2020"), (2, "A", 2001, Decimal("7"), "late", "2021"),
        (3, None, None, None, None, "2021"), (None, "B", 2002, Decimal("8.5"), "n/a", "2022")]
    assert sorted(map(tuple, report.collect())) == [
        ("2020", "Class", "missing", None), ("2021", "Built", "renamed", "DWYRBLT"), ("2021", "Note", "extra", "Note"),
        ("2022", "note", "extra", "note")]
