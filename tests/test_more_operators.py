"""Lookup, aggregation, numbering, set and JSON operators on small made-up tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rollwright.functions import build_json, extract_json, patch_json, year_start
from rollwright.operators import (assign_keys, continue_sequence, explode_json, filter_by_scalar, filter_pattern,
                                  join_normalized, lookup_aggregate, lookup_best, nest_children, representative_row,
                                  sort_report, union_distinct, union_tagged)
from rollwright.sources.literal import lookup_table, year_series


def test_lookup_best_takes_top_match(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 1, "b")], "k int, o int, v string")
    got = sorted(tuple(r) for r in lookup_best(left, right, ["k"], ["o", "v"]).select("k", "v").collect())
    assert got == [(1, "a"), (2, None)]


def test_lookup_aggregate_keeps_childless_rows(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, 5), (1, 7)], "k int, v int")
    out = lookup_aggregate(left, right, ["k"], {"n": F.count("v"), "s": F.sum("v")}, zero={"n": F.lit(0)})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 12), (2, 0, None)]


def test_join_normalized_matches_case_and_padding(spark):
    a = spark.createDataFrame([(1, " Smith ")], "id int, name string")
    b = spark.createDataFrame([("SMITH", 9)], "nm string, v int")
    out = join_normalized(a, b, {"name": (F.upper(F.trim("name")), F.upper(F.trim("nm")))})
    assert [tuple(r) for r in out.select("id", "v").collect()] == [(1, 9)]


def test_filter_by_scalar(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "v int")
    top = spark.createDataFrame([(5,)], "m int")
    assert [r.v for r in filter_by_scalar(df, "v", top, ">=").orderBy("v").collect()] == [5, 9]


def test_representative_row_and_nest_children(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, "z")], "k int, o int, v string")
    assert sorted(tuple(r) for r in representative_row(df, ["k"], "o", ["v"]).collect()) == [(1, "a"), (2, "z")]
    nested = nest_children(df, ["k"], ["o", "v"]).filter("k = 1").collect()[0].children
    assert [tuple(c) for c in nested] == [(1, "a"), (2, "b")]


def test_continue_sequence_after_current_max(spark):
    existing = spark.createDataFrame([(1, 1), (1, 4), (2, 2)], "p int, seq int")
    new = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "p int, v string")
    got = sorted(tuple(r) for r in continue_sequence(new, existing, ["p"], "seq", ["v"]).select("p", "v", "seq").collect())
    assert got == [(1, "x", 5), (1, "y", 6), (3, "z", 1)]


def test_assign_keys_is_stable_and_null_safe(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "x string, y string")
    ids = [r.id for r in assign_keys(df, ["x", "y"]).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    # Values that hold a separator stay apart.
    mixed = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("1:a", "-"), ("1:a-", None)], "x string, y string")
    assert len({r.id for r in assign_keys(mixed, ["x", "y"]).collect()}) == 4


def test_unions_sort_and_pattern(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    t = union_tagged({"first": a, "second": b}, "src")
    assert sorted((r.k, r.src) for r in t.collect()) == [(1, "first"), (2, "second")]
    assert union_distinct(a, a).count() == 1
    assert [r.k for r in sort_report(spark.createDataFrame([(2,), (1,)], "k int"), [F.col("k")]).collect()] == [1, 2]
    df = spark.createDataFrame([("PO BOX 5",), ("12 Main",), ("box 9",), (None,)], "a string")
    assert [r.a for r in filter_pattern(df, "a", include="box", exclude="^po").collect()] == ["box 9"]


def test_json_helpers(spark):
    df = spark.createDataFrame([("protest", None)], "kind string, text string")
    j = df.select(build_json({"kind": F.col("kind"), "the text & more": F.col("text")}).alias("j")).collect()[0].j
    assert json.loads(j) == {"kind": "protest", "the text & more": None}
    row = spark.createDataFrame([('{"a": "1", "b": "2"}',), ("not json",)], "j string")
    got = row.select(extract_json("j", "$.b").alias("b"), patch_json("j", "a", F.lit("9")).alias("p")).collect()
    assert got[0].b == "2" and json.loads(got[0].p) == {"a": "9", "b": "2"} and got[1].p is None
    arr = spark.createDataFrame([(1, '[{"u": "X", "v": 2}, {"u": "Y", "v": 3}]')], "id int, j string")
    assert [tuple(r) for r in explode_json(arr, "j", "struct<u:string,v:int>", ["id"]).collect()] == [(1, "X", 2), (1, "Y", 3)]


def test_literal_tables_and_years(spark):
    codes = lookup_table(spark, [("A", 1), ("B", 2)], "code string, n int")
    assert codes.count() == 2
    ys = year_series(spark, 2020, 2022)
    assert [r.year for r in ys.orderBy("year").collect()] == [2020, 2021, 2022]
    import datetime as dt
    assert ys.select(year_start(F.col("year"))).orderBy(F.col("year")).first()[0] == dt.date(2020, 1, 1)


def test_preview_changes(spark):
    from rollwright.operators import preview_changes

    cur = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3)], "k int, v string, n int")
    new = spark.createDataFrame([(1, "a", 2), (2, "b", None), (4, "d", 4)], "k int, v string, n int")
    got = sorted(tuple(r) for r in preview_changes(cur, new, ["k"], ["v", "n"]).collect())
    assert got == [(1, "n", "1", "2"), (3, "n", "3", None), (3, "v", "c", None), (4, "n", None, "4"), (4, "v", None, "d")]
