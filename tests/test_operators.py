"""Operators checked on small made-up tables against brute-force results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollwright.operators import (diff_keys, first_per_group, insert_ignore, join_asof, latest_version,
                                  lookup_prior_year, ordered_list, stitch, unpivot_groups, update_from)


def test_latest_version_picks_highest(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, cID int, v string")
    got = sorted((r.k, r.v) for r in latest_version(df, ["k"]).collect())
    assert got == [(1, "c"), (2, "x")]


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    new = spark.createDataFrame([(1, "new"), (2, "b2"), (2, "a1"), (None, "n")], "k int, v string")
    once = insert_ignore(target, new, ["k"], [F.col("v")])
    twice = insert_ignore(once, new, ["k"], [F.col("v")])
    assert sorted(once.collect(), key=str) == sorted([(1, "old"), (2, "a1"), (None, "n")], key=str)
    # A null key never matches, so it is added again; every non-null key is added once.
    assert twice.filter(F.col("k").isNotNull()).count() == 2


def test_join_asof_matches_brute_force(spark):
    rng = random.Random(5)
    steps = [(c, a, round(rng.random(), 3)) for c in "AB" for a in sorted(rng.sample(range(0, 30), 6))]
    # Odd steps: two rows tied on one position, a null position and a null key.
    steps += [("A", steps[2][1], 0.999), ("A", None, 0.5), (None, 1, 0.5)]
    left = [(i, rng.choice(["A", "B", "C", None]), rng.choice([None] + list(range(-2, 36)))) for i in range(300)]
    ldf = spark.createDataFrame(left, "id int, cat string, age int")
    rdf = spark.createDataFrame(steps, "cat string, step int, f double")
    # As Spark plans it for a small step table, and with a shuffled join as for a large one.
    for steps_df in (rdf, rdf.hint("merge")):
        out = join_asof(ldf, steps_df, ["cat"], "age", "step", ["f"])
        got = {r.id: (r.step, r.f) for r in out.collect()}
        assert len(got) == len(left)
        for i, cat, age in left:
            cands = [(a, f) for c, a, f in steps
                     if cat is not None and c == cat and a is not None and age is not None and a <= age]
            assert got[i] == (max(cands) if cands else (None, None)), (i, cat, age)


def test_lookup_prior_year_does_not_bridge_gaps(spark):
    df = spark.createDataFrame([(1, 2020, 10), (1, 2021, 11), (1, 2023, 13)], "k int, y int, v int")
    got = {r.y: r.p for r in lookup_prior_year(df, ["k"], "y", {"v": "p"}).collect()}
    assert got == {2020: None, 2021: 10, 2023: None}


def test_diff_keys_sides(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    assert sorted(tuple(r) for r in diff_keys(a, b, ["k"], "left", "right").collect()) == [(1, "left"), (3, "right")]


def test_unpivot_groups_distinct_within_row(spark):
    df = spark.createDataFrame([(1, 5, 5, "Y"), (2, 5, 6, "N")], "id int, a int, b int, f string")
    groups = [{"keep": F.col("f") == "Y", "v": F.col("a")}, {"keep": F.col("f") == "Y", "v": F.col("b")},
              {"keep": F.lit(True), "v": F.col("b")}]
    got = sorted(tuple(r) for r in unpivot_groups(df, ["id"], groups, distinct=True).collect())
    assert got == [(1, 5), (2, 6)]


def test_update_from_keeps_row_count(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    s = spark.createDataFrame([(2, None), (3, "z")], "k int, w string")
    got = sorted(tuple(r) for r in update_from(t, s, ["k"], {"v": "w"}).collect())
    assert got == [(1, "a"), (2, None)]


def test_ordered_list_and_stitch(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (1, 2, "b")], "g int, s int, t string")
    got = df.groupBy("g").agg(ordered_list(F.col("t"), ","), stitch(F.col("t"), F.col("s"))).collect()[0]
    assert got[1] == "a,b,c" and got[2] == "abbc"


def test_first_per_group_total_order(spark):
    df = spark.createDataFrame([(1, 2, "x"), (1, 2, "w"), (1, 1, "z")], "k int, o int, v string")
    assert first_per_group(df, ["k"], [F.col("o").desc(), F.col("v")]).collect()[0].v == "w"
