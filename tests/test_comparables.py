"""Comparables by numbered sizes equal a plain search over every pair, also with many equal sizes and dates."""

import random

import pytest

from rollwright.plans.comparables import comparable_sales


@pytest.mark.parametrize("sizes", [3, 400])
def test_equals_the_search_over_all_pairs(spark, tmp_path, sizes):
    draw = random.Random(sizes)
    buildings = {key: (draw.choice(["A", "A", "A", "b"]), draw.randint(1, sizes)) for key in range(120)}
    sold = {key: (f"2022{draw.randint(1, 3):02}01", draw.randint(1, 9)) for key in buildings if draw.random() < 0.6}
    protested = [key for key in buildings if draw.random() < 0.4]
    improvements = spark.createDataFrame([(2023, k, 1, 1, f" {c}", float(s)) for k, (c, s) in buildings.items()],
                                         "year int, PropertyKey bigint, ImprovementSeq int, cID bigint, Class string, SquareFootage double")
    sales = spark.createDataFrame([(k, day, price, None) for k, (day, price) in sold.items()],
                                  "PropertyKey bigint, SaleDate string, DWPRICE int, DWMULTACC string")
    protests = spark.createDataFrame([(2023, k) for k in protested] * 2, "year int, PropertyKey bigint")
    got = {(r.property_key, r["rank"]): r.comparable_key for r in comparable_sales(protests, improvements, sales, f"{tmp_path}/lines").collect()}
    wanted = {}
    for subject in protested:
        kind, size = buildings[subject]
        near = sorted((abs(buildings[k][1] - size), -int(day), k) for k, (day, _) in sold.items() if k != subject and buildings[k][0] == kind)
        wanted |= {(subject, rank): k for rank, (_, _, k) in enumerate(near[:5], 1)}
    assert got == wanted
