"""Hand-worked cases for the cleansing expressions (all made-up values)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from rollwright.functions import (clean_date, decode, first_letter_type, hmm_timestamp, is_yes, normalise_text,
                                  packed_date, parse_year, plain_number, share_fraction, six_digit_hash, tri_flag)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_year(spark):
    assert one_col(spark, ["2023", " 2023", "20x3", "", None], "string", parse_year) == [2023, 2023, None, None, None]


def test_packed_date(spark):
    got = one_col(spark, ["20230115", " 20230115 ", "0", "", None, "20230230", "2023011", "00000000"], "string",
                  packed_date)
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 1, 15), None, None, None, None, None, None]


def test_clean_date_sentinel(spark):
    assert one_col(spark, ["19000101", "19000102"], "string", clean_date) == [None, dt.date(1900, 1, 2)]


def test_share_fraction(spark):
    got = one_col(spark, ["0.500000", "1", " 0.25 ", "1,000000", "0,5", "1,000,000", "1,000.5", "", "abc", None, "1e-1"],
                  "string", share_fraction)
    assert got == [Decimal("0.5"), Decimal("1"), Decimal("0.25"), Decimal("1"), Decimal("0.5"), Decimal("1000000"),
                   Decimal("1000.5"), None, None, None, None]


def test_plain_number(spark):
    got = one_col(spark, ["12.5", "-3", "1e3", "12.", "x"], "string", lambda c: plain_number(c, "decimal(12,4)"))
    assert got == [Decimal("12.5"), Decimal("-3"), None, None, None]


def test_flags(spark):
    vals = ["Y", " y ", "N", "n", "T", "", None]
    assert one_col(spark, vals, "string", is_yes) == [True, True, False, False, False, False, False]
    assert one_col(spark, vals, "string", tri_flag) == [True, True, False, False, None, None, None]


def test_normalise_text(spark):
    got = one_col(spark, ["  smith   &  co ", "", "   ", None, "A\tB"], "string", normalise_text)
    assert got == ["SMITH & CO", None, None, None, "A B"]


def test_hmm_timestamp(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), 930), (dt.date(2024, 3, 1), 0), (None, 930),
                                (dt.date(2024, 3, 1), 1415), (dt.date(2024, 3, 1), 2575),
                                (dt.date(2024, 3, 1), -12), (dt.date(2024, 3, 1), -930)], "d date, t int")
    got = [r[0] for r in df.select(hmm_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 1, 9, 30), None, None, dt.datetime(2024, 3, 1, 14, 15), None, None, None]


def test_six_digit_hash_matches_md5(spark):
    names = ["LEGACY HS: 1,2", "LEGACY HS: 1000001,1000002,1000003"]
    got = one_col(spark, names, "string", six_digit_hash)
    want = [f"{int(hashlib.md5(n.encode()).hexdigest()[:8], 16) % 1000000:06d}" for n in names]
    assert got == want


def test_decode_and_property_type(spark):
    got = one_col(spark, ["CITY", "SCHL", "XYZ", None], "string", lambda c: decode(c, {"CITY": "City", "SCHL": "School"}))
    assert got == ["City", "School", None, None]
    df = spark.createDataFrame([("R1", "M3"), ("R", "A1"), (" P", None), ("I2", ""), ("M", ""), ("X", ""), (None, "")],
                               "t string, u string")
    got = [r[0] for r in df.select(first_letter_type("t", "u")).collect()]
    assert got == ["MH", "R", "P", "P", "MN", None, None]
