"""Column functions: number parsing, strict aggregates, rounding, labels, codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tilth.functions import (
    CONSERVATION,
    CONVENTIONAL,
    REDUCED,
    class_column_name,
    has_digit_length,
    parse_number,
    round2,
    strict_mean,
    strict_sum,
    tillage_class,
)

NUMBER_CASES = [
    ("0.85M", 0.85),
    ("4.5%", 4.5),
    ("1,234", 1234.0),
    (" 12,345 ", 12345.0),
    ("12,345", 12345.0),
    ("12345", 12345.0),
    ("1,234.5", 1234.5),
    ("$1,234.50", 1234.5),
    ("-3.2%", -3.2),
    (".5M", 0.5),
    ("1e3", 1000.0),
    ("1.234e+04", 12340.0),
    ("850K", 850.0),
    ("<0.1%", 0.1),
    ("15-30%", 15.0),
    ("~12,345 ac", 12345.0),
    ("1.20 M", 1.2),
    ("450K", 450.0),
    ("4.52", 4.52),
    ("NA", None),
    ("n/a", None),
    ("-", None),
    ("", None),
    (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_round2_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [0.12, 0.38, 2.5, None]


def test_strict_aggregates_propagate_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", 2.0), ("b", 4.0), (None, 5.0)], "k string, x double")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("k").agg(strict_sum("x"), strict_mean("x")).collect()}
    assert got == {"a": (None, None), "b": (6.0, 3.0), None: (5.0, 5.0)}


@pytest.mark.parametrize(
    "label, cls",
    [
        (CONVENTIONAL, CONVENTIONAL),
        (REDUCED, REDUCED),
        ("Mulch Till (30-50% Residue)", CONSERVATION),
        ("No Till (>50% Residue)", CONSERVATION),
        ("No-Till (50%+ Residue)", CONSERVATION),
        ("mulch till (30-50% residue)", CONSERVATION),
        ("Ridge Till (30-45% Residue)", None),
        ("conventional tillage (<15% residue)", None),
        ("Unclassified", None),
        (None, None),
    ],
)
def test_tillage_class(spark, label, cls):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(tillage_class("l")).first()[0] == cls


def test_class_column_names(spark):
    df = spark.createDataFrame([(CONVENTIONAL,), (REDUCED,), (CONSERVATION,), (None,)], "c string")
    got = [r[0] for r in df.select(class_column_name("c")).collect()]
    assert got == ["Acres_Conventional_Tillage", "Acres_Reduced_Tillage", "Acres_Conservation_Tillage", "Acres_NA"]


def test_digit_length(spark):
    df = spark.createDataFrame([("07100000",), ("7100000",), ("0710000a",), ("07100000\n",), (" 07100000",)], "c string")
    assert [r[0] for r in df.select(has_digit_length(F.col("c"), 8)).collect()] == [True, False, False, False, False]
