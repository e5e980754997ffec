"""Column-set operators, the strict collapse and the positional CSV reader."""

from __future__ import annotations

import os
import tempfile

import pytest

from tilth.operators import collapse, normalize_headers, rename_by_position, select_range, union_by_name
from tilth.sources.csv_folder import read_csv_by_position


def test_select_range(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert select_range(df, "b", "c").columns == ["b", "c"]
    with pytest.raises(ValueError):
        select_range(df, "c", "a")


def test_rename_and_normalize(spark):
    df = spark.createDataFrame([(1, 2)], "`Huc8 Name` int, ` Area Acres` int")
    assert normalize_headers(df).columns == ["Huc8_Name", "Area_Acres"]
    assert rename_by_position(df, "x", "y").columns == ["x", "y"]
    with pytest.raises(ValueError):
        rename_by_position(df, "x")


def test_union_by_name_aligns_identifiers(spark):
    a = spark.createDataFrame([(7000001, 1.0)], "Huc8 int, Area double")
    b = spark.createDataFrame([("07000002", "x")], "Huc8 string, Note string")
    got = union_by_name([a, b], text_columns=["Huc8"]).collect()
    assert [tuple(r) for r in got] == [("7000001", 1.0, None), ("07000002", None, "x")]


def test_collapse_strict(spark):
    df = spark.createDataFrame([("k", 1.0, 2.0), ("k", None, 4.0)], "k string, a double, t double")
    assert [tuple(r) for r in collapse(df, ["k"], sums={"a": "a"}, means={"t": "t"}).collect()] == [("k", None, 3.0)]


def test_read_csv_by_position(spark):
    folder = tempfile.mkdtemp(prefix="tilth-csv-")
    path = os.path.join(folder, "summary.csv")
    # A made-up state summary file.
    with open(path, "w") as f:
        f.write('Yr,Kind,Share\n2012,Cover Crop,2.5%\n2014, "No Cover" ,NA\n')
    got = read_csv_by_position(spark, path, ["Year", "Winter_Cover", "Cover_Crop_Percent"]).collect()
    assert [tuple(r) for r in got] == [("2012", "Cover Crop", "2.5%"), ("2014", "No Cover", None)]
