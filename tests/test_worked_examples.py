"""Worked examples: small invented exports with results computed by hand.

The inputs exercise thousands separators, a crop merge, rows filtered out, a
missing area, a rounding tie (0.125), cropland totals that differ between
merged crops (so a mean of means differs from a flat mean), a label outside
the three classes, a district total repeated on several rows, and state
summaries whose years differ.  All rows are made up for the tests.
"""

from __future__ import annotations

import csv
import io

import pytest

from table_checks import assert_rows_equal
from tilth.plans import cost_share, watershed

NA = None

COVER_ROWS = """huc8,huc8_name,crop,winter_cover,year,area_acres,lod_map_acres,pct_of_row_crop_acres
07000001,Alder,Corn,Cover Crop,2012,"12,000",0.50M,2.4%
07000001,Alder,Small Grain,Cover Crop,2012,500,0.50M,0.1%
07000001,Alder,Other,Cover Crop,2012,"1,000",0.50M,0.2%
07000001,Alder,Corn,No Cover,2012,"200,000",0.50M,40.0%
07000001,Alder,Corn,Cover Crop,2018,"20,000",0.50M,4.0%
10000002,Birch,Bean,Cover Crop,2017,"1,000",0.80M,0.1%
10000002,Birch,Corn,Cover Crop,2017,"8,000",0.80M,1.0%
10000002,Birch,Other,Cover Crop,2016,"4,000",0.80M,0.5%
10000002,Birch,Small Grain,Cover Crop,2016,NA,0.80M,NA
"""

TILLAGE_ROWS = """huc8,huc8_name,crop,tillage_method,year,area_acres,lod_map_acres,pct_of_row_crop_acres
07000001,Alder,Corn,Conventional Tillage (<15% Residue),2012,"100,000",0.50M,20.0%
07000001,Alder,Corn,Reduced Tillage (15-30% Residue),2012,"50,000",0.50M,10.0%
07000001,Alder,Corn,Mulch Till (30-50% Residue),2012,"30,000",0.50M,6.0%
07000001,Alder,Corn,No Till (>50% Residue),2012,"20,000",0.50M,4.0%
07000001,Alder,Bean,No Till (>50% Residue),2012,"40,000",0.50M,8.0%
07000001,Alder,Small Grain,Mulch Till (30-50% Residue),2012,"1,000",0.25M,0.4%
07000001,Alder,Other,Mulch Till (30-50% Residue),2012,"2,000",0.25M,0.8%
07000001,Alder,Other,No Till (>50% Residue),2012,"3,000",1.00M,0.3%
07000001,Alder,Bean,Unclassified,2012,"5,000",0.50M,1.0%
"""

DISTRICT_COVER = """state,year,winter_cover,crd_name,crop,area_acres,lod_map_acres,pct_of_crop_acres
IA,2012,Cover Crop,North,Corn,0.02M,2.00M,1.0%
IA,2012,Cover Crop,North,Bean,0.04M,2.00M,2.2%
IA,2012,Cover Crop,South,Corn,0.09M,3.00M,3.0%
IA,2012,No Cover,South,Corn,2.00M,3.00M,66.7%
"""

DISTRICT_TILLAGE = """state,year,tillage_method,crd_name,area_acres,lod_map_acres,pct_of_row_crop_acres
IA,2012,Conventional Tillage (<15% Residue),North,0.50M,2.00M,25.0%
IA,2012,Conventional Tillage (<15% Residue),North,0.30M,2.00M,15.0%
IA,2012,Conventional Tillage (<15% Residue),South,1.20M,3.00M,41.0%
IA,2012,No Till (>50% Residue),North,0.40M,2.00M,20.0%
"""

STATE_COVER = """state,year,winter_cover,cover_crop_percent
IA,2012,Cover Crop,2.5%
IA,2012,No Cover,97.5%
IA,2014,Cover Crop,4.0%
"""

STATE_TILLAGE = """state,year,tillage_method,tillage_percent
IA,2012,Conventional Tillage (<15% Residue),40.0%
IA,2012,Reduced Tillage (15-30% Residue),25.0%
IA,2012,Mulch Till (30-50% Residue),20.0%
IA,2012,No Till (>50% Residue),15.0%
IA,2015,Conventional Tillage (<15% Residue),50.0%
"""

LEDGER = """record_id,practice_name,huc12_code,applied_year,applied_amount_total
1,Cover Crop,070000010101,2012,400
2,Cover Crop - Rye,070000010202,2012,250.5
3,cover crop,070000010101,2012,999
4,Terrace,070000010101,2012,70
5,Cover Crop,070000010101,2018,900
6,Cover Crop,100000020101,2013,120
"""

INT_COLUMNS = {"year", "applied_year", "record_id"}
DOUBLE_COLUMNS = {"applied_amount_total", "cropland_acres"}


def frame(spark, text: str):
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    types = {c: "bigint" if c == "record_id" else "int" if c in INT_COLUMNS else "double" if c in DOUBLE_COLUMNS else "string" for c in header}

    def value(c, v):
        if types[c] == "string":
            return v
        return (int(v) if types[c] != "double" else float(v)) if v != "" else None

    rows = [tuple(value(c, v) for c, v in zip(header, r)) for r in reader]
    return spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in header))


@pytest.fixture(scope="module")
def inputs(spark):
    return {
        "cover": frame(spark, COVER_ROWS),
        "tillage": frame(spark, TILLAGE_ROWS),
        "district_cover": frame(spark, DISTRICT_COVER),
        "district_tillage": frame(spark, DISTRICT_TILLAGE),
        "state_cover": frame(spark, STATE_COVER),
        "state_tillage": frame(spark, STATE_TILLAGE),
        "cropland": spark.createDataFrame([("IA", 24_140_000.0)], "state string, cropland_acres double"),
        "ledger": frame(spark, LEDGER),
    }


def test_watershed_cover_crop(inputs):
    got = watershed.watershed_cover_crop(inputs["cover"])
    assert got.columns == ["ID_HUC8", "Year", "Crop", "Cover_Crop_Acres", "Row_Crop_Acres", "Cover_Crop_Percent"]
    assert_rows_equal(
        got.collect(),
        [
            ("07000001", 2012, "Corn", 12000.0, 500000.0, 2.4),
            ("07000001", 2012, "Other", 1500.0, 500000.0, 0.3),
            ("07000001", 2018, "Corn", 20000.0, 500000.0, 4.0),
            ("10000002", 2016, "Other", NA, 800000.0, NA),
            ("10000002", 2017, "Bean", 1000.0, 800000.0, 0.12),
            ("10000002", 2017, "Corn", 8000.0, 800000.0, 1.0),
        ],
    )


def test_watershed_tillage_detail(inputs):
    assert_rows_equal(
        watershed.watershed_tillage_detail(inputs["tillage"]).collect(),
        [
            ("07000001", "Bean", "No Till (>50% Residue)", 2012, 40000.0, 8.0),
            ("07000001", "Bean", "Unclassified", 2012, 5000.0, 1.0),
            ("07000001", "Corn", "Conventional Tillage (<15% Residue)", 2012, 100000.0, 20.0),
            ("07000001", "Corn", "Mulch Till (30-50% Residue)", 2012, 30000.0, 6.0),
            ("07000001", "Corn", "No Till (>50% Residue)", 2012, 20000.0, 4.0),
            ("07000001", "Corn", "Reduced Tillage (15-30% Residue)", 2012, 50000.0, 10.0),
            ("07000001", "Other", "Mulch Till (30-50% Residue)", 2012, 3000.0, 1.2),
            ("07000001", "Other", "No Till (>50% Residue)", 2012, 3000.0, 0.3),
        ],
    )


def test_watershed_tillage_mean_of_means(inputs):
    conservation = "Conservation Tillage (>30% Residue)"
    assert_rows_equal(
        watershed.watershed_tillage(inputs["tillage"]).collect(),
        [
            ("07000001", 2012, "Conventional Tillage (<15% Residue)", "Corn", 100000.0, 500000.0, 20.0, 20.0),
            ("07000001", 2012, "Reduced Tillage (15-30% Residue)", "Corn", 50000.0, 500000.0, 10.0, 10.0),
            ("07000001", 2012, conservation, "Bean", 40000.0, 500000.0, 8.0, 8.0),
            ("07000001", 2012, conservation, "Corn", 50000.0, 500000.0, 10.0, 10.0),
            ("07000001", 2012, conservation, "Other", 6000.0, 625000.0, 1.5, 0.96),
            ("07000001", 2012, NA, "Bean", 5000.0, 500000.0, 1.0, 1.0),
        ],
    )


def test_high_residue_share(inputs):
    assert_rows_equal(
        watershed.high_residue_share(inputs["tillage"]).collect(),
        [
            ("07000001", "Mulch Till (30-50% Residue)", 2012, 30000.0, 500000.0, 6.0, 6.0),
            ("07000001", "No Till (>50% Residue)", 2012, 60000.0, 500000.0, 12.0, 12.0),
        ],
    )


def test_watershed_panel(inputs):
    cover = watershed.watershed_cover_crop(inputs["cover"], ordered=False)
    tillage = watershed.watershed_tillage(inputs["tillage"], ordered=False)
    got = watershed.watershed_panel(cover, tillage)
    assert got.columns == [
        "ID_HUC8", "Year", "Crop", "Acres_Cover_Crop", "Acres_Conservation_Tillage",
        "Acres_Conventional_Tillage", "Acres_NA", "Acres_Reduced_Tillage",
    ]
    assert_rows_equal(
        got.collect(),
        [
            ("07000001", 2012, "Bean", NA, 40000.0, NA, 5000.0, NA),
            ("07000001", 2012, "Corn", 12000.0, 50000.0, 100000.0, NA, 50000.0),
            ("07000001", 2012, "Other", 1500.0, 6000.0, NA, NA, NA),
            ("07000001", 2018, "Corn", 20000.0, NA, NA, NA, NA),
            ("10000002", 2016, "Other", NA, NA, NA, NA, NA),
            ("10000002", 2017, "Bean", 1000.0, NA, NA, NA, NA),
            ("10000002", 2017, "Corn", 8000.0, NA, NA, NA, NA),
        ],
    )


def test_panel_without_null_class_has_no_na_column(spark, inputs):
    rows = inputs["tillage"].where("tillage_method <> 'Unclassified'")
    tillage = watershed.watershed_tillage(rows, ordered=False)
    cover = watershed.watershed_cover_crop(inputs["cover"], ordered=False)
    assert "Acres_NA" not in watershed.watershed_panel(cover, tillage).columns


def test_cost_share(inputs):
    observed = watershed.watershed_cover_totals(watershed.watershed_cover_crop(inputs["cover"], ordered=False))
    assert_rows_equal(
        observed.collect(),
        [("07000001", 2012, 13500.0), ("07000001", 2018, 20000.0), ("10000002", 2016, NA), ("10000002", 2017, 9000.0)],
    )
    cost = cost_share.cost_share_totals(inputs["ledger"])
    assert_rows_equal(cost.collect(), [("07000001", 2012, 650.5), ("07000001", 2018, 900.0), ("10000002", 2013, 120.0)])
    assert_rows_equal(
        cost_share.cost_share_comparison(observed, cost).collect(),
        [("07000001", 2012, 13500.0, 650.5), ("10000002", 2016, NA, NA), ("10000002", 2017, 9000.0, NA)],
    )
    assert_rows_equal(
        cost_share.cost_share_without_observation(observed, cost).collect(), [("10000002", 2013, 120.0)]
    )
    fit = cost_share.cost_share_fit(cost_share.cost_share_comparison(observed, cost)).collect()
    assert [tuple(r) for r in fit] == [(1, None, None, None)]


def test_spread_rejects_two_rows_for_one_cell(spark):
    from pyspark.errors import PySparkException

    from tilth.operators.reshape import spread

    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0)], "id string, k string, v double")
    with pytest.raises(PySparkException):
        spread(df, ["id"], "k", "v", [("x", "X")]).collect()


def test_null_keys_match_in_full_join(spark):
    from tilth.operators.joins import null_safe_join

    left = spark.createDataFrame([(None, 1.0), ("b", 2.0)], "k string, x double")
    right = spark.createDataFrame([(None, 3.0), ("c", 4.0)], "k string, y double")
    got = null_safe_join(left, right, "full").collect()
    assert_rows_equal(got, [(None, 1.0, 3.0), ("b", 2.0, None), ("c", None, 4.0)], ordered=False)
