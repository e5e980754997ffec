"""Consistency, regional and data-quality reports on small invented rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from table_checks import assert_rows_equal
from tilth.functions.labels import CONSERVATION
from tilth.plans import cost_share, quality, watershed

EXPORT = "export_file string, line_no int, huc8 string, crop string, {} string, year int, area_acres string, lod_map_acres string, pct_of_row_crop_acres string"
MULCH, NO_TILL = "Mulch Till (30-50% Residue)", "No Till (>50% Residue)"


@pytest.fixture(scope="module")
def cover(spark):
    rows = [
        ("a", 2, "07000001", "Corn", "Cover Crop", 2012, "10", "0.001M", "1.5%"),
        ("a", 3, "07000001", "Bean", "Cover Crop\t", 2012, "20", "0.001M", None),
        ("b", 2, "07000002", "Corn", "Cover Crop", 2012, "30", "0.003M", "1%"),
        ("b", 2, "07000002", "Corn", "No Cover", 2012, "n/a", "NA", " - "),
        ("b", 3, "7000003", "Corn", "No Cover", 2012, "", " NA ", None),
    ]
    return spark.createDataFrame(rows, EXPORT.format("winter_cover"))


@pytest.fixture(scope="module")
def tillage(spark):
    rows = [
        ("t", 2, "07000001", "Corn", MULCH, 2012, "100", "0.001M", "12%"),
        ("t", 3, "07000001", "Bean", NO_TILL, 2012, "200", "0.001M", "20%"),
        ("t", 4, "07000002", "Corn", NO_TILL, 2012, "300", "0.003M", "10%"),
        ("t", 5, "07000001", "Corn", "Ridge", 2012, "5", "0.001M", "none"),
        ("t", 5, "07000001", "Corn", "Ridge", 2013, None, "0.001M", "1%"),
    ]
    return spark.createDataFrame(rows, EXPORT.format("tillage_method"))


def test_reported_beside_computed_shares(cover, tillage):
    assert_rows_equal(
        watershed.cover_share_consistency(cover).collect(),
        [("07000001", 2012, "Bean", None, 2.0, None), ("07000001", 2012, "Corn", 1.5, 1.0, 0.5), ("07000002", 2012, "Corn", 1.0, 1.0, 0.0)],
    )
    assert_rows_equal(
        watershed.tillage_share_consistency(tillage).collect(),
        [
            ("07000001", 2012, MULCH, "Corn", 12.0, 10.0, 2.0),
            ("07000001", 2012, NO_TILL, "Bean", 20.0, 20.0, 0.0),
            ("07000001", 2012, "Ridge", "Corn", None, 0.5, None),
            ("07000001", 2013, "Ridge", "Corn", 1.0, None, None),
            ("07000002", 2012, NO_TILL, "Corn", 10.0, 10.0, 0.0),
        ],
    )


def test_regions_count_each_watersheds_cropland_once(cover, tillage):
    # Cropland: 1,000 acres in the first watershed, whatever its crops, and 3,000 in the second.
    assert_rows_equal(watershed.huc_region_cover_rollup(cover).collect(), [("0700", 2012, 60.0, 4000.0, 1.5)])
    assert_rows_equal(
        watershed.huc_region_tillage_rollup(tillage).collect(),
        [("0700", 2012, CONSERVATION, 600.0, 4000.0, 15.0), ("0700", 2012, None, 5.0, 1000.0, 0.5), ("0700", 2013, None, None, 1000.0, None)],
    )


def test_line_through_observed_and_shared_acres(spark):
    pairs = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 9.0), (5.0, None), (None, 1.0)]
    columns = "Cover_Crop_HUC8_Observed double, Cover_Crop_HUC8_Cost_Share double"
    # Means 2.5 and 5; sums of squares 5 and 26; sum of products 11.
    assert_rows_equal(cost_share.cost_share_fit(spark.createDataFrame(pairs, columns)).collect(), [(4, 11 / 5, -0.5, 121 / 130)])
    assert_rows_equal(cost_share.cost_share_fit(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], columns)).collect(), [(2, None, None, None)])


def test_watersheds_with_constant_amounts_or_acres_have_no_lead(spark):
    amounts = {"07000001": (5.0, 5.0, 5.0), "07000002": (1.0, 2.0, 3.0), "07000003": (1.0, 2.0, 3.0)}
    acres = {"07000001": (2.0, 4.0, 9.0), "07000002": (6.0, 6.0, 6.0), "07000003": (2.0, 4.0, 9.0)}

    def yearly(values, column):
        rows = [(code, 2012 + i, value) for code, series in values.items() for i, value in enumerate(series)]
        return spark.createDataFrame(rows, f"ID_HUC8 string, Year int, {column} double")

    got = cost_share.cost_share_lead(yearly(acres, "Cover_Crop_HUC8_Observed"), yearly(amounts, "Cover_Crop_HUC8_Cost_Share")).collect()
    # Sums of squares 2 and 26; sum of products 7.
    assert_rows_equal(got, [("0700", 0, 1, 3, 7 / 52**0.5), ("All", 0, 1, 3, 7 / 52**0.5)], ordered=False)


def test_data_quality_reports(spark, cover, tillage):
    failures = [("cover", "b", 2, "area_acres", "n/a"), ("cover", "b", 2, "pct_of_row_crop_acres", " - "), ("tillage", "t", 5, "pct_of_row_crop_acres", "none")]
    assert_rows_equal(quality.measure_parse_failures(cover, tillage).collect(), failures, ordered=False)
    assert_rows_equal(quality.repeated_export_rows(cover, tillage).collect(), [("cover", "b", 2, 2), ("tillage", "t", 5, 2)])
    classes = [(MULCH, CONSERVATION, 1), (NO_TILL, CONSERVATION, 2), ("Ridge", None, 2)]
    assert_rows_equal(quality.tillage_label_classes(tillage).collect(), classes)
    district = tillage.selectExpr("'S1' AS state", "tillage_method")
    assert_rows_equal(quality.district_label_classes(district).collect(), [("S1", *row) for row in classes])
    ledger = spark.createDataFrame([("Cover Crop - Rye", "070000010101"), ("Cover Crop - Rye", "70000010101"), ("cover crop", None)], "practice_name string, huc12_code string")
    assert_rows_equal(quality.malformed_codes(cover, tillage, ledger).collect(), [("cover", "7000003", 1), ("ledger", "70000010101", 1)])
    assert_rows_equal(cost_share.cost_share_practice_match(ledger).collect(), [("Cover Crop - Rye", True, 2), ("cover crop", False, 1)])


def test_copies_are_counted_per_line(spark, tillage):
    lines = [("a", 15)] * 2 + [("a", 16)] * 3 + [("a", 17), ("a", None), ("a", None), (None, 16), (None, 16), ("b", 16), ("b", 32)]
    rows = spark.createDataFrame(lines, "export_file string, line_no int")
    got = quality.repeated_export_rows(rows, tillage.where("line_no < 5")).collect()
    assert_rows_equal(got, [("cover", "a", 15, 2), ("cover", "a", 16, 3), ("cover", "a", None, 2), ("cover", None, 16, 2)])
