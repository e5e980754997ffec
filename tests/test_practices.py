"""Tables over both practices and jobs from source files, on small invented rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from tilth.functions.labels import CONSERVATION
from tilth.plans import practices

ROWS = "export_file string, line_no int, exported_at timestamp_ntz, huc8 string, crop string, {} string, year int, area_acres string, lod_map_acres string, pct_of_row_crop_acres string"


def _day(day: int, hour: int = 0) -> datetime:
    return datetime(2019, 1, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    cover = [("c1", 2, _day(1), "7000001", "small grain", "cover crop", 2012, "10", "0.001M", "1%")] * 2
    cover += [("c2", 2, _day(5), "07000001", "Corn", "Cover Crop", year, str(area), "0.001M", None) for year, area in ((2012, 100), (2014, 300))]
    cover += [("c3", 2, _day(3, 12), None, None, None, None, None, None, None)]
    tillage = [("t1", 2, _day(1), "07000001\t", "CORN", "no till (>50% residue)", 2012, "500", "0.001M", "50%")]
    return spark.createDataFrame(cover, ROWS.format("winter_cover")), spark.createDataFrame(tillage, ROWS.format("tillage_method"))


def test_combined_rows_are_clean_and_single(tables):
    got = {(r.Export_File, r.Year): r for r in practices.combined_practice_rows(*tables).where("Export_File <> 'c2'").collect()}
    assert len(got) == 3
    assert tuple(got["c1", 2012])[3:] == ("07000001", 2012, "Other", "Cover Crop", 10.0, 1000.0, 1.0)
    assert tuple(got["t1", 2012])[3:7] == ("07000001", 2012, "Corn", CONSERVATION)
    assert tuple(got["c3", None])[3:] == (None,) * 7


def test_trend_is_the_slope_over_years(tables):
    got = {(r.ID_HUC8, r.Practice): tuple(r)[2:] for r in practices.adoption_trends(*tables).collect()}
    assert got["07000001", "Cover Crop"] == pytest.approx((2, 2012, 2014, 10.0, 30.0, 10.0))
    assert got["07000001\t", "Conservation Tillage"] == (1, 2012, 2012, 50.0, 50.0, None)


def test_late_files_follow_files_produced_later(spark, tables):
    landings = [(1, "c2", _day(10)), (2, "c3", _day(11)), (3, "c3", _day(9 + 3)), (4, "c1", _day(10)), (5, "t1", _day(20))]
    arrivals = spark.createDataFrame(landings, "arrival_id long, file_name string, landed_at timestamp_ntz")
    got = practices.late_export_files(*tables, arrivals).collect()
    assert [tuple(r) for r in got] == [("cover", "c3", _day(3, 12), _day(11), 1.5, 1, 0)]


def test_restated_cells_are_those_that_late_files_feed(spark):
    cover = [("c1", 2, _day(9), "1", "Corn", "Cover Crop", 2012, "10", None, None)]
    cover += [("c2", n, _day(1), "1", crop, label, 2012, area, None, None) for n, crop, label, area in ((2, "Corn", "Cover Crop", "5"), (3, "Small Grain", "Cover Crop", "7"), (4, "Bean", "None", "8"))]
    tillage = [("t1", 2, _day(9), None, None, label, 2012, area, None, None) for label, area in (("Odd", "1"), ("No Till (>50% Residue)", "2"))]
    tillage += [("t2", 2, _day(1), None, None, "Odd", 2012, None, None, None)]
    tables = spark.createDataFrame(cover, ROWS.format("winter_cover")), spark.createDataFrame(tillage, ROWS.format("tillage_method"))
    landings = [(n, name, _day(day)) for n, (name, day) in enumerate((("c1", 10), ("c2", 11), ("t1", 10), ("t2", 11)))]
    late = practices.late_export_files(*tables, spark.createDataFrame(landings, "arrival_id long, file_name string, landed_at timestamp_ntz"))
    got = {tuple(r) for r in practices.late_file_restatements(*tables, late).collect()}
    assert got == {
        ("1", 2012, "Corn", "Acres_Cover_Crop", 10.0, 15.0),
        ("1", 2012, "Other", "Acres_Cover_Crop", None, 7.0),
        (None, 2012, None, "Acres_NA", 1.0, None),
    }


def test_files_that_land_together_make_one_version(spark):
    cover = [(name, 2, _day(1), "1", "Corn", "Cover Crop", 2012, area, None, None) for name, area in (("c1", "1"), ("c2", "2"), ("c3", "4"), ("c4", "8"), ("c4", "16"), ("c5", None), ("c6", "32"))]
    tables = spark.createDataFrame(cover, ROWS.format("winter_cover")), spark.createDataFrame([], ROWS.format("tillage_method"))
    landings = [(n, name, _day(day)) for n, (name, day) in enumerate((("c2", 10), ("c3", 10), ("c2", 12), ("c4", 11), ("c5", 13)))]
    arrivals = spark.createDataFrame(landings, "arrival_id long, file_name string, landed_at timestamp_ntz")
    got = {tuple(r)[4:] for r in practices.watershed_panel_history(*tables, arrivals).collect()}
    assert got == {(None, _day(10), 33.0), (_day(10), _day(11), 39.0), (_day(11), _day(13), 63.0), (_day(13), None, None)}
