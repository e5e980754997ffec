"""Physical plans: no Python UDFs, cartesian products or nested-loop joins,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from table_checks import data_dir
from tilth.plans import cost_share, files, practices, quality, watershed
from tilth.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

# Lazy plans of every SQL-checked query (the jobs themselves write outputs).
LAZY = {
    "watershed_cover_crop": lambda s, d: watershed.watershed_cover_crop(read_table(s, d, "cover_export_rows")),
    "watershed_tillage": lambda s, d: watershed.watershed_tillage(read_table(s, d, "tillage_export_rows")),
    "watershed_panel": lambda s, d: watershed.watershed_panel(
        watershed.watershed_cover_crop(read_table(s, d, "cover_export_rows"), ordered=False),
        watershed.watershed_tillage(read_table(s, d, "tillage_export_rows"), ordered=False),
    ),
    "export_cells": files.export_cells_query,
    "ingest_tillage_exports": files.ingest_tillage_exports_query,
    "cost_share_comparison": cost_share.cost_share_comparison_query,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_lazy_plans_are_clean(spark, name):
    text = plan_text(LAZY[name](spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_cover_filter_and_pruning_reach_scan(spark):
    text = plan_text(LAZY["watershed_cover_crop"](spark, data_dir("sf0.001")))
    assert "StringContains(winter_cover,Cover Crop)" in text
    scan = text[text.index("ReadSchema") :].splitlines()[0]
    assert "huc8_name" not in scan and "exported_at" not in scan


def test_year_range_reaches_both_scans(spark):
    text = plan_text(cost_share.cost_share_comparison_query(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(year,2012)" in text and "LessThanOrEqual(year,2017)" in text
    assert "GreaterThanOrEqual(applied_year,2012)" in text and "LessThanOrEqual(applied_year,2017)" in text


def test_fit_does_not_sort_its_pairs(spark):
    assert "rangepartitioning" not in plan_text(cost_share.cost_share_fit_query(spark, data_dir("sf0.001")))


def group_keys(df) -> str:
    return "\n".join(line for line in plan_text(df).splitlines() if line.startswith("Keys"))


def test_no_task_holds_a_group_per_line(spark):
    assert "line_no" not in group_keys(quality.repeated_export_rows_query(spark, data_dir("sf0.001")))


def test_no_task_holds_a_group_per_panel_cell(spark):
    cover, tillage, arrivals = (read_table(spark, data_dir("sf0.001"), name) for name in ("cover_export_rows", "tillage_export_rows", "export_arrivals"))
    late = practices.late_export_files(cover, tillage, arrivals)
    for cells in (practices.watershed_panel_history(cover, tillage, arrivals), practices.late_file_restatements(cover, tillage, late)):
        keys = group_keys(cells)
        assert "file_name" in keys and "Measure" not in keys
