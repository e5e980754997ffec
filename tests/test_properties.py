"""Properties on generated export rows (all generated rows are made up).

* Without missing values, merging labels into classes keeps total acres,
  and the wide panel keeps the three-class acres.
* Results do not depend on how the rows are partitioned.
* The watershed jobs equal a plain Python computation of the same rules.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from table_checks import assert_rows_equal
from tilth.plans import watershed

LABELS = [
    "Conventional Tillage (<15% Residue)",
    "Reduced Tillage (15-30% Residue)",
    "Mulch Till (30-50% Residue)",
    "No Till (>50% Residue)",
    " no till (>50% residue) ",
    "Unclassified",
    "Ridge Till (30-45% Residue)",
]
CROPS = ["Corn", "Bean", "Small Grain", "Other", " Corn "]
SCHEMA = (
    "huc8 string, crop string, tillage_method string, year int, "
    "area_acres string, lod_map_acres string, pct_of_row_crop_acres string"
)

row = st.tuples(
    st.sampled_from(["07100000", "01000021", "7000001"]),
    st.sampled_from(CROPS),
    st.sampled_from(LABELS),
    st.sampled_from([2012, 2013]),
    st.integers(0, 50_000).map(lambda v: f"{v:,}"),
    st.sampled_from(["0.25M", "0.50M", "1.00M"]),
    st.integers(0, 400).map(lambda v: f"{v / 4}%"),
)
rows_strategy = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _class(label):
    label = label.strip()
    if "50%" in label:
        return "Conservation Tillage (>30% Residue)"
    return label if label in LABELS[:2] else None


def _python_tillage(rows):
    """The three-class rules computed in plain Python."""
    base = defaultdict(list)
    for huc, crop, label, year, area, total, pct in rows:
        crop = crop.strip()
        crop = "Other" if crop == "Small Grain" else crop
        base[(huc, crop, label.strip(), year)].append(
            (float(area.replace(",", "")), float(total[:-1]) * 1e6, float(pct[:-1]))
        )
    classes = defaultdict(list)
    for (huc, crop, label, year), vals in base.items():
        area = sum(v[0] for v in vals)
        total = sum(v[1] for v in vals) / len(vals)
        pct = sum(v[2] for v in vals)
        classes[(huc, crop, _class(label), year)].append((area, total, pct))
    out = {}
    for key, vals in classes.items():
        area = sum(v[0] for v in vals)
        total = sum(v[1] for v in vals) / len(vals)
        out[key] = (area, total, sum(v[2] for v in vals))
    return out


@SETTINGS
@given(rows_strategy)
def test_tillage_matches_python_and_keeps_acres(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.ID_HUC8, r.Crop, r.Tillage_Method, r.Year): r for r in watershed.watershed_tillage(df).collect()}
    expected = _python_tillage(rows)
    assert set(got) == set(expected)
    for key, (area, total, pct) in expected.items():
        r = got[key]
        assert math.isclose(r.Tillage_Acres, area, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.Row_Crop_Acres, total, rel_tol=1e-9)
        assert math.isclose(r.Tillage_Percent, pct, rel_tol=1e-9, abs_tol=1e-9)
    total_in = sum(float(a.replace(",", "")) for _, _, _, _, a, _, _ in rows)
    assert math.isclose(sum(r.Tillage_Acres for r in got.values()), total_in, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows_strategy, st.integers(1, 5))
def test_partitioning_does_not_change_results(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    one = watershed.watershed_tillage(df.coalesce(1)).collect()
    many = watershed.watershed_tillage(df.repartition(parts)).collect()
    assert_rows_equal(many, one)


@SETTINGS
@given(rows_strategy)
def test_panel_keeps_class_acres(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    tillage = watershed.watershed_tillage(df, ordered=False)
    cover = spark.createDataFrame(
        [], "ID_HUC8 string, Year int, Crop string, Cover_Crop_Acres double, Row_Crop_Acres double, Cover_Crop_Percent double"
    )
    panel = watershed.watershed_panel(cover, tillage)
    classes = [c for c in panel.columns if c.startswith("Acres_") and c != "Acres_Cover_Crop"]
    wide_total = sum(sum(v or 0.0 for v in (r[c] for c in classes)) for r in panel.collect())
    long_total = sum(r.Tillage_Acres for r in tillage.collect())
    assert math.isclose(wide_total, long_total, rel_tol=1e-9, abs_tol=1e-9)
