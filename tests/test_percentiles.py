"""Approximate share percentiles against an exact brute-force ranking."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from table_checks import data_dir
from tilth.plans import watershed
from tilth.sources.tables import read_table


def _positions(values, v):
    """1-based positions that value ``v`` occupies in sorted ``values``."""
    return [i + 1 for i, x in enumerate(values) if x == v]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, tables):
    rows = read_table(spark, data_dir(tables), "cover_export_rows")
    cover = watershed.watershed_cover_crop(rows, ordered=False)
    by_year = defaultdict(list)
    for year, pct in cover.select("Year", "Cover_Crop_Percent").collect():
        if pct is not None:
            by_year[year].append(pct)
    got = watershed.cover_share_percentiles(cover).collect()
    assert {r["Year"] for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r["Year"]])
        n = len(values)
        assert r["N"] == n
        for q, name in ((0.1, "P10"), (0.5, "P50"), (0.9, "P90")):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            assert any(abs(p - target) <= slack for p in _positions(values, r[name])), (r, name)


def test_percentiles_small_groups(spark):
    # Invented shares: one year with a single value, one with ties, a null year.
    df = spark.createDataFrame(
        [(2012, 5.0), (2013, 1.0), (2013, 1.0), (2013, 3.0), (None, 2.0), (2014, None)],
        "Year int, Cover_Crop_Percent double",
    )
    got = {r["Year"]: tuple(r)[1:] for r in watershed.cover_share_percentiles(df).collect()}
    assert got == {2012: (1, 5.0, 5.0, 5.0), 2013: (3, 1.0, 1.0, 3.0), None: (1, 2.0, 2.0, 2.0)}
