"""Adoption histories against plain versions; all series here are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from table_checks import assert_rows_equal, data_dir
from tilth.plans import adoption, cost_share, practices, watershed

SHARES = "huc8 string, practice string, year int, share double"


def _shares(spark, series, practice="Cover Crop"):
    rows = [(code, practice, year, share) for code, history in series.items() for year, share in history.items()]
    return spark.createDataFrame(rows, SHARES)


def _cheapest_levels(values):
    """The best of all ways to cut a series, tried one by one."""
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))
    best = None
    for cuts in range(1 << (n - 1)):
        starts = [0] + [i for i in range(1, n) if cuts >> (i - 1) & 1]
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * math.log(n) * noise * (len(parts) - 1)
        key = (round(cost, 6), len(parts), starts)
        best = min(best, key) if best else key
    return best[2]


def test_levels_are_the_cheapest_cut(spark):
    rng = random.Random(1)
    series = {None: {2005: 4.0}, "flat": dict.fromkeys(range(2005, 2015), 4.52), "two": {2005: 1.0, 2009: 5.0}, "steps": {2005 + i: v for i, v in enumerate([1.0, 1.0, 1.0, 9.0, 9.0, 9.0] * 2)}}
    for i in range(40):
        level, history = 10.0, {}
        for year in sorted(rng.sample(range(2005, 2019), rng.randrange(2, 12))):
            level = level if rng.random() < 0.7 else rng.uniform(0, 60)
            history[year] = level + rng.gauss(0, 2)
        series[f"w{i}"] = history
    got = {}
    for r in adoption.adoption_level_changes(_shares(spark, series)).collect():
        got.setdefault(r.ID_HUC8, []).append(r)
    for code, history in series.items():
        years, values = sorted(history), [history[y] for y in sorted(history)]
        starts = _cheapest_levels(values)
        levels, before = sorted(got[code], key=lambda r: r.First_Year), None
        assert [r.First_Year for r in levels] == [years[s] for s in starts], code
        for r, a, b in zip(levels, starts, [*starts[1:], len(values)]):
            mean = sum(values[a:b]) / (b - a)
            assert (r.Last_Year, r.Years, r.Mean_Percent) == (years[b - 1], b - a, pytest.approx(mean))
            assert r.Change == (None if before is None else pytest.approx(mean - before))
            before = mean


def test_forecast_beats_the_latest_share_and_ignores_the_test_year(spark):
    rng = random.Random(2)
    usual = {f"w{i}": rng.uniform(0, 40) for i in range(150)}
    series = {code: {year: max(0.0, level + rng.gauss(0, 5)) for year in range(2008, 2019)} for code, level in usual.items()}
    series |= {"new": {2018: 7.0}, "single": {2010: 3.0}}
    changed = {code: {y: s * 3 + 1 if y == 2018 else s for y, s in history.items()} for code, history in series.items()}
    got = {r.ID_HUC8: r for r in adoption.adoption_forecast(_shares(spark, series)).collect()}
    again = {r.ID_HUC8: r.Test_Percent for r in adoption.adoption_forecast(_shares(spark, changed)).collect()}
    assert {code: r.Test_Percent for code, r in got.items()} == again
    assert "new" not in got and got["single"].Forecast_Percent == 3.0 and got["single"].Actual_Percent is None
    error = sum(abs(got[c].Test_Percent - series[c][2018]) for c in usual)
    assert error < 0.9 * sum(abs(series[c][2017] - series[c][2018]) for c in usual)
    assert {(r.Test_Year, r.Forecast_Year) for r in got.values()} == {(2018, 2019)}


def _peers_plainly(histories):
    distance = lambda a, b: math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)) / len(a))
    return {code: sorted(distance(own, other) for name, other in histories.items() if name != code)[:5] for code, own in histories.items()}


def test_peers_in_one_cell_are_exact(spark):
    rng = random.Random(3)
    series = {f"w{i}": {year: rng.uniform(0, 50) for year in range(2006, 2018) if rng.random() < 0.9} for i in range(30)}
    series |= {None: dict.fromkeys(range(2005, 2019), 1.0), "short": dict.fromkeys(range(2005, 2011), 1.0)}
    filled = adoption.gap_free_series(_shares(spark, series))
    histories = {r.ID_HUC8: r.history for r in adoption.watershed_histories(filled).collect()}
    assert set(histories) == {code for code, h in series.items() if code and len(h) >= 7}
    assert all(len(h) == 14 and h[0] == h[1] and h[12] == h[13] for h in histories.values() if h)
    got = {}
    for r in adoption.watershed_peers(filled).orderBy("Rank").collect():
        got.setdefault(r.ID_HUC8, []).append(r)
    for code, expected in _peers_plainly(histories).items():
        assert [r.Distance for r in got[code]] == pytest.approx(expected)
        assert [r.Rank for r in got[code]] == [1, 2, 3, 4, 5] and len({r.Peer_HUC8 for r in got[code]} - {code}) == 5


def test_peers_in_many_cells_are_near_enough(spark):
    """Copies, here a third of all series, are split over cells like the rest."""
    rng = random.Random(4)
    series = {f"c{i}": dict.fromkeys(range(2005, 2019), 9.0) for i in range(300)}
    for i in range(600):
        level, slope = rng.uniform(0, 60), rng.gauss(0, 1)
        series[f"w{i}"] = {year: max(0.0, level + slope * (year - 2010) + rng.gauss(0, 3)) for year in range(2005, 2019)}
    filled = adoption.gap_free_series(_shares(spark, series))
    histories = {r.ID_HUC8: r.history for r in adoption.watershed_histories(filled).collect()}
    expected = _peers_plainly(histories)
    got = adoption.watershed_peers(filled, cell=128).collect()
    assert len(got) == 5 * len(series)
    near = sum(r.Distance <= 1.1 * expected[r.ID_HUC8][r.Rank - 1] + 1e-9 for r in got)
    assert near >= 0.95 * len(got)


def test_the_panel_can_be_restored(spark):
    """As of now the history gives the panel itself; as of an earlier moment, the panel of the files landed by then."""
    folder = data_dir("sf0.001")
    cover, tillage = practices._both(spark, folder)
    arrivals = spark.read.parquet(f"{folder}/export_arrivals.parquet")
    history = practices.watershed_panel_history(cover, tillage, arrivals).cache()
    moment = datetime(2019, 6, 1)
    later = arrivals.groupBy("file_name").agg({"landed_at": "min"}).toDF("export_file", "landed").where(f"landed > timestamp_ntz'{moment}'")
    for at, kept in ((None, lambda rows: rows), (moment, lambda rows: rows.join(later, "export_file", "left_anti"))):
        panel = watershed.watershed_panel(watershed.watershed_cover_crop(kept(cover)), watershed.watershed_tillage(kept(tillage)))
        restored = practices.panel_as_of(history, at)
        assert restored.columns == panel.columns and panel.count() > 50
        assert_rows_equal(restored.collect(), panel.collect(), ordered=True)


def test_ledger_bookings_say_what_they_lack(spark):
    known = spark.createDataFrame([("01234567",), ("12345678",), ("07000001",), ("70000011",)], "ID_HUC8 string")
    rows = [
        (1, " Cover Crop", "070000010101 ", 2012, 5.0),
        (2, "cover crop", "070000010101", 2012, 5.0),
        (3, "Terrace", "12345670101", 2012, -1.0),
        (4, "Terrace", "70000011222", 2012, 1.0),
        (5, " ", None, None, 1.0),
        (6, "Terrace", "999999990101", 2013, None),
    ]
    ledger = spark.createDataFrame(rows, "record_id long, practice_name string, huc12_code string, applied_year int, applied_amount_total double")
    bookings = cost_share.ledger_bookings(ledger, known)
    assert {r.record_id: r.Lacks for r in bookings.collect()} == {1: "", 2: "", 3: "", 4: "watershed", 5: "watershed, practice_name, applied_year", 6: "applied_amount_total"}
    got = sorted(tuple(r) for r in cost_share.clean_cost_share_ledger(bookings).collect())
    assert got == [(1, "07000001", 2012, "Cover Crop", 5.0, 2), (3, "01234567", 2012, "Terrace", -1.0, 1)]
