"""Incremental merges of export files equal the batch jobs, whatever the runs."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import assert_rows_equal, data_dir
from tilth.plans import upsert, watershed
from tilth.sources.tables import read_table
from tilth.streaming import store


def _runs(rows, parts, seed):
    files = sorted(r[0] for r in rows.select("export_file").distinct().collect())
    random.Random(seed).shuffle(files)
    return [files[i::parts] for i in range(parts)]


@pytest.mark.parametrize("practice, table", [("cover", "cover_export_rows"), ("tillage", "tillage_export_rows")])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_runs_in_any_split_equal_batch(spark, practice, table, tables):
    rows = read_table(spark, data_dir(tables), table)
    place = tempfile.mkdtemp(prefix="tilth-upsert-")
    runs = _runs(rows, 3, seed=7)
    for files in runs:
        got = upsert.upsert_new_files(spark, rows.where(F.col("export_file").isin(files)), place, practice)
    expected = watershed.watershed_cover_crop(rows) if practice == "cover" else watershed.watershed_tillage(rows)
    assert_rows_equal(got.collect(), expected.collect())


def test_a_run_stopped_before_it_is_entered_changes_nothing(spark, monkeypatch):
    rows = read_table(spark, data_dir("sf0.01"), "tillage_export_rows")
    place = tempfile.mkdtemp(prefix="tilth-upsert-")
    first, second = (rows.where(F.col("export_file").isin(files)) for files in _runs(rows, 2, seed=3))
    before = upsert.upsert_new_files(spark, first, place, "tillage").collect()

    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped

    # All tables of the run are written; only the line that enters the run is missing.
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(type(spark), "createDataFrame", stop)
        upsert.merge_files(spark, second, place, "tillage", second.select("export_file"))
    assert len(os.listdir(f"{place}/table")) == 2
    assert_rows_equal(upsert.read_table_of(spark, place, "tillage").collect(), before)
    for _ in range(2):  # the repeated run merges what is missing, once
        got = upsert.upsert_new_files(spark, rows, place, "tillage")
        assert_rows_equal(got.collect(), watershed.watershed_tillage(rows).collect())
    assert len(store.live_runs(spark, place)) == 2


def test_runs_write_only_what_their_files_change(spark, monkeypatch):
    monkeypatch.setattr(store, "WHOLE_AFTER", 3)
    kept = {}
    place = tempfile.mkdtemp(prefix="tilth-store-")
    keys = ["code", "year"]
    runs = [[("a", 1, 1.0), (None, 1, 2.0)], [("b", None, 3.0)], [(None, 1, 4.0)], [("a", 1, 5.0)], [("c", 1, None)]]
    for number, changed in enumerate(runs):
        frame = spark.createDataFrame(changed, "code string, year int, value double")
        store.save_run(spark, place, {"table": (frame, keys)})
        kept |= {row[:2]: row[2] for row in changed}
        assert {r[:2]: r[2] for r in store.read_stored(spark, place, "table", keys).collect()} == kept
        live = store.live_runs(spark, place)
        assert len(live) == number % 3 + 1
        written = spark.read.parquet(f"{place}/table/{live[-1].folder}").count()
        assert written == (len(kept) if number % 3 == 0 else len(changed))
    some = spark.createDataFrame([(None, 1), ("b", None)], "code string, year int")
    assert {r[:2]: r[2] for r in store.read_stored(spark, place, "table", keys, among=some).collect()} == {(None, 1): 4.0, ("b", None): 3.0}
