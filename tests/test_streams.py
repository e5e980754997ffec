"""Streams over arriving rows and files end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from table_checks import assert_rows_equal, data_dir
from tilth.plans import cost_share, files, upsert, watershed
from tilth.sources.tables import read_table, table_path
from tilth.streaming import rows as row_streams
from tilth.streaming.files import export_files_stream


def _land_chunks(source: str, folder: str, chunks: int, first: int, last: int):
    """Write chunks ``first..last-1`` of the table, in table order, as numbered files."""
    table = pq.read_table(source)
    size = -(-table.num_rows // chunks)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:04d}.parquet"))


STREAMS = {
    "cover": ("cover_export_rows", row_streams.cover_crop_stream),
    "tillage": ("tillage_export_rows", row_streams.tillage_stream),
    "cost": ("cost_share_ledger", row_streams.cost_share_stream),
}


def _expected(spark, kind, folder):
    if kind == "cover":
        return watershed.watershed_cover_crop(read_table(spark, folder, "cover_export_rows"))
    if kind == "tillage":
        return watershed.watershed_tillage(read_table(spark, folder, "tillage_export_rows"))
    return cost_share.cost_share_totals(read_table(spark, folder, "cost_share_ledger"))


def _kept(spark, kind, store):
    if kind == "cost":
        return row_streams.read_cost_share_table(spark, store)
    return upsert.read_table_of(spark, store, "cover" if kind == "cover" else "tillage")


@pytest.mark.parametrize("kind", sorted(STREAMS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_row_stream_resumes_and_equals_batch(spark, kind, tables):
    folder = data_dir(tables)
    name, job = STREAMS[kind]
    landing = tempfile.mkdtemp(prefix="tilth-landing-")
    work = tempfile.mkdtemp(prefix="tilth-stream-")
    schema = read_table(spark, folder, name).schema
    _land_chunks(table_path(folder, name), landing, 5, 0, 2)
    job(row_streams.read_stream(spark, landing, schema, 1), f"{work}/store", f"{work}/ckpt").awaitTermination()
    # The query stops; more rows arrive; a new query resumes from the checkpoint.
    _land_chunks(table_path(folder, name), landing, 5, 2, 5)
    job(row_streams.read_stream(spark, landing, schema, 2), f"{work}/store", f"{work}/ckpt").awaitTermination()
    assert_rows_equal(_kept(spark, kind, f"{work}/store").collect(), _expected(spark, kind, folder).collect())


def test_row_stream_queries_read_whole_table(spark):
    folder = data_dir("sf0.01")
    got = row_streams.cover_crop_stream_query(spark, folder).collect()
    assert_rows_equal(got, _expected(spark, "cover", folder).collect())


def _land_files(spark, folder, landing, names):
    lines = read_table(spark, folder, "export_lines").where(f"file_name IN ({', '.join(repr(n) for n in names)})")
    by_file = {}
    for name, no, line in sorted(lines.select("file_name", "line_no", "line").collect(), key=lambda r: (r[0], r[1])):
        by_file.setdefault(name, []).append(line)
    for name, body in by_file.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("\n".join(body) + "\n")


@pytest.mark.parametrize("practice", ["cover", "tillage"])
def test_file_stream_resumes_and_equals_batch(spark, practice):
    folder = data_dir("sf0.01")
    names = sorted(r[0] for r in read_table(spark, folder, "export_lines").select("file_name").distinct().collect())
    landing = tempfile.mkdtemp(prefix="tilth-landing-")
    work = tempfile.mkdtemp(prefix="tilth-stream-")
    half = len(names) // 2
    _land_files(spark, folder, landing, names[:half])
    export_files_stream(spark, landing, practice, f"{work}/store", f"{work}/ckpt", 3).awaitTermination()
    _land_files(spark, folder, landing, names[half:])
    export_files_stream(spark, landing, practice, f"{work}/store", f"{work}/ckpt", 5).awaitTermination()
    got = upsert.read_table_of(spark, f"{work}/store", practice).collect()
    lines = read_table(spark, folder, "export_lines")
    if practice == "cover":
        expected = files.watershed_cover_crop_from_lines(lines)
    else:
        expected = files.watershed_tillage_outputs(files.tillage_base_from_lines(lines))["watershed_tillage"]
    assert_rows_equal(got, expected.collect())
