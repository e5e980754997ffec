"""Export-file ingestion against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
from collections import defaultdict

import pytest

from table_checks import assert_rows_equal, data_dir, duck
from tilth.plans import files

MARKS = {"cover": "CoverCrop_Full", "tillage": "Tillage_Full"}


def _practice(name):
    if "/" in name:
        return None
    for practice, mark in MARKS.items():
        if mark in name:
            return practice
    return None


def _split(line):
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader([line], skipinitialspace=True, strict=False))


def _value(v):
    v = v.strip()
    return None if v in ("", "NA") else v


def brute_force(folder):
    """Per read file: practice, header names and data lines (line_no, values)."""
    rows = duck(folder).execute("SELECT file_name, line_no, line FROM export_lines").fetchall()
    by_file = defaultdict(list)
    for name, no, line in rows:
        if _practice(name):
            by_file[name].append((no, line))
    out = {}
    for name, lines in by_file.items():
        lines.sort()
        header = [h.strip().replace(" ", "_") for h in _split(lines[0][1])]
        data = [(no, [_value(v) for v in _split(line)]) for no, line in lines[1:]]
        out[name] = (_practice(name), header, data)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, brute_force(folder)


def test_matching_export_files(spark, tables):
    folder, bf = tables
    expected = [(n, p, len(d)) for n, (p, _, d) in bf.items()]
    assert_rows_equal(files.matching_export_files_query(spark, folder).collect(), expected, ordered=False)


def test_export_cells(spark, tables):
    folder, bf = tables
    expected = []
    for n, (_, header, data) in bf.items():
        for no, values in data:
            for i, col in enumerate(header):
                expected.append((n, no, col, values[i] if i < len(values) else None))
    got = files.export_cells_query(spark, folder).collect()
    assert_rows_equal(got, expected, ordered=False)
