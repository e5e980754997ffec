"""Reading a real folder of export CSV files: names, line numbers, subfolders."""

from __future__ import annotations

import os
import tempfile

import pytest
from table_checks import assert_rows_equal

from tilth.plans import files
from tilth.sources.csv_folder import number_lines, read_export_folder, text_columns

# Invented export files: two practices, a reordered header with ", ", a
# carriage-return file, a header-only file, a summary and an archived copy.
FILES = {
    "a_CoverCrop_Full_Data.csv": [
        "Huc8,Huc8 Name,Crop,Winter Cover,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres",
        '07000001,Alder,Corn,Cover Crop,2012,"12,000",0.50M,2.4%',
        "07000001,Alder,Small Grain,Cover Crop,2012,500,0.50M,0.1%",
        '07000001,Alder,Other,Cover Crop,2012,"1,000",0.50M,0.2%',
    ],
    "b_CoverCrop_Full_Data.csv": [
        "Year, Crop, Huc8, Huc8 Name, Winter Cover, Pct of Row Crop Acres, LOD Map Acres, Area Acres, Note",
        '2017,Bean,10000002,"Birch, ""North""",Cover Crop,0.1%,0.80M,"1,000",x',
        "2017,Corn,10000002,Birch,Cover Crop,1.0%,0.80M,\"8,000\",x",
    ],
    "c_CoverCrop_Full_Data.csv": ["Huc8,Huc8 Name,Crop,Winter Cover,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres"],
    "d_Tillage_Full_Data.csv": [
        "Huc8,Huc8 Name,Crop,Tillage Method,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres\r",
        '7000001,Alder,Corn,No Till (>50% Residue),2012,"20,000",0.50M,4.0%\r',
    ],
    "e_CoverCrop_Summary_Data.csv": ["Year,Share", "2012,2.5%"],
    "archive/a_CoverCrop_Full_Data.csv": [
        "Huc8,Huc8 Name,Crop,Winter Cover,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres",
        "07000001,Alder,Corn,Cover Crop,2012,999,0.50M,2.4%",
    ],
}


def _land(folder):
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("\n".join(lines) + "\n")


def test_read_folder_lines(spark):
    folder = tempfile.mkdtemp(prefix="tilth-exports-")
    _land(folder)
    got = read_export_folder(spark, folder).collect()
    expected = [(n, i + 1, line.rstrip("\r")) for n, lines in FILES.items() for i, line in enumerate(lines)]
    assert_rows_equal(got, expected, ordered=False)


def test_cover_crop_from_folder(spark):
    folder = tempfile.mkdtemp(prefix="tilth-exports-")
    _land(folder)
    lines = read_export_folder(spark, folder)
    got = files.watershed_cover_crop_from_lines_job(spark, lines).collect()
    expected = [
        ("07000001", 2012, "Corn", 12000.0, 500000.0, 2.4),
        ("07000001", 2012, "Other", 1500.0, 500000.0, 0.3),
        ("10000002", 2017, "Bean", 1000.0, 800000.0, 0.12),
        ("10000002", 2017, "Corn", 8000.0, 800000.0, 1.0),
    ]
    assert_rows_equal(got, expected)


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="tilth-exports-")
    lines = [f"{i},value number {i}" for i in range(1, 3001)]
    with open(os.path.join(folder, "big_Tillage_Full.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_export_folder(spark, folder)
        assert df.rdd.getNumPartitions() > 5
        got = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert_rows_equal(got, [("big_Tillage_Full.csv", i + 1, line) for i, line in enumerate(lines)], ordered=False)


def test_names_with_spaces_and_signs(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tilth exports-"), "to read+100%")
    os.makedirs(os.path.join(folder, "archive"))
    for name in ("b CoverCrop_Full data+é.csv", "archive/c%20d.csv"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("Year\n2012\n")
    for given in (folder, f"{folder}/"):
        names = {r.file_name for r in read_export_folder(spark, given).collect()}
        assert names == {"b CoverCrop_Full data+é.csv", "archive/c%20d.csv"}


def test_a_file_outside_the_folder_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="tilth-exports-")
    _land(folder)
    raw = spark.read.option("recursiveFileLookup", "true").text(folder).select(*text_columns())
    with pytest.raises(Exception, match="is not in"):
        number_lines(raw, f"{folder}/archive").collect()
