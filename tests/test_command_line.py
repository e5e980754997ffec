"""The command line runs jobs on folders of CSV files."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

from tilth import __main__ as command_line


def test_watershed_table_from_a_folder_of_exports(spark, monkeypatch, capsys):
    folder, tables = Path(tempfile.mkdtemp(prefix="tilth exports-")), tempfile.mkdtemp(prefix="tilth-tables-")
    # A made-up export file.
    lines = ["Huc8 Name,Huc8,Crop,Winter Cover,Year,Area Acres,LOD Map Acres,Pct of Row Crop Acres", 'Alder,07000001,Corn,Cover Crop,2012,"1,000",0.05M,2%']
    (folder / "S1 CoverCrop_Full data.csv").write_text("\n".join(lines) + "\n")
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    monkeypatch.setattr(SparkSession, "stop", lambda session: None)
    command_line.main(["watershed_cover_crop_from_files", tables, "--exports", str(folder), "--show", "5"])
    shown = capsys.readouterr().out
    assert "watershed_cover_crop_from_files: 1 rows" in shown
    assert "|07000001|2012|Corn|1000.0          |50000.0       |2.0" in shown
