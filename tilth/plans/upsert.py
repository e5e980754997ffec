"""Incremental merge of newly delivered export files into stored tables.

Each run takes the export files not merged yet, aggregates their rows into
additive partials per group, adds those to the stored partials of the same
groups, and rebuilds only the report rows that these groups feed.  Partials,
report rows and the names of the merged files are saved as one run of the store
(see :mod:`tilth.streaming.store`), so a run that stopped midway changes nothing
and can be repeated.  The result after all files equals the batch job over the
whole table, in any order and split of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.functions.labels import level_rank, tillage_class
from tilth.operators.ordering import sort_rows
from tilth.plans.watershed import classes_from_base, cover_crop_output, cover_crop_rows, tillage_output, tillage_rows
from tilth.sources.sinks import materialize
from tilth.sources.tables import COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS, read_table
from tilth.streaming.partials import finish, merge_aggs, partial_aggs
from tilth.streaming.store import new_run_folder, read_stored, save_run

FILE = "export_file"
#: The groups that feed one report row together, and the stored groups themselves.
COVER_KEYS = ["huc8", "crop", "year"]
CLASS_KEYS = ["huc8", "crop", "class", "year"]
BASE_KEYS = ["huc8", "crop", "label", "year"]
REPORT_KEYS = {"cover": ["ID_HUC8", "Year", "Crop"], "tillage": ["ID_HUC8", "Year", "Tillage_Method", "Crop"]}

REPORT_SCHEMAS = {
    "cover": "ID_HUC8 string, Year int, Crop string, Cover_Crop_Acres double, Row_Crop_Acres double, Cover_Crop_Percent double",
    "tillage": (
        "ID_HUC8 string, Year int, Tillage_Method string, Crop string, Tillage_Acres double, "
        "Row_Crop_Acres double, Tillage_Percent double, Tillage_Percent_estimated double"
    ),
}


def merge_files(spark: SparkSession, rows: DataFrame, store: str, practice: str, files: DataFrame) -> None:
    """Merge the rows of those ``files`` that the store has not merged yet.

    ``rows`` has the export-row columns; ``files`` one column ``export_file``.
    """
    files, merged = files.distinct(), read_stored(spark, store, "files", [FILE])
    new = materialize(files if merged is None else files.join(merged, FILE, "left_anti"))
    if new.isEmpty():
        return
    rows = rows.join(new, FILE, "left_semi")
    if practice == "cover":
        clean, keys, feeding = cover_crop_rows(rows), COVER_KEYS, COVER_KEYS
    else:
        clean, keys, feeding = tillage_rows(rows).withColumn("class", tillage_class("label")), [*BASE_KEYS, "class"], CLASS_KEYS
    groups = materialize(clean.groupBy(*keys).agg(*partial_aggs()))
    before = read_stored(spark, store, "groups", keys, among=groups.select(*feeding).distinct())
    if before is not None:
        groups = materialize(before.unionByName(groups).groupBy(*keys).agg(*merge_aggs()))
    if practice == "cover":
        report = cover_crop_output(finish(groups, keys), ordered=False)
    else:
        report = tillage_output(classes_from_base(finish(groups, BASE_KEYS)), ordered=False)
    save_run(spark, store, {"groups": (groups, keys), "table": (report, REPORT_KEYS[practice]), "files": (new, [FILE])})


def read_table_of(spark: SparkSession, store: str, practice: str) -> DataFrame:
    """The stored report table, in report order."""
    stored, empty = read_stored(spark, store, "table", REPORT_KEYS[practice]), spark.createDataFrame([], REPORT_SCHEMAS[practice])
    if stored is None:
        return empty
    order = ["Crop"] if practice == "cover" else [level_rank("Tillage_Method"), "Crop"]
    return sort_rows(stored.select(empty.columns), "ID_HUC8", "Year", *order)


def upsert_new_files(spark: SparkSession, rows: DataFrame, store: str, practice: str) -> DataFrame:
    """One run: merge the files of ``rows`` not merged yet; returns the stored table."""
    merge_files(spark, rows, store, practice, rows.select(FILE))
    return read_table_of(spark, store, practice)


def watershed_cover_crop_upsert_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge cover-crop export files not yet in ``store`` (a fresh store by default)."""
    store = store or new_run_folder(spark, "watershed_cover_crop_upsert")
    return upsert_new_files(spark, read_table(spark, tables_dir, COVER_EXPORT_ROWS), store, "cover")


def watershed_tillage_upsert_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge tillage export files not yet in ``store`` (a fresh store by default)."""
    store = store or new_run_folder(spark, "watershed_tillage_upsert")
    return upsert_new_files(spark, read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS), store, "tillage")
