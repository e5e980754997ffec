"""Tables over both practices: cleaned rows, adoption trends and late files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.labels import CLASS_COLUMNS, CONSERVATION, HIGH_RESIDUE_MARK, NULL_CLASS_COLUMN, TILLAGE_LEVELS, class_column_name, clean_text, merge_crop, tillage_class
from tilth.functions.measures import MILLION, parse_number, percent_of, strict_mean, strict_sum
from tilth.operators.ordering import sort_rows
from tilth.plans.watershed import cover_crop_rows, tillage_rows
from tilth.session import output_dir
from tilth.sources.sinks import publish_table
from tilth.sources.tables import COVER_EXPORT_ROWS, EXPORT_ARRIVALS, TILLAGE_EXPORT_ROWS, read_table
from tilth.streaming.partials import strict_sum_of

COMBINED_TABLE = "combined_practice_rows"
HISTORY_TABLE = "watershed_panel_history"
CELL_KEYS = ("ID_HUC8", "Year", "Crop", "Measure")


def _class_in_any_case(label: Column) -> Column:
    """The residue class of a label, whatever its case."""
    named = F.coalesce(*(F.when(F.lower(label) == level.lower(), F.lit(level)) for level in TILLAGE_LEVELS))
    return F.when(label.contains(HIGH_RESIDUE_MARK), F.lit(CONSERVATION)).otherwise(named)


def _watershed_code() -> Column:
    """The trimmed code, with a lost leading zero put back."""
    code = clean_text("huc8")
    return F.when(code.rlike(r"^[0-9]{7}\z"), F.concat(F.lit("0"), code)).otherwise(code)


def known_watersheds(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """``ID_HUC8``: the well-formed watershed codes of the exports."""
    codes = cover.select(_watershed_code().alias("ID_HUC8")).union(tillage.select(_watershed_code()))
    return codes.where(F.col("ID_HUC8").rlike(r"^[0-9]{8}\z")).distinct()


def combined_practice_rows(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """One row per export line of both practices, cleaned; copies of a line count once."""

    def cleaned(rows: DataFrame, practice: str, category: Column) -> DataFrame:
        return rows.dropDuplicates(["export_file", "line_no"]).select(
            F.lit(practice).alias("Practice"),
            F.col("export_file").alias("Export_File"),
            F.col("line_no").alias("Line_No"),
            _watershed_code().alias("ID_HUC8"),
            F.col("year").alias("Year"),
            merge_crop(F.initcap(clean_text("crop"))).alias("Crop"),
            category.alias("Category"),
            parse_number("area_acres").alias("Area_Acres"),
            (parse_number("lod_map_acres") * F.lit(MILLION)).alias("Row_Crop_Acres"),
            parse_number("pct_of_row_crop_acres").alias("Reported_Percent"),
        )

    return cleaned(cover, "cover", F.initcap(clean_text("winter_cover"))).union(cleaned(tillage, "tillage", _class_in_any_case(clean_text("tillage_method"))))


def adoption_shares(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """``huc8, practice, year, share``: yearly percent of cropland under cover crops and conservation tillage.

    Each watershed's cropland counts once a year; years without a share are left out.
    """
    conserved = tillage_rows(tillage).where(tillage_class("label") == CONSERVATION)
    kinds = (("Cover Crop", cover_crop_rows(cover)), ("Conservation Tillage", conserved))
    yearly = [
        rows.groupBy("huc8", "year").agg(percent_of(strict_sum("area"), strict_mean("total")).alias("share")).select("*", F.lit(name).alias("practice"))
        for name, rows in kinds
    ]
    return yearly[0].union(yearly[1]).where(F.col("share").isNotNull() & F.col("year").isNotNull())


def adoption_trends(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """First and last yearly share and its yearly change, per watershed and practice.

    The change is the slope of the least-squares line of share on year, in percentage
    points.
    """
    shares = adoption_shares(cover, tillage)
    return shares.groupBy(F.col("huc8").alias("ID_HUC8"), F.col("practice").alias("Practice")).agg(
        F.count(F.lit(1)).alias("Years"),
        F.min("year").alias("First_Year"),
        F.max("year").alias("Last_Year"),
        F.min_by("share", "year").alias("First_Percent"),
        F.max_by("share", "year").alias("Last_Percent"),
        F.when(F.count(F.lit(1)) > 1, F.regr_slope("share", "year")).alias("Change_Per_Year"),
    )


def late_export_files(cover: DataFrame, tillage: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Files that landed after a file of their practice that was produced later.

    Files are compared through the latest production time per landing time, so the
    ordered step holds one row per landing time, not per file.
    """
    kinds = (("cover", cover), ("tillage", tillage))
    counts = (F.max("exported_at").alias("Exported_At"), F.count(F.lit(1)).alias("Rows"), F.count_distinct("huc8").alias("Watersheds"))
    parts = [rows.groupBy(F.lit(name).alias("Practice"), F.col("export_file").alias("File_Name")).agg(*counts) for name, rows in kinds]
    landed = arrivals.groupBy(F.col("file_name").alias("File_Name")).agg(F.min("landed_at").alias("Landed_At"))
    files = parts[0].union(parts[1]).join(landed, "File_Name")
    before = Window.partitionBy("Practice").orderBy("Landed_At").rowsBetween(Window.unboundedPreceding, -1)
    latest = files.groupBy("Practice", "Landed_At").agg(F.max("Exported_At").alias("latest"))
    latest = latest.select("Practice", "Landed_At", F.max("latest").over(before).alias("latest"))
    late = files.join(latest, ["Practice", "Landed_At"]).where(F.col("latest") > F.col("Exported_At"))
    parts_of_gap = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = " + ".join(f"extract({part} FROM latest - Exported_At) * {size}" for part, size in parts_of_gap.items())
    days = (F.expr(seconds).cast("double") / F.lit(86_400.0)).alias("Late_By_Days")
    return late.select("Practice", "File_Name", "Exported_At", "Landed_At", days, "Rows", "Watersheds")


def panel_rows(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Export rows with the cell of the watershed panel that they feed, their file and area."""
    kinds = (
        ("cover", cover_crop_rows(cover, keep=["export_file"]), F.lit("Acres_Cover_Crop")),
        ("tillage", tillage_rows(tillage, keep=["export_file"]), class_column_name(tillage_class("label"))),
    )
    cell = [F.col("huc8").alias("ID_HUC8"), F.col("year").alias("Year"), F.col("crop").alias("Crop")]
    parts = [rows.select(F.lit(name).alias("Practice"), F.col("export_file").alias("File_Name"), *cell, measure.alias("Measure"), "area") for name, rows, measure in kinds]
    return parts[0].union(parts[1])


def late_file_restatements(cover: DataFrame, tillage: DataFrame, late: DataFrame) -> DataFrame:
    """Acres of the watershed panel that late files feed, without and with those files.

    ``late`` is the output of :func:`late_export_files`.  One sort per cell puts the rows
    of late files first; a cell whose first row is not late is left out.
    """
    rows = panel_rows(cover, tillage).join(late.select("Practice", "File_Name", F.lit(True).alias("late")), ["Practice", "File_Name"], "left")
    late_first = Window.partitionBy(*CELL_KEYS).orderBy(F.asc_nulls_last("late"))
    whole = late_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def acres(name: str, counted: Column) -> Column:
        area = F.when(counted, F.col("area"))
        return F.when(F.count(area).over(whole) == F.count_if(counted).over(whole), F.sum(area).over(whole)).alias(name)

    restated = rows.select(*CELL_KEYS, "late", F.row_number().over(late_first).alias("place"), acres("Acres_Before", F.col("late").isNull()), acres("Acres_After", F.lit(True)))
    return restated.where(F.col("late") & (F.col("place") == 1)).select(*CELL_KEYS, "Acres_Before", "Acres_After")


def watershed_panel_history(cover: DataFrame, tillage: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every value that a cell of the watershed panel has had, with the time it was current.

    A file counts from its first landing on, or from the start if none is on record.
    Files that land together make one version.  Hardly any rows of a cell land together,
    so they are not summed first: one sort per cell adds up all rows so far, and the last
    row of each landing time has that version's value.
    """
    landed = arrivals.groupBy(F.col("file_name").alias("File_Name")).agg(F.min("landed_at").alias("Valid_From"))
    rows = panel_rows(cover, tillage).join(landed, "File_Name", "left")
    in_time = Window.partitionBy(*CELL_KEYS).orderBy(F.asc_nulls_first("Valid_From"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = {"n": F.count(F.lit(1)), "area_n": F.count("area"), "area_s": F.sum("area")}
    known = rows.select(*CELL_KEYS, "Valid_From", F.lead("Valid_From").over(in_time).alias("Valid_To"), F.lead(F.lit(True)).over(in_time).alias("followed"), *(total.over(so_far).alias(name) for name, total in totals.items()))
    last = F.col("followed").isNull() | ~F.col("Valid_To").eqNullSafe(F.col("Valid_From"))
    return known.where(last).select(*CELL_KEYS, "Valid_From", "Valid_To", strict_sum_of("area").alias("Acres"))


def panel_as_of(history: DataFrame, moment: datetime | None = None) -> DataFrame:
    """The wide watershed panel as it was known at a moment, by default as it is now.

    ``history`` is the output of :func:`watershed_panel_history`.  A column appears if
    any cell had a value in it by then; absent cells are null.
    """
    if moment is None:
        cells = history.where(F.col("Valid_To").isNull())
    else:
        at = F.lit(moment).cast("timestamp_ntz")
        cells = history.where(F.coalesce(F.col("Valid_From") <= at, F.lit(True)) & F.coalesce(F.col("Valid_To") > at, F.lit(True)))
    class_columns = sorted([*CLASS_COLUMNS.values(), NULL_CLASS_COLUMN])
    if cells.where(F.col("Measure") == NULL_CLASS_COLUMN).isEmpty():
        class_columns.remove(NULL_CLASS_COLUMN)
    measures = [F.max(F.when(F.col("Measure") == name, F.col("Acres"))).alias(name) for name in ("Acres_Cover_Crop", *class_columns)]
    return sort_rows(cells.groupBy("ID_HUC8", "Year", "Crop").agg(*measures), "ID_HUC8", "Year", "Crop")


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, COVER_EXPORT_ROWS), read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS)


def combined_practice_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the rows of both practices and replace the named table with them."""
    path = output_dir(spark, COMBINED_TABLE)
    publish_table(combined_practice_rows(*_both(spark, tables_dir)), COMBINED_TABLE, path)
    return spark.read.parquet(path)


def adoption_trends_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adoption_trends(*_both(spark, tables_dir))


def late_export_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_export_files(*_both(spark, tables_dir), read_table(spark, tables_dir, EXPORT_ARRIVALS))


def late_file_restatements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_file_restatements(*_both(spark, tables_dir), late_export_files_query(spark, tables_dir))


def watershed_panel_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work out the panel's history and replace the named table with it."""
    path = output_dir(spark, HISTORY_TABLE)
    publish_table(watershed_panel_history(*_both(spark, tables_dir), read_table(spark, tables_dir, EXPORT_ARRIVALS)), HISTORY_TABLE, path)
    return spark.read.parquet(path)
