"""Data-quality reports on the watershed exports and the ledger.

These are the checks a data team runs before trusting the acreage tables:
parsed measures, values that hold no number (kept apart as a quarantine),
how tillage labels map to classes, lines delivered twice, and codes of the
wrong shape.  Each is a scan plus at most one aggregation; filters run
before the shuffle so only the offending rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.codes import HUC8_DIGITS, HUC12_DIGITS, has_digit_length
from tilth.functions.labels import clean_text, tillage_class
from tilth.functions.measures import parse_number
from tilth.functions.whitespace import strip
from tilth.operators.ordering import sort_rows
from tilth.session import output_dir
from tilth.sources.tables import (
    COST_SHARE_LEDGER,
    COVER_EXPORT_ROWS,
    DISTRICT_TILLAGE_ROWS,
    TILLAGE_EXPORT_ROWS,
    read_table,
)

MEASURE_COLUMNS = ("area_acres", "lod_map_acres", "pct_of_row_crop_acres")

# Lines of a file that are counted together.
BLOCK_BITS = 4
BLOCK_LINES = 1 << BLOCK_BITS


def clean_measures(rows: DataFrame) -> DataFrame:
    """Each export row's three measures as doubles (unscaled), with its file and line."""
    return rows.select(
        F.col("export_file").alias("Export_File"),
        F.col("line_no").alias("Line_No"),
        parse_number("area_acres").alias("Area_Acres"),
        parse_number("lod_map_acres").alias("LOD_Map_Acres"),
        parse_number("pct_of_row_crop_acres").alias("Pct_of_Row_Crop_Acres"),
    )


def _measure_cells(rows: DataFrame, source: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', {c}" for c in MEASURE_COLUMNS)
    return rows.select(
        F.lit(source).alias("Source"),
        F.col("export_file").alias("Export_File"),
        F.col("line_no").alias("Line_No"),
        F.expr(f"stack({len(MEASURE_COLUMNS)}, {pairs}) AS (Column, Value)"),
    )


def measure_parse_failures(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Measure values that are present but hold no number, one row per value.

    Null, blank and ``NA`` are missing values, not failures; ``n/a`` and ``-``
    are failures.  A row delivered twice is listed twice.
    """
    cells = _measure_cells(cover, "cover").unionByName(_measure_cells(tillage, "tillage"))
    v = strip(F.col("Value"))
    present = F.col("Value").isNotNull() & (v != "") & (v != "NA")
    return cells.where(present & parse_number("Value").isNull())


def tillage_label_classes(rows: DataFrame) -> DataFrame:
    """Each distinct trimmed tillage label, its residue class and its row count."""
    out = rows.groupBy(clean_text("tillage_method").alias("Label")).agg(F.count(F.lit(1)).alias("Rows"))
    out = out.select("Label", tillage_class("Label").alias("Class"), "Rows")
    return sort_rows(out, "Label")


def district_label_classes(rows: DataFrame) -> DataFrame:
    """Per state, each distinct trimmed district tillage label, its residue class and row count.

    The district rollups keep the source labels; this report shows which
    three-class column each label would feed and which labels feed none.
    """
    out = rows.groupBy(F.col("state").alias("State"), clean_text("tillage_method").alias("Label")).agg(
        F.count(F.lit(1)).alias("Rows")
    )
    out = out.select("State", "Label", tillage_class("Label").alias("Class"), "Rows")
    return sort_rows(out, "State", "Label")


def _copies(rows: DataFrame, source: str) -> DataFrame:
    """Lines with more than one row, counted in blocks of neighbouring lines.

    The lines of a file follow each other, so a group per block takes far less memory
    than one per line.  Rows are brought together before they are counted, as a task that
    reads scattered lines would hold a group for nearly every one.  A null line number
    stays null through the shifts.
    """
    place = F.coalesce(F.col("line_no").bitwiseAND(BLOCK_LINES - 1), F.lit(0)).alias("place")
    lines = rows.select("export_file", F.shiftright("line_no", BLOCK_BITS).alias("block"), place)
    blocks = lines.repartition("export_file", "block").groupBy("export_file", "block").agg(
        *(F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(BLOCK_LINES))
    )
    counts = F.array(*(f"n{i}" for i in range(BLOCK_LINES)))
    return (
        blocks.where(F.greatest(*(f"n{i}" for i in range(BLOCK_LINES))) > 1)
        .select("export_file", "block", F.posexplode(counts).alias("place", "Copies"))
        .where(F.col("Copies") > 1)
        .select(
            F.lit(source).alias("Source"),
            F.col("export_file").alias("Export_File"),
            F.shiftleft("block", BLOCK_BITS).bitwiseOR(F.col("place")).alias("Line_No"),
            "Copies",
        )
    )


def repeated_export_rows(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Export lines delivered more than once, with their number of copies."""
    out = _copies(cover, "cover").unionByName(_copies(tillage, "tillage"))
    return sort_rows(out, "Source", "Export_File", "Line_No")


def _bad_codes(df: DataFrame, column: str, digits: int, source: str) -> DataFrame:
    code = F.col(column)
    return df.where(code.isNotNull() & ~has_digit_length(code, digits)).select(
        F.lit(source).alias("Source"), code.alias("Code")
    )


def malformed_codes(cover: DataFrame, tillage: DataFrame, ledger: DataFrame) -> DataFrame:
    """Watershed (8-digit) and sub-watershed (12-digit) codes of the wrong shape, with row counts."""
    bad = (
        _bad_codes(cover, "huc8", HUC8_DIGITS, "cover")
        .unionByName(_bad_codes(tillage, "huc8", HUC8_DIGITS, "tillage"))
        .unionByName(_bad_codes(ledger, "huc12_code", HUC12_DIGITS, "ledger"))
    )
    out = bad.groupBy("Source", "Code").agg(F.count(F.lit(1)).alias("Rows"))
    return sort_rows(out, "Source", "Code")


# --------------------------------------------------------------- jobs


def clean_measures_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_measures(read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS))


def measure_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List unparseable measure values and store them in their own quarantine table."""
    failures = measure_parse_failures(
        read_table(spark, tables_dir, COVER_EXPORT_ROWS), read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS)
    )
    path = output_dir(spark, "quarantine/measure_parse_failures")
    failures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tillage_label_classes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tillage_label_classes(read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS))


def district_label_classes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_label_classes(read_table(spark, tables_dir, DISTRICT_TILLAGE_ROWS))


def repeated_export_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_export_rows(
        read_table(spark, tables_dir, COVER_EXPORT_ROWS), read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS)
    )


def malformed_codes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_codes(
        read_table(spark, tables_dir, COVER_EXPORT_ROWS),
        read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS),
        read_table(spark, tables_dir, COST_SHARE_LEDGER),
    )
