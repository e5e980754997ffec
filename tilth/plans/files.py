"""File-ingestion jobs: from raw export lines to the watershed tables.

The lines come from the ``export_lines`` table (one row per line of each
file in the export folder) or from a real folder read by
:func:`tilth.sources.csv_folder.read_export_folder`; both have the columns
``file_name, line_no, line``.  The jobs check every header first and store
that report, then bind each file by its own header and run the same
watershed rules as the export-row tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.watershed import (
    DETAIL_TABLE,
    classes_from_base,
    high_residue_from_base,
    tillage_base,
    tillage_detail_from_base,
    tillage_output,
    watershed_cover_crop,
)
from tilth.session import output_dir
from tilth.sources.exports import (
    COVER,
    TILLAGE,
    as_export_rows,
    export_cells,
    export_header_inventory,
    ingest_exports,
    matching_export_files,
)
from tilth.sources.sinks import materialize, publish_table, write_csv
from tilth.sources.tables import EXPORT_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def report_headers(spark: SparkSession, lines: DataFrame, name: str = "export_header_inventory") -> DataFrame:
    """Store the header inventory of the read files (before their rows are used)."""
    path = output_dir(spark, name)
    export_header_inventory(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def watershed_cover_crop_from_lines(lines: DataFrame) -> DataFrame:
    """Watershed cover-crop table from the lines of the cover-crop export files."""
    return watershed_cover_crop(as_export_rows(ingest_exports(lines, COVER)))


def tillage_base_from_lines(lines: DataFrame) -> DataFrame:
    """Tillage base groups from the lines of the tillage export files."""
    return tillage_base(as_export_rows(ingest_exports(lines, TILLAGE)))


def watershed_tillage_outputs(base: DataFrame) -> dict[str, DataFrame]:
    """The three tillage tables of one set of base groups."""
    return {
        "watershed_tillage": tillage_output(classes_from_base(base)),
        "watershed_tillage_detail": tillage_detail_from_base(base),
        "high_residue_share": high_residue_from_base(base),
    }


# --------------------------------------------------------------- jobs


def matching_export_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching_export_files(_lines(spark, tables_dir))


def export_header_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_header_inventory(_lines(spark, tables_dir))


def export_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_cells(_lines(spark, tables_dir))


def ingest_cover_exports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_exports(_lines(spark, tables_dir), COVER)


def ingest_tillage_exports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_exports(_lines(spark, tables_dir), TILLAGE)


def watershed_cover_crop_from_lines_job(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Check headers, then build and write the watershed cover-crop table."""
    report_headers(spark, lines)
    result = materialize(watershed_cover_crop_from_lines(lines))
    write_csv(result, output_dir(spark, "watershed_cover_crop"))
    return result


def watershed_tillage_from_lines_job(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Check headers, publish the label detail, write the three-class table.

    The base groups are computed once and materialized; the detail table,
    the three-class table and the high-residue model input all read them.
    """
    report_headers(spark, lines)
    base = materialize(tillage_base_from_lines(lines))
    outputs = watershed_tillage_outputs(base)
    detail = outputs["watershed_tillage_detail"]
    publish_table(detail, DETAIL_TABLE, output_dir(spark, DETAIL_TABLE))
    model_input = output_dir(spark, "high_residue_share")
    outputs["high_residue_share"].write.mode("overwrite").parquet(model_input)
    result = materialize(outputs["watershed_tillage"])
    write_csv(result, output_dir(spark, "watershed_tillage"))
    return result


def watershed_cover_crop_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cover-crop job from the raw export lines of ``tables_dir``."""
    return watershed_cover_crop_from_lines_job(spark, _lines(spark, tables_dir))


def watershed_tillage_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tillage job from the raw export lines of ``tables_dir``."""
    return watershed_tillage_from_lines_job(spark, _lines(spark, tables_dir))
