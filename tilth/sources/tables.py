"""Readers of the delivered Parquet tables.

Each table lives in ``<folder>/<name>.parquet``.  Column pruning and filter
pushdown reach the Parquet scan because every job is a lazy DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TILLAGE_EXPORT_ROWS = "tillage_export_rows"
COVER_EXPORT_ROWS = "cover_export_rows"
DISTRICT_TILLAGE_ROWS = "district_tillage_rows"
DISTRICT_COVER_ROWS = "district_cover_rows"
STATE_COVER_SUMMARY = "state_cover_summary"
STATE_TILLAGE_SUMMARY = "state_tillage_summary"
STATE_CROPLAND = "state_cropland"
COST_SHARE_LEDGER = "cost_share_ledger"
EXPORT_LINES = "export_lines"
SOURCE_LINES = "source_lines"
EXPORT_ARRIVALS = "export_arrivals"

ALL_TABLES = (
    TILLAGE_EXPORT_ROWS,
    COVER_EXPORT_ROWS,
    DISTRICT_TILLAGE_ROWS,
    DISTRICT_COVER_ROWS,
    STATE_COVER_SUMMARY,
    STATE_TILLAGE_SUMMARY,
    STATE_CROPLAND,
    COST_SHARE_LEDGER,
    EXPORT_LINES,
    SOURCE_LINES,
    EXPORT_ARRIVALS,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
