"""Row order of the reports: ascending keys, nulls last, classes by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.labels import level_rank


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort ascending on ``keys`` with nulls last (one range shuffle)."""
    cols = [(F.col(k) if isinstance(k, str) else k).asc_nulls_last() for k in keys]
    return df.orderBy(*cols)


def by_level(column: str) -> Column:
    """Sort key placing tillage classes in report order, the null class last."""
    return level_rank(column)
