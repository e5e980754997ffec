"""Column-set operators: ranges, renames by position, header names, unions.

These are metadata-only operations on a plan (no data moves); Spark folds
them into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """All columns from ``first`` to ``last``, both included, in table order."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"{last} comes before {first}")
    return df.select(*cols[i : j + 1])


def rename_by_position(df: DataFrame, *names: str) -> DataFrame:
    """Replace every column name, whatever the header said; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns, {len(names)} names")
    return df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim each column name and turn each remaining space into ``_``."""
    return df.toDF(*[c.strip().replace(" ", "_") for c in df.columns])


def union_by_name(frames: Sequence[DataFrame], text_columns: Sequence[str] = ()) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are null.

    ``text_columns`` are cast to string in every table first, so an
    identifier read as a number in one table and as text in another aligns.
    """

    def align(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) if c in text_columns else F.col(c) for c in df.columns])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [align(f) for f in frames])
