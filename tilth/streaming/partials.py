"""Mergeable partial aggregates of the watershed groups.

A strict sum or mean over a group is rebuilt exactly from three additive
numbers per measure: the group's row count ``n``, the count of non-null
values ``<m>_n`` and their sum ``<m>_s``.  Partials of different batches or
files add up, so incremental jobs merge them in any order and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("area", "total", "pct")


def partial_aggs(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Aggregate expressions producing the partials of ``measures``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        aggs += [F.count(m).alias(f"{m}_n"), F.sum(m).alias(f"{m}_s")]
    return aggs


def merge_aggs(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Aggregate expressions adding partials of ``measures`` together."""
    aggs = [F.sum("n").alias("n")]
    for m in measures:
        aggs += [F.sum(f"{m}_n").alias(f"{m}_n"), F.sum(f"{m}_s").alias(f"{m}_s")]
    return aggs


def strict_sum_of(m: str) -> Column:
    """Strict sum of measure ``m`` from its partials."""
    return F.when(F.col(f"{m}_n") == F.col("n"), F.col(f"{m}_s"))


def strict_mean_of(m: str) -> Column:
    """Strict mean of measure ``m`` from its partials."""
    return F.when(F.col(f"{m}_n") == F.col("n"), F.col(f"{m}_s") / F.col(f"{m}_n"))


def finish(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group values (``area`` and ``pct`` summed, ``total`` averaged) from partials."""
    return partials.select(
        *keys,
        strict_sum_of("area").alias("area"),
        strict_mean_of("total").alias("total"),
        strict_sum_of("pct").alias("pct"),
    )
