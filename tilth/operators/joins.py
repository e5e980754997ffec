"""Natural joins on shared key columns where null keys match null keys.

Spark's ``join(other, on=[names])`` leaves null keys unmatched; these helpers
compare keys with ``<=>`` and merge each key pair with ``coalesce``.  Spark
still plans them as equi-joins (hash or sort-merge on the keys); AQE picks a
broadcast at run time only when a side is measured below the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shared_keys(left: DataFrame, right: DataFrame, on: Sequence[str] | None) -> list[str]:
    keys = list(on) if on is not None else [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("the tables share no key column")
    return keys


def null_safe_join(left: DataFrame, right: DataFrame, how: str, on: Sequence[str] | None = None) -> DataFrame:
    """Join on ``on`` (default: all shared columns) with null-safe equality.

    Output columns: the keys (merged), then the other left columns, then the
    other right columns.  ``how`` is any Spark join type except semi/anti,
    for which :func:`null_safe_semi` is used.
    """
    keys = _shared_keys(left, right, on)
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lt.join(rt, cond, how)
    if how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}").alias(c) for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def null_safe_semi(left: DataFrame, right: DataFrame, anti: bool = False, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` with (or, with ``anti``, without) a null-safe key match."""
    keys = _shared_keys(left, right, on)
    lt, rt = left.alias("_l"), right.select(*keys).alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return lt.join(rt, cond, "left_anti" if anti else "left_semi").select(*[F.col(f"_l.{c}").alias(c) for c in left.columns])
