"""Long-to-wide reshaping with a duplicate-cell guard.

``spread`` turns one row per (ids, key) into one row per ids with a column
per listed key value.  It is a single conditional aggregation (what Spark's
``pivot`` compiles to), so it shuffles once on the ids and runs a partial
aggregate first.  Two rows for one cell raise an error instead of silently
keeping one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    columns: Sequence[tuple[str | None, str]],
    check_duplicates: bool = True,
) -> DataFrame:
    """Wide table: one row per ``ids``, one column per (key value, column name).

    A key value of ``None`` selects the rows whose key is null.  Cells with no
    row are null.  With ``check_duplicates``, a cell fed by two rows raises.
    """
    k, v = F.col(key), F.col(value)
    aggs = []
    for key_value, name in columns:
        hit = k.isNull() if key_value is None else (k == F.lit(key_value))
        cell = F.max(F.when(hit, v))
        if check_duplicates:
            n = F.count(F.when(hit, F.lit(1)))
            cell = F.when(n > 1, F.raise_error(F.lit(f"two rows for one cell of column {name}"))).otherwise(cell)
        aggs.append(cell.alias(name))
    return df.groupBy(*ids).agg(*aggs)
