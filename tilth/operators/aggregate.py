"""Group collapses with null-propagating sums and means.

``collapse`` is the workhorse: group by keys and take strict sums and means.
A null key forms its own group (Spark's default), and a null measure makes
its group's sum or mean null.  The aggregation is algebraic (sums and
counts), so Spark runs a partial aggregate before the shuffle; a hot key
that holds a third of the rows still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tilth.functions.measures import strict_mean, strict_sum


def collapse(
    df: DataFrame,
    keys: Sequence[str | Column],
    sums: Mapping[str, str | Column] = {},
    means: Mapping[str, str | Column] = {},
) -> DataFrame:
    """Group ``df`` by ``keys``; strict sums and means named by the mapping keys."""
    aggs = [strict_sum(v).alias(k) for k, v in sums.items()]
    aggs += [strict_mean(v).alias(k) for k, v in means.items()]
    return df.groupBy(*keys).agg(*aggs)
