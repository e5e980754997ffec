"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.session import shared_dir


def settle(frame: DataFrame) -> DataFrame:
    """Writes a table to the shared checkpoint folder and goes on from there.

    A lost executor then costs a read, not a recomputation of all earlier steps.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def _to_smallest(links: DataFrame, among: str) -> DataFrame:
    """Each node's smallest neighbour or itself, beside each of its links."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return links.where(among).join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``a, b`` (longs, not null).

    ``root`` is the smallest node of the component.  Every round joins aggregated
    tables, so a node with many links is never held by one task, and the number of
    rounds grows with the logarithm of a component's diameter.
    """
    stars, seen = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = stars.union(stars.select("b", "a"))
        large = _to_smallest(both, "b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large, "true")
        stars = settle(small.select("a", "low").union(small.where("b <> low").select("b", "low")).toDF("a", "b").distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        seen = now
