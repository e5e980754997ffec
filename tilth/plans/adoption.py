"""Adoption histories of watersheds: gap-free series, levels, forecasts and peers.

All start from the yearly shares of :func:`tilth.plans.practices.adoption_shares`, at
most one per watershed, practice and year, so a watershed's history is a short array
and fits any task.  A null watershed code is a watershed of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.plans.practices import adoption_shares
from tilth.sources.sinks import materialize
from tilth.sources.tables import COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS, read_table

HISTORY_YEARS = (2005, 2018)
_KEYS = ("huc8", "practice")


def gap_free_series(shares: DataFrame) -> DataFrame:
    """One row per year from a watershed's first to its last share; missing ones lie on the line between their neighbours."""
    following = Window.partitionBy(*_KEYS).orderBy("year")
    known = shares.select("*", F.lead("year").over(following).alias("next_year"), F.lead("share").over(following).alias("next_share"))
    years = F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year")))
    rows = known.select("*", F.explode(years).alias("at"))
    slope = (F.col("next_share") - F.col("share")) / (F.col("next_year") - F.col("year"))
    filled = F.col("at") != F.col("year")
    value = F.when(filled, F.col("share") + slope * (F.col("at") - F.col("year"))).otherwise(F.col("share"))
    return rows.select(F.col("huc8").alias("ID_HUC8"), F.col("practice").alias("Practice"), F.col("at").alias("Year"), value.alias("Percent"), filled.alias("Filled"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda a, b: a + b)


def _level_starts(shares: Column) -> Column:
    """Where the levels of a series start, by the cheapest cut.

    A cut costs the squared distances of the shares from their level's mean, plus
    ``2 * ln(N) * V`` for each level after the first; V is half the mean squared
    difference of successive shares.  Built up from the best cuts of all shorter
    series.  Costs are counted in thousand-millionths of the series' own spread, so
    that equal cuts tie whatever their rounding; then fewer levels win, then earlier
    changes.
    """
    size = F.size(shares)
    steps = F.transform(F.slice(shares, F.lit(2), F.greatest(size - 1, F.lit(0))), lambda x, i: F.pow(x - F.get(shares, i), F.lit(2.0)))
    price = F.lit(2.0) * F.log(size.cast("double")) * _total(steps) / (2.0 * F.greatest(size - 1, F.lit(1)))

    def spread(part: Column) -> Column:
        return _let(_total(part) / F.size(part), lambda mean: _total(F.transform(part, lambda x: F.pow(x - mean, F.lit(2.0)))))

    def units(cost: Column, unit: Column) -> Column:
        return F.round(cost / unit).cast("long")

    def longer(best: Column, end: Column, price: Column, unit: Column) -> Column:
        """``best[j]`` is the best cut of the first j shares; adds that of one share more."""

        def last_level_from(cut: Column, start: Column) -> Column:
            own = units(spread(F.slice(shares, start + 1, end - start)), unit)
            return F.struct(
                (cut["cost"] + own + F.when(start > 0, units(price, unit)).otherwise(F.lit(0))).alias("cost"),
                (cut["levels"] + 1).alias("levels"),
                F.array_append(cut["starts"], start).alias("starts"),
            )

        return F.array_append(best, F.array_min(F.transform(best, last_level_from)))

    nothing = F.array(F.struct(F.lit(0).cast("long").alias("cost"), F.lit(0).alias("levels"), F.array().cast("array<int>").alias("starts")))

    def cuts(price: Column, unit: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), size), nothing, lambda best, end: longer(best, end, price, unit), lambda best: F.element_at(best, -1)["starts"])

    # The second part is above what rounding leaves of a series without spread.
    unit = (spread(shares) + price) * 1e-9 + _total(F.transform(shares, lambda x: x * x)) * 1e-24
    unit = F.coalesce(F.nullif(unit, F.lit(0.0)), F.lit(1.0))
    return _let(price, lambda price: _let(unit, lambda unit: cuts(price, unit)))


def adoption_level_changes(shares: DataFrame) -> DataFrame:
    """One row per level of a watershed's shares: its years, mean, and change from the level before."""
    history = shares.groupBy(*_KEYS).agg(F.array_sort(F.collect_list(F.struct("year", "share"))).alias("history"))
    starts = _level_starts(F.col("history")["share"])
    levels = history.withColumn("starts", starts).select("*", F.posexplode("starts").alias("level", "start"))
    end = F.coalesce(F.get("starts", F.col("level") + 1), F.size("history"))
    levels = levels.select(*_KEYS, "level", F.slice("history", F.col("start") + 1, end - F.col("start")).alias("own"))
    mean = _total(F.col("own")["share"]) / F.size("own")
    in_order = Window.partitionBy(*_KEYS).orderBy("level")
    levels = levels.select(*_KEYS, "level", "own", mean.alias("mean"))
    return levels.select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("practice").alias("Practice"),
        F.get("own", F.lit(0))["year"].alias("First_Year"),
        F.element_at("own", -1)["year"].alias("Last_Year"),
        F.size("own").cast("long").alias("Years"),
        F.col("mean").alias("Mean_Percent"),
        (F.col("mean") - F.lag("mean").over(in_order)).alias("Change"),
    )


def adoption_forecast(shares: DataFrame, grid: int = 20) -> DataFrame:
    """Next year's share of each watershed, and a test forecast of the latest known year.

    A forecast lies between a watershed's latest share and the mean of all its shares.
    How far it is pulled to the mean is learned for each practice: of ``grid`` + 1 even
    steps, the pull that would have erred least (in absolute terms) over all watersheds
    and years so far.  The test forecast knows earlier years only.
    """
    latest = shares.groupBy("practice").agg(F.max("year").alias("test_year"))
    rows = shares.join(F.broadcast(latest), "practice")  # one row per practice
    earlier = Window.partitionBy(*_KEYS).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    tried = rows.select("*", F.last("share").over(earlier).alias("last"), F.avg("share").over(earlier).alias("mean")).where(F.col("last").isNotNull())
    tried = tried.select("practice", "year", "test_year", "share", "last", "mean", F.explode(F.transform(F.sequence(F.lit(0), F.lit(grid)), lambda i: i / grid)).alias("pull"))
    error = F.abs(F.col("share") - F.col("last") - F.col("pull") * (F.col("mean") - F.col("last")))
    errors = tried.groupBy("practice", "pull").agg(F.sum(error).alias("all"), F.sum(F.when(F.col("year") < F.col("test_year"), error)).alias("early"))
    pulls = errors.groupBy("practice").agg(*(F.min_by("pull", F.when(F.col(e).isNotNull(), F.struct(e, "pull"))).alias(f"{e}_pull") for e in ("all", "early")))

    is_early = F.col("year") < F.col("test_year")
    early_share = F.when(is_early, F.col("share"))
    history = rows.groupBy(*_KEYS, "test_year").agg(
        F.max_by("share", "year").alias("all_last"),
        F.avg("share").alias("all_mean"),
        F.max_by("share", F.when(is_early, F.col("year"))).alias("early_last"),
        F.avg(early_share).alias("early_mean"),
        F.max(F.when(~is_early, F.col("share"))).alias("actual"),
    )

    def forecast(span: str) -> Column:
        pull = F.coalesce(F.col(f"{span}_pull"), F.lit(0.0))
        return (1 - pull) * F.col(f"{span}_last") + pull * F.col(f"{span}_mean")

    return history.where(F.col("early_mean").isNotNull()).join(F.broadcast(pulls), "practice", "left").select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("practice").alias("Practice"),
        (F.col("test_year") + 1).alias("Forecast_Year"),
        F.greatest(forecast("all"), F.lit(0.0)).alias("Forecast_Percent"),
        F.col("test_year").alias("Test_Year"),
        F.greatest(forecast("early"), F.lit(0.0)).alias("Test_Percent"),
        F.col("actual").alias("Actual_Percent"),
    )


def watershed_histories(series: DataFrame, years: tuple[int, int] = HISTORY_YEARS, least: int = 7) -> DataFrame:
    """``ID_HUC8, Practice, history``: one share for each of ``years``, from the output of :func:`gap_free_series`.

    Only watersheds with a code and at least ``least`` known shares in those years take
    part.  Years outside a series take the share at its nearer end.
    """
    known = F.count_if(~F.col("Filled") & F.col("Year").between(*years))
    groups = series.where(F.col("ID_HUC8").isNotNull()).groupBy("ID_HUC8", "Practice").agg(
        known.alias("known"),
        F.map_from_entries(F.collect_list(F.struct("Year", "Percent"))).alias("by_year"),
        F.min("Year").alias("first"),
        F.max("Year").alias("last"),
    )
    share = F.transform(F.sequence(F.lit(years[0]), F.lit(years[1])), lambda year: F.element_at("by_year", F.greatest(F.least(year, F.col("last")), F.col("first"))))
    return groups.where(F.col("known") >= least).select("ID_HUC8", "Practice", share.alias("history"))


def _cells(histories: DataFrame, trees: int, cell: int) -> DataFrame:
    """The histories once per tree with ``tree, node``: groups of at most about ``cell`` that lie close together.

    Each tree halves its groups at the median along random directions until they are
    small enough; all groups of all trees are halved in the same job.  A trace of the
    hashed code is added, so that equal histories can be halved too.
    """
    size = histories.groupBy("Practice").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    depth = max(0, int(np.ceil(np.log2(max(size, 1) / cell))))
    rng, width = np.random.default_rng(14), HISTORY_YEARS[1] - HISTORY_YEARS[0] + 1
    rows = histories.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1 if depth else 0))).alias("tree"), F.lit(0).cast("long").alias("node"))
    for _ in range(depth):
        directions = F.array(*(F.array(*(F.lit(float(x)) for x in line)) for line in rng.normal(size=(trees, width))))
        along = F.aggregate(F.zip_with("history", F.get(directions, F.col("tree")), lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
        trace = F.pmod(F.xxhash64("ID_HUC8", "tree"), F.lit(1_000_003)) / 1e12
        placed = rows.withColumn("along", along + trace)
        medians = placed.groupBy("Practice", "tree", "node").agg(F.percentile_approx("along", 0.5, 1000).alias("median"))
        placed = placed.join(medians, ["Practice", "tree", "node"])
        rows = materialize(placed.select("ID_HUC8", "Practice", "history", "tree", (F.col("node") * 2 + (F.col("along") > F.col("median")).cast("int")).alias("node")))
    return rows


def watershed_peers(series: DataFrame, peers: int = 5, trees: int = 10, cell: int = 512) -> DataFrame:
    """For each watershed, those whose adoption history is nearest to its own.

    Watersheds meet only inside the cells of several random trees, so work grows in
    proportion to their number.  Distances are exact; with few watersheds all meet.
    """

    def in_cell(group: pd.DataFrame) -> pd.DataFrame:
        """The nearest others of each watershed in one cell."""
        codes, points = group["ID_HUC8"].to_numpy(), np.stack(group["history"].to_numpy())
        if len(codes) < 2:
            return pd.DataFrame({"ID_HUC8": [], "Practice": [], "Peer_HUC8": [], "Distance": []})
        count, out = min(peers, len(codes) - 1), []
        for i, point in enumerate(points):
            distance = np.sqrt(((points - point) ** 2).mean(axis=1))
            distance[i] = np.inf
            best = np.argpartition(distance, count - 1)[:count]
            out.append((codes[best], distance[best]))
        return pd.DataFrame(
            {
                "ID_HUC8": np.repeat(codes, count),
                "Practice": group["Practice"].iloc[0],
                "Peer_HUC8": np.concatenate([o[0] for o in out]),
                "Distance": np.concatenate([o[1] for o in out]),
            }
        )

    cells = _cells(materialize(watershed_histories(series)), trees, cell)
    found = cells.groupBy("Practice", "tree", "node").applyInPandas(in_cell, "ID_HUC8 string, Practice string, Peer_HUC8 string, Distance double")
    found = found.groupBy("ID_HUC8", "Practice", "Peer_HUC8").agg(F.min("Distance").alias("Distance"))
    order = Window.partitionBy("ID_HUC8", "Practice").orderBy("Distance", "Peer_HUC8")
    ranked = found.withColumn("Rank", F.row_number().over(order)).where(F.col("Rank") <= peers)
    return ranked.select("ID_HUC8", "Practice", "Rank", "Peer_HUC8", "Distance")


# --------------------------------------------------------------- jobs


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adoption_shares(read_table(spark, tables_dir, COVER_EXPORT_ROWS), read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS))


def gap_free_adoption_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_free_series(_shares(spark, tables_dir))


def adoption_level_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adoption_level_changes(_shares(spark, tables_dir))


def adoption_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Read three times below, so the export rows are collapsed once.
    return adoption_forecast(materialize(_shares(spark, tables_dir)))


def watershed_peers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watershed_peers(gap_free_series(_shares(spark, tables_dir)))
