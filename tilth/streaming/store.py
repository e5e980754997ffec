"""Keyed tables that grow by runs and survive a stop at any point.

Incremental jobs (streams and upserts) keep their tables in one store folder.
A run writes only the rows that it inserts or replaces, to folders of its own,
and is entered in ``runs`` after all its tables are written.  Readers take the
latest row of each key from the entered runs.  A run that stopped midway was
never entered, so the store is as it was before, and the run can be repeated.

Every ``WHOLE_AFTER``-th run writes its tables whole, so readers never look
further back.  Nothing is overwritten or deleted; folders of runs before the last
whole one are no longer read and can be removed by whoever keeps the store.  One
run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tilth.operators.joins import null_safe_semi
from tilth.session import shared_dir

WHOLE_AFTER = 20
_RUN = "version int, folder string, whole boolean"
_VERSION = "version"


def live_runs(spark: SparkSession, store: str) -> list[Row]:
    """The last whole run and those after it (at most ``WHOLE_AFTER``), oldest first."""
    try:
        runs = spark.read.schema(_RUN).parquet(f"{store}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first = runs.where("whole").agg(F.max(_VERSION)).first()[0]
    return [] if first is None else runs.where(F.col(_VERSION) >= first).orderBy(_VERSION).collect()


def _written(spark: SparkSession, store: str, table: str, runs: Sequence[Row]) -> DataFrame:
    return spark.read.parquet(*(f"{store}/{table}/{run.folder}" for run in runs))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*(c for c in rows.columns if c not in keys))
    return rows.groupBy(*keys).agg(F.max_by(values, _VERSION).alias("latest")).select(*keys, "latest.*")


def read_stored(spark: SparkSession, store: str, table: str, keys: Sequence[str], among: DataFrame | None = None) -> DataFrame | None:
    """The stored table with one row per key, or None before the first run.

    With ``among``, only rows that match one of its rows in all its columns (nulls
    match nulls).  Runs are sorted by the first key, so Parquet skips what lies
    outside the range of ``among``.
    """
    runs = live_runs(spark, store)
    if not runs:
        return None
    rows = _written(spark, store, table, runs)
    if among is not None:
        key = F.col(keys[0])
        low, high = among.agg(F.min(key), F.max(key)).first()
        rows = null_safe_semi(rows.where(key.isNull() | key.between(F.lit(low), F.lit(high))), among, on=among.columns)
    return _latest(rows, keys).drop(_VERSION)


def save_run(spark: SparkSession, store: str, changes: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Insert or replace rows in the store's tables, all in one run.

    ``changes`` has every table of the store with its changed rows, one per key, and
    its keys.
    """
    runs = live_runs(spark, store)
    version, folder = runs[-1].version + 1 if runs else 0, uuid.uuid4().hex
    whole = len(runs) % WHOLE_AFTER == 0
    for table, (rows, keys) in changes.items():
        rows = rows.withColumn(_VERSION, F.lit(version))
        if whole and runs:
            rows = _latest(_written(spark, store, table, runs).unionByName(rows), keys)
        rows.sort(keys[0]).write.parquet(f"{store}/{table}/{folder}")
    spark.createDataFrame([(version, folder, whole)], _RUN).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a named incremental job, under the shared folder."""
    return f"{shared_dir(spark)}/runs/{name}/{uuid.uuid4().hex}"
