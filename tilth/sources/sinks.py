"""Sinks: CSV files, named tables and published exports.

Every sink replaces its target, so a job repeated after a stop leaves one
complete copy.  Outputs stay distributed (one part file per task); nothing is
funnelled through a single task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilth.session import shared_dir

CSV_OPTIONS = {"header": "true", "nullValue": "NA", "escape": '"', "quote": '"'}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header, missing values as ``NA``, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` back under a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def publish_table(df: DataFrame, name: str, path: str) -> str:
    """Replace the named table ``name`` (stored at ``path``) with ``df``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return name


def publish_export(df: DataFrame, uri: str, fmt: str = "csv") -> str:
    """Replace the published copy at ``uri`` (any Hadoop-compatible file system)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(uri)
    return uri


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a result feeds several outputs (a written file and the returned
    table), so the input is scanned once and a lost executor re-reads the
    checkpoint instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
