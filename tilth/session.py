"""Session settings and the shared working folder.

Jobs that write (CSV outputs, published tables, stream state, upsert stores)
work under the folder the cluster names in ``spark.checkpoint.dir``.  It is
read from the session; on a local master with no such setting a fresh
temporary folder is taken, so single-machine runs work out of the box.  On a
cluster an unset folder is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tilth.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tilth") -> SparkSession:
    """A session tuned for these jobs: AQE on, UI off, UTC time zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder (``spark.checkpoint.dir``).

    Local masters without the setting get a new temporary folder, registered
    as the session's checkpoint folder.
    """
    value = _checkpoint_setting(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tilth-")
    spark.sparkContext.setCheckpointDir(folder)
    return _checkpoint_setting(spark).rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named job output: ``spark.tilth.outputDir`` or under the shared folder."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_dir(spark)}/outputs"
    return f"{base.rstrip('/')}/{name}"
