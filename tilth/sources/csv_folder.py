"""A folder of export CSV files as lines (``file_name, line_no, line``).

Spark's text reader splits large files across tasks, so line numbers are
rebuilt without gathering a file into one task: within a split, rows keep
their order and ``monotonically_increasing_id`` is contiguous, so a line's
number is the count of lines in the file's earlier splits plus its offset in
its own split.  Only a table with one row per split is aggregated and
windowed; the lines themselves are joined to it.

``file_name`` is the path relative to the folder, so files in subfolders
carry a ``/`` and are skipped by the export jobs.  A trailing carriage return
is removed by the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.whitespace import strip


def _relative(spark: SparkSession, path: Column, folder: str) -> Column:
    """The file's path below ``folder``; an error for a file that lies elsewhere.

    Spark reports paths as encoded URIs with the file system's own authority, so the
    folder is qualified and encoded in the same way before the two are compared.
    """
    given = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = given.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    base = system.makeQualified(given).toUri().getRawPath().rstrip("/") + "/"
    below = F.regexp_replace(path, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    name = F.url_decode(F.replace(F.substring(below, len(base) + 1, 1 << 30), F.lit("+"), F.lit("%2B")))
    outside = F.raise_error(F.concat(path, F.lit(f" is not in {folder}")))
    return F.when(below.startswith(base), name).otherwise(outside)


def number_lines(raw: DataFrame, folder: str) -> DataFrame:
    """Lines with their relative file name and line number.

    ``raw`` has ``path, block, line`` straight from a text scan (rows of a
    split in file order, no shuffle before this call).
    """
    raw = raw.withColumn("row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = raw.join(splits.select("path", "block", "first_id", "offset"), ["path", "block"])
    return numbered.select(
        _relative(raw.sparkSession, F.col("path"), folder).alias("file_name"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        F.col("line"),
    )


def text_columns() -> list:
    """Columns of a text scan that :func:`number_lines` needs."""
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    ]


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` with its relative name and line number."""
    raw = spark.read.option("recursiveFileLookup", "true").text(folder).select(*text_columns())
    return number_lines(raw, folder)


def read_csv_by_position(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """A CSV file (or folder) with a header, every column bound by position to ``names``.

    All values are read as text (no type guessing), trimmed, and empty or
    ``NA`` fields become null; the header's own names are ignored.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    if len(raw.columns) != len(names):
        raise ValueError(f"{path}: {len(raw.columns)} columns, expected {len(names)}")
    cleaned = [strip(F.col(f"`{c}`")) for c in raw.columns]
    return raw.select(*[F.when((v != "") & (v != "NA"), v).alias(n) for v, n in zip(cleaned, names)])
