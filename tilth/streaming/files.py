"""Structured Streaming over export files landing in a folder.

The file source takes whole files, directly in the folder and named with
the practice mark (a glob, so subfolders and other names are never read),
and records in its checkpoint which files it took, so a file is not read
again after a restart.  Each micro-batch numbers the lines of its files,
binds every file by its own header and merges the files into the store
with :func:`tilth.plans.upsert.merge_files`, which skips files that it has
merged before: a batch replayed after a stop changes nothing further.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.plans.upsert import merge_files
from tilth.sources.csv_folder import number_lines, text_columns
from tilth.sources.exports import PRACTICE_MARKS, as_export_rows, ingest_exports, matching_lines
from tilth.sources.sinks import materialize


def export_files_stream(
    spark: SparkSession,
    folder: str,
    practice: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the watershed table of ``practice`` at ``store/table`` current from landing files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.text(f"{folder.rstrip('/')}/*{PRACTICE_MARKS[practice]}*").select(*text_columns())
    return _merged_stream(source, lambda batch: number_lines(batch, folder), practice, store, checkpoint, available_now)


def export_lines_stream(
    spark: SparkSession, folder: str, practice: str, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """As :func:`export_files_stream`, for export files that land as Parquet tables of their lines.

    ``folder`` gets tables of ``file_name, line_no, line``; an export file's lines
    must all arrive with the same write.
    """
    source = spark.readStream.schema("file_name string, line_no int, line string").parquet(folder)
    return _merged_stream(source, lambda batch: matching_lines(batch, practice), practice, store, checkpoint, available_now)


def _merged_stream(
    source: DataFrame, as_lines: Callable[[DataFrame], DataFrame], practice: str, store: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    spark = source.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(as_lines(batch))
        rows = as_export_rows(ingest_exports(lines, practice)).withColumnRenamed("file_name", "export_file")
        files = lines.select(F.col("file_name").alias("export_file")).distinct()
        merge_files(spark, rows, store, practice, files)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
