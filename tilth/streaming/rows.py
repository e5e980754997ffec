"""Structured Streaming jobs over arriving export rows and ledger entries.

Each stream keeps a running aggregation in Spark's state store (in the
query's checkpoint) and, per micro-batch, upserts the groups that changed
into a stored output table (see :mod:`tilth.streaming.store`).  Rows are
never dropped for being late: there is no watermark, so a row counts however
far its ``exported_at`` lies behind rows already seen.  The state holds one
entry per group (watershed, crop, year and label), which is the size of the
output, not of the input.

After a stop, the query resumes from its checkpoint: the source offsets say
which files were taken, the state holds the running sums, and the sink
writes full group values, so a replayed batch rewrites the same values and
no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.codes import huc8_of_huc12
from tilth.functions.labels import COVER_CROP, tillage_class
from tilth.operators.joins import null_safe_semi
from tilth.operators.ordering import sort_rows
from tilth.plans.upsert import BASE_KEYS, CLASS_KEYS, COVER_KEYS, REPORT_KEYS, read_table_of
from tilth.plans.watershed import classes_from_base, cover_crop_output, cover_crop_rows, tillage_output, tillage_rows
from tilth.sources.sinks import materialize
from tilth.sources.tables import COST_SHARE_LEDGER, COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS, read_table
from tilth.streaming.partials import finish, partial_aggs, strict_sum_of
from tilth.streaming.store import new_run_folder, read_stored, save_run

#: Files per micro-batch when a whole table is streamed.
FILES_PER_BATCH = 1000
COST_SHARE_KEYS = ["ID_HUC8", "Year"]


def table_source(folder: str, name: str) -> str:
    """Stream source path of one delivered table file (a glob naming just that file)."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``source`` (a folder or glob) as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(agg: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def cover_crop_stream(rows: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the watershed cover-crop table at ``store/table`` current from a row stream."""
    spark = rows.sparkSession
    agg = cover_crop_rows(rows).groupBy(*COVER_KEYS).agg(*partial_aggs())

    def sink(batch: DataFrame, batch_id: int) -> None:
        report = cover_crop_output(finish(materialize(batch), COVER_KEYS), ordered=False)
        save_run(spark, store, {"table": (report, REPORT_KEYS["cover"])})

    return _start(agg, sink, checkpoint, available_now)


def tillage_stream(rows: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the three-class watershed tillage table at ``store/table`` current.

    The state holds base groups (watershed, crop, source label, year).  Each
    batch saves the changed base groups and rebuilds the classes that they feed
    from all their base groups, so the cropland stays a mean of base-group means.
    """
    spark = rows.sparkSession
    agg = tillage_rows(rows).groupBy(*BASE_KEYS).agg(*partial_aggs())

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(finish(batch, BASE_KEYS).withColumn("class", tillage_class("label")))
        before = read_stored(spark, store, "base", BASE_KEYS, among=changed.select(*CLASS_KEYS).distinct())
        base = changed if before is None else null_safe_semi(before, changed, anti=True, on=BASE_KEYS).unionByName(changed)
        report = tillage_output(classes_from_base(base), ordered=False)
        save_run(spark, store, {"base": (changed, BASE_KEYS), "table": (report, REPORT_KEYS["tillage"])})

    return _start(agg, sink, checkpoint, available_now)


def cost_share_stream(ledger: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep cost-shared cover-crop totals per watershed and year current."""
    spark = ledger.sparkSession
    kept = ledger.where(F.col("practice_name").contains(COVER_CROP)).select(
        huc8_of_huc12("huc12_code").alias("ID_HUC8"),
        F.col("applied_year").alias("Year"),
        F.col("applied_amount_total").alias("amount"),
    )
    agg = kept.groupBy(*COST_SHARE_KEYS).agg(*partial_aggs(["amount"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = materialize(batch.select(*COST_SHARE_KEYS, strict_sum_of("amount").alias("Cover_Crop_HUC8_Cost_Share")))
        save_run(spark, store, {"table": (totals, COST_SHARE_KEYS)})

    return _start(agg, sink, checkpoint, available_now)


# --------------------------------------------------------------- jobs


def _run(spark: SparkSession, tables_dir: str, table: str, job, name: str) -> str:
    run = new_run_folder(spark, name)
    schema = read_table(spark, tables_dir, table).schema
    rows = read_stream(spark, table_source(tables_dir, table), schema, FILES_PER_BATCH)
    job(rows, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return f"{run}/store"


def cover_crop_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the cover-crop export rows of ``tables_dir`` and return the kept table."""
    store = _run(spark, tables_dir, COVER_EXPORT_ROWS, cover_crop_stream, "cover_crop_stream")
    return read_table_of(spark, store, "cover")


def tillage_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tillage export rows of ``tables_dir`` and return the kept table."""
    store = _run(spark, tables_dir, TILLAGE_EXPORT_ROWS, tillage_stream, "tillage_stream")
    return read_table_of(spark, store, "tillage")


def read_cost_share_table(spark: SparkSession, store: str) -> DataFrame:
    """The kept cost-share totals, in report order."""
    stored = read_stored(spark, store, "table", COST_SHARE_KEYS)
    if stored is None:
        return spark.createDataFrame([], "ID_HUC8 string, Year int, Cover_Crop_HUC8_Cost_Share double")
    return sort_rows(stored, "ID_HUC8", "Year")


def cost_share_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ledger of ``tables_dir`` and return the kept cost-share totals."""
    store = _run(spark, tables_dir, COST_SHARE_LEDGER, cost_share_stream, "cost_share_stream")
    return read_cost_share_table(spark, store)
