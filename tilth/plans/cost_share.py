"""Cost-share jobs: ledger amounts for cover crops beside observed acreage.

The ledger (one row per booked application) is reduced to totals per
watershed and year before it meets the observed acreage, so the join is
between two small aggregated tables.  The year range filter is applied to
both sides before the join, so it reaches both Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.codes import huc8_of_huc12
from tilth.functions.labels import COVER_CROP, clean_text
from tilth.functions.measures import strict_sum
from tilth.operators.joins import null_safe_join, null_safe_semi
from tilth.operators.ordering import sort_rows
from tilth.plans.practices import known_watersheds
from tilth.plans.watershed import watershed_cover_crop, watershed_cover_totals
from tilth.session import output_dir
from tilth.sources.sinks import materialize, publish_table
from tilth.sources.tables import COST_SHARE_LEDGER, COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS, read_table

# Years compared with the ledger, both included.
COMPARISON_YEARS = (2012, 2017)
LEDGER_TABLE = "clean_cost_share_ledger"
QUARANTINE_TABLE = "cost_share_quarantine"


def cost_share_totals(ledger: DataFrame, practice: str = COVER_CROP, ordered: bool = True) -> DataFrame:
    """Ledger amounts per watershed (first 8 characters of the code) and year.

    Rows count when their practice name contains ``practice`` (case-sensitive);
    a null amount makes its group's total null; negative amounts count as given.
    """
    kept = ledger.where(F.col("practice_name").contains(practice))
    out = kept.groupBy(
        huc8_of_huc12("huc12_code").alias("ID_HUC8"), F.col("applied_year").alias("Year")
    ).agg(strict_sum("applied_amount_total").alias("Cover_Crop_HUC8_Cost_Share"))
    return sort_rows(out, "ID_HUC8", "Year") if ordered else out


def _in_years(df: DataFrame, years: tuple[int, int]) -> DataFrame:
    return df.where(F.col("Year").between(*years))


def cost_share_comparison(observed: DataFrame, cost: DataFrame, years: tuple[int, int] = COMPARISON_YEARS, ordered: bool = True) -> DataFrame:
    """Observed totals left-joined with cost-share totals, within ``years``.

    ``observed`` is the output of :func:`watershed_cover_totals`, ``cost`` that
    of :func:`cost_share_totals`.  Unmatched rows keep a null amount.
    """
    joined = null_safe_join(_in_years(observed, years), _in_years(cost, years), "left", on=["ID_HUC8", "Year"])
    return sort_rows(joined, "ID_HUC8", "Year") if ordered else joined


def cost_share_without_observation(
    observed: DataFrame, cost: DataFrame, years: tuple[int, int] = COMPARISON_YEARS
) -> DataFrame:
    """Cost-share watershed-years within ``years`` with no observed acreage."""
    missing = null_safe_semi(_in_years(cost, years), _in_years(observed, years), anti=True, on=["ID_HUC8", "Year"])
    return sort_rows(missing, "ID_HUC8", "Year")


def cost_share_fit(comparison: DataFrame) -> DataFrame:
    """Least-squares line ``y = Intercept + Slope * x`` of cost share on acres.

    One row: N pairs with both values, the slope and intercept (null when
    N < 2 or x has no variance) and R2, the squared correlation (also null
    when y has no variance).  Built from algebraic aggregates, so it is one
    partial aggregation per task and one tiny final merge.
    """
    x, y = F.col("Cover_Crop_HUC8_Observed"), F.col("Cover_Crop_HUC8_Cost_Share")
    pairs = comparison.where(x.isNotNull() & y.isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("N"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    fits = (F.col("N") >= 2) & (F.col("vx") > 0)
    slope = F.when(fits, F.col("cxy") / F.col("vx"))
    return stats.select(
        F.col("N"),
        slope.alias("Slope"),
        F.when(fits, F.col("my") - slope * F.col("mx")).alias("Intercept"),
        F.when(fits & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("R2"),
    )


def cost_share_practice_match(ledger: DataFrame, practice: str = COVER_CROP) -> DataFrame:
    """Each distinct practice name, whether the cover-crop match takes it, and its rows."""
    out = ledger.groupBy(F.col("practice_name").alias("Practice_Name")).agg(F.count(F.lit(1)).alias("Rows"))
    out = out.select("Practice_Name", F.col("Practice_Name").contains(practice).alias("Counted"), "Rows")
    return sort_rows(out, "Practice_Name")


def cost_share_lead(observed: DataFrame, cost: DataFrame, lags: int = 3, years: tuple[int, int] = COMPARISON_YEARS, least_pairs: int = 3) -> DataFrame:
    """How well amounts paid in a year go with the acres observed up to ``lags`` years later.

    Each watershed's own correlation counts by its pairs of years; one row per region
    and lag, and one per lag over all watersheds.  A watershed needs ``least_pairs``
    pairs, and neither side may be constant.
    """
    paid = _in_years(cost, years).withColumnRenamed("Cover_Crop_HUC8_Cost_Share", "paid").where("paid IS NOT NULL")
    paid = paid.select("ID_HUC8", "paid", F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("Lag_Years"), (F.col("Year") + F.col("Lag_Years")).alias("Year"))
    seen = _in_years(observed, years).withColumnRenamed("Cover_Crop_HUC8_Observed", "seen").where("seen IS NOT NULL")
    pairs = null_safe_join(paid, seen, "inner", on=["ID_HUC8", "Year"])
    # corr() divides by zero where a side is constant, before such watersheds can be left out.
    by_paid = F.try_divide(F.covar_pop("paid", "seen"), F.stddev_pop("paid"))
    own = pairs.groupBy("ID_HUC8", "Lag_Years").agg(
        F.count(F.lit(1)).alias("pairs"),
        ((F.min("paid") < F.max("paid")) & (F.min("seen") < F.max("seen"))).alias("varies"),
        F.try_divide(by_paid, F.stddev_pop("seen")).alias("r"),
    )
    own = own.where(F.col("varies") & (F.col("pairs") >= least_pairs))
    regions = F.explode(F.array(F.substring("ID_HUC8", 1, 4), F.lit("All")))
    return own.select("*", regions.alias("Region")).groupBy("Region", "Lag_Years").agg(
        F.count(F.lit(1)).alias("Watersheds"),
        F.sum("pairs").alias("Pairs"),
        (F.sum(F.col("r") * F.col("pairs")) / F.sum("pairs")).alias("Correlation"),
    )


def ledger_bookings(ledger: DataFrame, known: DataFrame) -> DataFrame:
    """The ledger with each booking's ``watershed``, and in ``Lacks`` what keeps it from being counted.

    A 12-digit code begins with the watershed.  One of 11 digits lost its leading zero
    or its last digit; it is repaired if only one of the two readings is in ``known``
    (column ``ID_HUC8``).
    """
    code, name = clean_text("huc12_code"), clean_text("practice_name")
    damaged = code.rlike(r"^[0-9]{11}\z")

    def reading(text: Column) -> Column:
        # Other bookings get a key of their own, so that no join key gathers them.
        return F.when(damaged, text).otherwise(F.concat(F.lit("-"), F.col("record_id")))

    rows = ledger.select("*", code.alias("code"), name.alias("name"), reading(F.concat(F.lit("0"), F.left(code, F.lit(7)))).alias("padded"), reading(F.left(code, F.lit(8))).alias("cut"))
    for column in ("padded", "cut"):
        rows = rows.join(known.select(F.col("ID_HUC8").alias(column), F.lit(True).alias(f"{column}_known")), column, "left")
    one = F.when(F.col("padded_known").isNull(), F.when(F.col("cut_known"), F.col("cut"))).when(F.col("cut_known").isNull(), F.col("padded"))
    rows = rows.withColumn("watershed", F.when(F.col("code").rlike(r"^[0-9]{12}\z"), F.left("code", F.lit(8))).otherwise(one))
    needed = {"watershed": F.col("watershed"), "practice_name": F.nullif("name", F.lit("")), "applied_year": F.col("applied_year"), "applied_amount_total": F.col("applied_amount_total")}
    lacks = F.concat_ws(", ", *(F.when(value.isNull(), F.lit(label)) for label, value in needed.items()))
    return rows.select(*ledger.columns, "code", "name", "watershed", lacks.alias("Lacks"))


def clean_cost_share_ledger(bookings: DataFrame) -> DataFrame:
    """One row per application from the output of :func:`ledger_bookings`; bookings that differ in their id alone are one."""
    usable = bookings.where(F.col("Lacks") == "")
    return usable.groupBy(F.lower("name").alias("any_case"), "code", "watershed", "applied_year", "applied_amount_total").agg(
        F.min("record_id").alias("Record_ID"), F.min_by("name", "record_id").alias("Practice_Name"), F.count(F.lit(1)).alias("Bookings")
    ).select(
        "Record_ID",
        F.col("watershed").alias("ID_HUC8"),
        F.col("applied_year").alias("Year"),
        "Practice_Name",
        F.col("applied_amount_total").alias("Amount"),
        "Bookings",
    )


# --------------------------------------------------------------- jobs


def _observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, COVER_EXPORT_ROWS)
    return watershed_cover_totals(watershed_cover_crop(rows, ordered=False), ordered=False)


def _cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_totals(read_table(spark, tables_dir, COST_SHARE_LEDGER), ordered=False)


def cost_share_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_totals(read_table(spark, tables_dir, COST_SHARE_LEDGER))


def cost_share_comparison_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_comparison(_observed(spark, tables_dir), _cost(spark, tables_dir))


def cost_share_without_observation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_without_observation(_observed(spark, tables_dir), _cost(spark, tables_dir))


def cost_share_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_fit(cost_share_comparison(_observed(spark, tables_dir), _cost(spark, tables_dir), ordered=False))


def cost_share_practice_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_practice_match(read_table(spark, tables_dir, COST_SHARE_LEDGER))


def cost_share_lead_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_share_lead(_observed(spark, tables_dir), _cost(spark, tables_dir))


def clean_cost_share_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the named tables of clean applications and of quarantined bookings."""
    known = known_watersheds(*(read_table(spark, tables_dir, name) for name in (COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS)))
    bookings = materialize(ledger_bookings(read_table(spark, tables_dir, COST_SHARE_LEDGER), known))
    unusable = bookings.where(F.col("Lacks") != "").drop("code", "name", "watershed")
    publish_table(unusable, QUARANTINE_TABLE, output_dir(spark, QUARANTINE_TABLE))
    path = output_dir(spark, LEDGER_TABLE)
    publish_table(clean_cost_share_ledger(bookings), LEDGER_TABLE, path)
    return spark.read.parquet(path)
