"""Watershed jobs: cover-crop and tillage acreage per watershed, year and crop.

Inputs are watershed export rows with the columns ``huc8, crop, year,
area_acres, lod_map_acres, pct_of_row_crop_acres`` plus ``winter_cover``
(cover crop) or ``tillage_method`` (tillage).  Measures are formatted text;
``lod_map_acres`` is the watershed's cropland in millions.

Rules shared by every job here:

* text is trimmed of surrounding white space and case matters; the
  watershed code is kept as stored (a 7-digit code is its own watershed);
* a measure is the first number in its text (:func:`parse_number`);
* sums and means are null when any value of the group is null, a null key
  forms its own group, and a zero total gives a null share;
* shares are rounded to two decimals with ties to even.

Each transform is a lazy plan: the scan reads only the columns used, the
aggregation runs partially before its shuffle (so a watershed holding a
large share of all rows costs one partial row per task), and the final
sort is one range shuffle over the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.codes import region_of_huc8
from tilth.functions.labels import (
    CLASS_COLUMNS,
    COVER_CROP,
    NULL_CLASS_COLUMN,
    clean_text,
    level_rank,
    merge_crop,
    tillage_class,
)
from tilth.functions.measures import MILLION, parse_number, percent_of, round2, strict_mean, strict_sum
from tilth.operators.aggregate import collapse
from tilth.operators.columns import select_range
from tilth.operators.joins import null_safe_join
from tilth.operators.ordering import sort_rows
from tilth.operators.reshape import spread
from tilth.session import output_dir
from tilth.sources.sinks import materialize, publish_table, write_csv
from tilth.sources.tables import COVER_EXPORT_ROWS, TILLAGE_EXPORT_ROWS, read_table

# Crops that feed the high-residue model input, and the label mark it keeps.
MODEL_CROPS = ("Corn", "Bean")
MODEL_LABEL_MARK = "50"

DETAIL_TABLE = "watershed_tillage_detail"


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """Acres and reported shares summed, and cropland averaged, per group."""
    return collapse(rows, keys, sums={"area": "area", "pct": "pct"}, means={"total": "total"})


# ---------------------------------------------------------------- cover crop


def cover_crop_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned cover-crop rows: kept only where the cover is ``Cover Crop``.

    ``keep`` names input columns carried through unchanged (such as the file).
    """
    cover = clean_text("winter_cover")
    return rows.where(F.col("winter_cover").contains(COVER_CROP) & (cover == COVER_CROP)).select(
        *keep,
        F.col("huc8"),
        merge_crop(clean_text("crop")).alias("crop"),
        F.col("year"),
        parse_number("area_acres").alias("area"),
        (parse_number("lod_map_acres") * F.lit(MILLION)).alias("total"),
        parse_number("pct_of_row_crop_acres").alias("pct"),
    )


def cover_crop_groups(rows: DataFrame) -> DataFrame:
    """One row per (huc8, crop, year) of cover-crop rows: area, total, pct."""
    return _grouped(cover_crop_rows(rows), "huc8", "crop", "year")


def cover_crop_output(g: DataFrame, ordered: bool = True) -> DataFrame:
    """Report columns of cover-crop groups (``huc8, crop, year, area, total``)."""
    out = g.select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("year").alias("Year"),
        F.col("crop").alias("Crop"),
        F.col("area").alias("Cover_Crop_Acres"),
        F.col("total").alias("Row_Crop_Acres"),
        round2(percent_of("area", "total")).alias("Cover_Crop_Percent"),
    )
    return sort_rows(out, "ID_HUC8", "Year", "Crop") if ordered else out


def watershed_cover_crop(rows: DataFrame, ordered: bool = True) -> DataFrame:
    """Cover-crop acres and share of cropland per watershed, year and crop."""
    return cover_crop_output(cover_crop_groups(rows), ordered)


def cover_share_consistency(rows: DataFrame) -> DataFrame:
    """Reported share beside the share computed from acres, per cover-crop group."""
    g = cover_crop_groups(rows)
    est = percent_of("area", "total")
    out = g.select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("year").alias("Year"),
        F.col("crop").alias("Crop"),
        F.col("pct").alias("Reported_Percent"),
        est.alias("Estimated_Percent"),
        (F.col("pct") - est).alias("Difference"),
    )
    return sort_rows(out, "ID_HUC8", "Year", "Crop")


def watershed_cover_totals(cover: DataFrame, ordered: bool = True) -> DataFrame:
    """Observed cover-crop acres per watershed and year, over all crops.

    ``cover`` is the output of :func:`watershed_cover_crop`.
    """
    out = cover.groupBy("ID_HUC8", "Year").agg(strict_sum("Cover_Crop_Acres").alias("Cover_Crop_HUC8_Observed"))
    return sort_rows(out, "ID_HUC8", "Year") if ordered else out


def cover_share_percentiles(cover: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of shares per year.

    Uses Spark's mergeable quantile sketch, whose rank error is at most
    ``N / accuracy``; ``N`` is exact.
    """
    shares = cover.where(F.col("Cover_Crop_Percent").isNotNull())
    q = F.percentile_approx("Cover_Crop_Percent", [0.1, 0.5, 0.9], accuracy)
    out = shares.groupBy("Year").agg(F.count(F.lit(1)).alias("N"), q.alias("q"))
    out = out.select("Year", "N", *[F.col("q")[i].alias(n) for i, n in enumerate(("P10", "P50", "P90"))])
    return sort_rows(out, "Year")


def huc_region_cover_rollup(rows: DataFrame) -> DataFrame:
    """Cover-crop acres and share per 4-digit region and year.

    Stage 1 collapses each watershed-year over all crops, so each watershed's
    cropland counts once; stage 2 sums watersheds into their region.
    """
    r = cover_crop_rows(rows)
    stage1 = r.groupBy("huc8", "year").agg(strict_sum("area").alias("area"), strict_mean("total").alias("total"))
    stage2 = stage1.groupBy(region_of_huc8("huc8").alias("Region"), F.col("year").alias("Year")).agg(
        strict_sum("area").alias("Cover_Crop_Acres"), strict_sum("total").alias("Row_Crop_Acres")
    )
    out = stage2.withColumn("Cover_Crop_Percent", round2(percent_of("Cover_Crop_Acres", "Row_Crop_Acres")))
    return sort_rows(out, "Region", "Year")


# ------------------------------------------------------------------ tillage


def tillage_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned tillage rows: trimmed labels, merged crops, parsed measures."""
    return rows.select(
        *keep,
        F.col("huc8"),
        merge_crop(clean_text("crop")).alias("crop"),
        clean_text("tillage_method").alias("label"),
        F.col("year"),
        parse_number("area_acres").alias("area"),
        (parse_number("lod_map_acres") * F.lit(MILLION)).alias("total"),
        parse_number("pct_of_row_crop_acres").alias("pct"),
    )


def tillage_base(rows: DataFrame) -> DataFrame:
    """Base groups: one row per (huc8, crop, source label, year)."""
    return _grouped(tillage_rows(rows), "huc8", "crop", "label", "year")


def tillage_detail_from_base(base: DataFrame) -> DataFrame:
    out = base.select(
        F.col("huc8").alias("HUC8"),
        F.col("crop").alias("Crop"),
        F.col("label").alias("Tillage_Method"),
        F.col("year").alias("Year"),
        F.col("area").alias("Area_Acres"),
        F.col("pct").alias("Pct_of_Row_Crop_Acres"),
    )
    return sort_rows(out, "HUC8", "Crop", "Tillage_Method", "Year")


def watershed_tillage_detail(rows: DataFrame) -> DataFrame:
    """Tillage acres and reported share in the source's own labels."""
    return tillage_detail_from_base(tillage_base(rows))


def classes_from_base(base: DataFrame) -> DataFrame:
    """Three-class groups over base groups (a mean of base-group means)."""
    return _grouped(base.withColumn("class", tillage_class("label")), "huc8", "crop", "class", "year")


def tillage_output(classes: DataFrame, ordered: bool = True) -> DataFrame:
    """Report columns of three-class groups (``huc8, crop, class, year, area, total, pct``)."""
    out = classes.select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("year").alias("Year"),
        F.col("class").alias("Tillage_Method"),
        F.col("crop").alias("Crop"),
        F.col("area").alias("Tillage_Acres"),
        F.col("total").alias("Row_Crop_Acres"),
        F.col("pct").alias("Tillage_Percent"),
        round2(percent_of("area", "total")).alias("Tillage_Percent_estimated"),
    )
    if not ordered:
        return out
    return sort_rows(out, "ID_HUC8", "Year", level_rank("Tillage_Method"), "Crop")


def watershed_tillage(rows: DataFrame, ordered: bool = True) -> DataFrame:
    """Tillage acres and share per watershed, year, crop and residue class."""
    return tillage_output(classes_from_base(tillage_base(rows)), ordered)


def tillage_share_consistency(rows: DataFrame) -> DataFrame:
    """Reported against computed tillage share per base group (source labels).

    The tillage twin of :func:`cover_share_consistency`: the exports' summed
    reported share beside area / mean cropland * 100, and their difference.
    """
    base = tillage_base(rows)
    est = percent_of("area", "total")
    out = base.select(
        F.col("huc8").alias("ID_HUC8"),
        F.col("year").alias("Year"),
        F.col("label").alias("Tillage_Method"),
        F.col("crop").alias("Crop"),
        F.col("pct").alias("Reported_Percent"),
        est.alias("Estimated_Percent"),
        (F.col("pct") - est).alias("Difference"),
    )
    return sort_rows(out, "ID_HUC8", "Year", "Tillage_Method", "Crop")


def high_residue_from_base(base: DataFrame) -> DataFrame:
    crops = base.where(F.col("crop").isin(*MODEL_CROPS))
    g = _grouped(crops, "huc8", "label", "year").where(F.col("label").contains(MODEL_LABEL_MARK))
    out = g.select(
        F.col("huc8").alias("Huc8"),
        F.col("label").alias("Tillage_Method"),
        F.col("year").alias("Year"),
        F.col("area").alias("Area_Acres"),
        F.col("total").alias("LOD_Map_Acres"),
        F.col("pct").alias("Pct_of_Row_Crop_Acres"),
        percent_of("area", "total").alias("Pct_of_Row_Crop_Acres_estimated"),
    )
    return sort_rows(out, "Huc8", "Year", "Tillage_Method")


def high_residue_share(rows: DataFrame) -> DataFrame:
    """Corn and bean acres and share under each high-residue label (model input)."""
    return high_residue_from_base(tillage_base(rows))


def huc_region_tillage_rollup(rows: DataFrame) -> DataFrame:
    """Tillage acres and share per 4-digit region, year and residue class.

    Stage 1 collapses each (watershed, class, year) over all its rows, so the
    watershed's cropland counts once per class; stage 2 sums into regions.
    """
    r = tillage_rows(rows).withColumn("class", tillage_class("label"))
    stage1 = r.groupBy("huc8", "class", "year").agg(
        strict_sum("area").alias("area"), strict_mean("total").alias("total")
    )
    stage2 = stage1.groupBy(
        region_of_huc8("huc8").alias("Region"), F.col("year").alias("Year"), F.col("class").alias("Tillage_Method")
    ).agg(strict_sum("area").alias("Tillage_Acres"), strict_sum("total").alias("Row_Crop_Acres"))
    out = stage2.withColumn("Tillage_Percent", round2(percent_of("Tillage_Acres", "Row_Crop_Acres")))
    return sort_rows(out, "Region", "Year", level_rank("Tillage_Method"))


# -------------------------------------------------------------------- panel

# Class columns of the wide panel in alphabetical order; the null class
# (Acres_NA) is placed among them only when it occurs.
def _panel_columns(with_null_class: bool) -> list[tuple[str | None, str]]:
    cols = [(cls, name) for cls, name in CLASS_COLUMNS.items()]
    if with_null_class:
        cols.append((None, NULL_CLASS_COLUMN))
    return sorted(cols, key=lambda c: c[1])


def watershed_panel(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Cover-crop acres beside one acreage column per tillage class.

    ``cover`` and ``tillage`` are the outputs of :func:`watershed_cover_crop`
    and :func:`watershed_tillage`.  The tillage table is unique per cell by
    construction, and is best materialized: it is read once to learn whether
    a null class exists (which adds the ``Acres_NA`` column) and once to
    spread it.
    """
    has_null = bool(tillage.where(F.col("Tillage_Method").isNull()).limit(1).count())
    wide = spread(
        tillage,
        ["ID_HUC8", "Year", "Crop"],
        "Tillage_Method",
        "Tillage_Acres",
        _panel_columns(has_null),
        check_duplicates=False,
    )
    left = select_range(cover, "ID_HUC8", "Cover_Crop_Acres").withColumnRenamed("Cover_Crop_Acres", "Acres_Cover_Crop")
    panel = null_safe_join(left, wide, "full", on=["ID_HUC8", "Year", "Crop"])
    return sort_rows(panel, "ID_HUC8", "Year", "Crop")


# --------------------------------------------------------------- jobs


def _cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COVER_EXPORT_ROWS)


def _tillage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TILLAGE_EXPORT_ROWS)


def watershed_cover_crop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the watershed cover-crop table and write it as CSV."""
    result = materialize(watershed_cover_crop(_cover(spark, tables_dir)))
    write_csv(result, output_dir(spark, "watershed_cover_crop"))
    return result


def watershed_tillage_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the source-label tillage detail and publish it as a named table."""
    result = materialize(watershed_tillage_detail(_tillage(spark, tables_dir)))
    publish_table(result, DETAIL_TABLE, output_dir(spark, DETAIL_TABLE))
    return result


def watershed_tillage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the three-class watershed tillage table and write it as CSV."""
    result = materialize(watershed_tillage(_tillage(spark, tables_dir)))
    write_csv(result, output_dir(spark, "watershed_tillage"))
    return result


def high_residue_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_residue_share(_tillage(spark, tables_dir))


def cover_share_consistency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover_share_consistency(_cover(spark, tables_dir))


def watershed_cover_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watershed_cover_totals(watershed_cover_crop(_cover(spark, tables_dir), ordered=False))


def tillage_share_consistency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tillage_share_consistency(_tillage(spark, tables_dir))


def cover_share_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover_share_percentiles(watershed_cover_crop(_cover(spark, tables_dir), ordered=False))


def huc_region_cover_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return huc_region_cover_rollup(_cover(spark, tables_dir))


def huc_region_tillage_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return huc_region_tillage_rollup(_tillage(spark, tables_dir))


def watershed_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide watershed panel and write it as CSV."""
    cover = watershed_cover_crop(_cover(spark, tables_dir), ordered=False)
    tillage = materialize(watershed_tillage(_tillage(spark, tables_dir), ordered=False))
    result = materialize(watershed_panel(cover, tillage))
    write_csv(result, output_dir(spark, "watershed_panel"))
    return result

