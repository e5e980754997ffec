"""Extracts the main text of web pages with a wrapper for each host.

Pages of a host share a layout.  Their wrappers (see ``wrappers``) are merged
within tasks first, then within salted groups and last by host, so a host with a
third of all pages sends a few merged wrappers, not its pages.  What they say about
each host is written as a table first, so that Spark knows its size when it joins the
pages with it and leaves them in place where the table is small.  A page's text is all
that it says, without what is marked as menu, advert, form, comment and the like,
and without what the merged wrapper shows to be the same on all pages.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.html_tree import blocks
from tilth.llm.wrappers import align, article_blocks, boilerplate, expression, page_wrapper
from tilth.session import shared_dir
from tilth.sources.tables import read_table

_PARTIAL = "host string, salt int, wrapper string"
_SALTS = 64


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"://([^/?#]*)", 1)), F.lit(""))


def _merged(hosts: dict[tuple[str, int], list]) -> pa.Table:
    keys = list(hosts)
    return pa.table({"host": pa.array([k[0] for k in keys], pa.string()), "salt": pa.array([k[1] for k in keys], pa.int32()), "wrapper": pa.array([json.dumps(hosts[k]) for k in keys], pa.string())})


def site_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, expression, boilerplate`` for every host, from all of its pages."""

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, list] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                page = page_wrapper(blocks(html or ""))
                hosts[host] = align(hosts[host], page) if host in hosts else page
            salt = zlib.crc32(json.dumps(list(hosts.values())[:1]).encode()) % _SALTS
            yield from _merged({(host, salt): wrapper for host, wrapper in hosts.items()}).to_batches()

    def merge(group: pa.Table) -> pa.Table:
        wrapper = reduce(align, map(json.loads, group["wrapper"].to_pylist()))
        return _merged({(group["host"][0].as_py(), 0): wrapper})

    def describe(group: pa.Table) -> pa.Table:
        host, wrapper = group["host"][0].as_py(), reduce(align, map(json.loads, group["wrapper"].to_pylist()))
        return pa.table({"host": [host], "expression": [expression(wrapper)], "boilerplate": [json.dumps(boilerplate(wrapper))]})

    rows = pages.select(_host(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))
    partial = rows.mapInArrow(within_task, _PARTIAL).groupBy("host", "salt").applyInArrow(merge, _PARTIAL)
    return partial.groupBy("host").applyInArrow(describe, "host string, expression string, boilerplate string")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    A null or empty page has an empty text.  Pages without a host share one wrapper.
    Repeated rows are extracted each; other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = {x.as_py(): json.loads(x.as_py() or "{}") for x in batch["boilerplate"].unique()}
            texts = [" ".join(b.text for b in article_blocks(blocks(html or ""), sites[site])) for html, site in zip(batch["html"].to_pylist(), batch["boilerplate"].to_pylist(), strict=True)]
            lengths = pa.array([len(x) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])

    spark = pages.sparkSession
    path = f"{shared_dir(spark)}/site-wrappers-{uuid.uuid4().hex}"
    site_wrappers(pages, url_col, html_col).write.parquet(path)
    sites = spark.read.parquet(path).select("host", "boilerplate")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"), _host(url_col).alias("host"))
    return rows.join(sites, "host", "left").select("page_id", "url", "html", "boilerplate").mapInArrow(each, "page_id long, url string, text string, n_chars long")


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
