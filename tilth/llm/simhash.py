"""Groups near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of the XXH64 hashes of a text's word
shingles, set where more than half of the hashes have it.  Documents are linked
if their fingerprints differ in at most ``max_bits`` bits, and groups are the
connected components of these links.

Links are found by multi-index hashing.  Fingerprints are cut into segments, and
each segment has a table of its values.  Two fingerprints that are near each other
are very near in at least one segment, so each fingerprint looks up the ball of
radius one (or zero) around each of its segments, and the distance over all bits
is computed for whatever it meets there.

Thousands of near copies can share a segment, and comparing them all would take
time that grows with their square.  Slots that more than ``crowd`` fingerprints look
up are therefore left out, and their fingerprints are linked through balls around
the whole fingerprint, where only a bounded number can meet.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tilth.llm.components import components, settle
from tilth.llm.rolling import word_bounds
from tilth.sources.tables import read_table

MAX_BITS = 2
_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's lower-cased (A-Z) word shingles; zero without words."""
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    starts, ends = word_bounds(np.frombuffer(text, np.uint8))
    last = max(len(starts) - shingle, 0)
    cuts = zip(starts[: last + 1].tolist(), ends[min(shingle, len(ends)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(text[a:b], _SEED) for a, b in cuts), np.uint64, last + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) for every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(x or b"", shingle) for x in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """First bit, end and radius of each segment.

    Fingerprints that are farther apart than the radius in every segment differ in
    more than ``max_bits`` bits, as the radii plus one add up to more than that.
    """
    count = max(2, (max_bits + 2) // 2)
    edges = [64 * i // count for i in range(count + 1)]
    return [(edges[i], edges[i + 1], int(i < max_bits + 1 - count)) for i in range(count)]


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _segment_value(first: int, end: int) -> Column:
    mask = (1 << end) - (1 << first)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _slots(segment: int, first: int, end: int, radius: int) -> Column:
    """The slots that a fingerprint looks up in the table of one segment."""
    value = _segment_value(first, end)
    # Of two values that differ in one bit, the one without it looks the other up.
    near = F.transform(F.sequence(F.lit(first), F.lit(end - 1)), lambda place: value.bitwiseOR(_bit(place)))
    slots = F.array_distinct(F.concat(F.array(value), near)) if radius else F.array(value)
    return F.transform(slots, lambda slot: F.struct(F.lit(segment).alias("segment"), slot.alias("slot")))


def _whole_ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits, by their balls of half that radius.

    At most a ball's worth of fingerprints meets at a key: 65 for two bits, 2081 for four.
    """
    shell = prints.select("fingerprint", F.col("fingerprint").alias("key"), F.lit(0).alias("flips"), F.lit(0).alias("next"))
    ball = shell
    for flips in range(1, (max_bits + 1) // 2 + 1):
        shell = shell.where("next < 64").select("fingerprint", "key", F.explode(F.sequence("next", F.lit(63))).alias("place"))
        shell = shell.select("fingerprint", F.col("key").bitwiseXOR(_bit(F.col("place"))).alias("key"), F.lit(flips).alias("flips"), (F.col("place") + 1).alias("next"))
        ball = ball.union(shell)
    # Whatever meets a fingerprint of the inner half is within reach of it.
    inner = F.min(F.when(F.col("flips") <= max_bits // 2, F.col("fingerprint")))
    met = ball.groupBy("key").agg(inner.alias("a"), F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select("a", F.explode("all").alias("b")).where("a <> b")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowd: int = 256) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints within ``max_bits`` bits."""
    parts = segments(max_bits)
    own = F.array(*(F.struct(F.lit(i).alias("segment"), _segment_value(first, end).alias("slot")) for i, (first, end, _) in enumerate(parts)))
    table = distinct.select(F.col("fingerprint").alias("b"), F.inline(own))
    balls = [_slots(i, first, end, radius) for i, (first, end, radius) in enumerate(parts)]
    lookups = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.concat(*balls)))

    crowded = settle(lookups.groupBy("segment", "slot").count().where(F.col("count") > crowd).select("segment", "slot"))
    met = lookups.join(table.join(crowded, ["segment", "slot"], "left_anti"), ["segment", "slot"])
    near = met.where("a <> b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")
    rest = lookups.join(crowded, ["segment", "slot"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return near.union(_whole_ball_links(rest, max_bits)).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, crowd: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row, repeated rows included.

    ``component_id`` is the smallest id in the document's group, its own if nothing
    is near.  Null and blank texts have fingerprint zero and are grouped like any
    other.  A null id never names a group, unless no row of the group has an id.
    """
    rows = settle(fingerprints(docs, shingle, id_col, text_col))
    # A set number of partitions: each fingerprint grows into many lookups, so small ones must not be merged.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = settle(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).repartition(tasks, "fingerprint"))
    roots = components(fingerprint_links(distinct, max_bits, crowd))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    named = named.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = named.join(names, "root").select("fingerprint", "component_id")
    return rows.join(of_print, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Of several rows with that id one stays.  Rows without an id cannot be named as
    copies and stay.
    """
    groups = settle(simhash_groups(docs, shingle, max_bits, id_col=id_col, text_col=text_col).where(F.col("doc_id").isNotNull()))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(id_col)).count().where("count > 1").select(id_col)
    once = docs.join(copies.union(repeated), id_col, "left_anti").select(docs.columns)
    return once.union(docs.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col]))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
