"""Packs tokenized documents into as few training sequences as possible.

Each document is its token ids and an end token.  Only documents longer than a
sequence are cut, into full sequences after a first piece that may be shorter.
The plan is made from a histogram of piece lengths (see ``packing_plan``), which
has at most one row per length however many documents there are.  Spark numbers
the pieces of each length, and each piece looks up its place by its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.llm.components import settle
from tilth.llm.packing_plan import plan_bins
from tilth.llm.tokens import load_tokenizer, tokenizer_file
from tilth.sources.tables import read_table

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_END_TOKEN = 0


def document_pieces(docs: DataFrame, size: int, tokenizer: str | None = None, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document, with their ids as little-endian 32-bit numbers if asked."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer_file(tokenizer))
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), _END_TOKEN], "<u4")
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size)
                    raw = ids[start:end].tobytes()
                    out.append((doc_id, piece, start, end - start, zlib.crc32(raw), raw if keep_ids else None))
            columns = list(zip(*out, strict=True)) if out else [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = [x.split()[0] for x in _PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, _PIECE)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: a piece's number among those of its length, from 0, without gaps.

    Pieces of one length may be most of the table, so they are numbered within
    slots of a hash and each slot starts where the ones before it end.
    """
    slots = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slotted = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    sizes = slotted.groupBy("length", "slot").count()
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    return slotted.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "slot"]).withColumn("rank", F.col("rank") + F.col("first")).drop("slot", "first")


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer: str | None = None, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its sequence and its offset there; offsets leave no gaps.

    A null text is a document of just the end token.  Rows that share an id are
    packed as separate documents.  With ``keep_ids`` the pieces carry their ids,
    ready to be written sequence by sequence.
    """
    pieces = settle(document_pieces(docs, size, tokenizer, keep_ids, id_col, text_col))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = plan_bins(counts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = int(plan["rank"].max(initial=0) + plan["count"].max(initial=0)) + 1
        keys = plan["length"] * stride + plan["rank"]
        for batch in batches:
            rank = batch["rank"].to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, batch["length"].to_numpy() * stride + rank, side="right") - 1]
            where = [pa.array(row["bin"] + rank - row["rank"]), pa.array(row["offset"])]
            names = [x.split()[0] for x in _PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *where], names=[*names, "sequence_id", "offset"])

    placed = _numbered(pieces).mapInArrow(place, f"{_PIECE}, sequence_id long, offset long")
    return placed if keep_ids else placed.drop("ids")


def packed_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
