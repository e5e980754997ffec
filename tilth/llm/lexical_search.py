"""Ranks all documents for each query by the words that they share.

A document is a sparse vector of damped word counts, a query one of word weights, and
the score their inner product in whole numbers.  Only words of the queries matter, so
one pass over the texts keeps just those of each document.  Every task then builds ball
trees over its documents (see :mod:`tilth.llm.ball_tree`), opens the leaves that may
still reach a query's best list, and scores them exactly.  The best lists of all tasks
are merged by Spark.

Queries are taken in blocks of ``block`` items, so what the tasks carry stays bounded.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.llm.ball_tree import BallTree, Rows
from tilth.llm.rolling import texts, word_bounds, word_hashes
from tilth.session import shared_dir
from tilth.sources.tables import read_table

_PIECE = 1 << 20
_TREE_ROWS = 8192
_NO_ID = (1 << 63) - 1


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte that end between words."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end < len(text) and (text[end] >= 128 or chr(text[end]).isalnum()):
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def _counted(group: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and text number, word number and count for each of the ``known`` words (sorted hashes) in it."""
    sizes, found = np.zeros(len(group), np.int64), []
    joined = b"\n".join(group)
    firsts = np.cumsum([0] + [len(t) + 1 for t in group[:-1]])
    at = 0
    for piece in _pieces(joined):
        starts, _ = word_bounds(np.frombuffer(piece, np.uint8), signs=True)
        words = word_hashes(piece, lower=True, signs=True)
        text = np.searchsorted(firsts, starts + at, "right") - 1
        sizes += np.bincount(text, minlength=len(group))
        number = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = known[number] == words
        found.append(text[hit] * len(known) + number[hit])
        at += len(piece)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return sizes, keys // len(known), keys % len(known), counts


def _groups(column) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about a megabyte, each with the number of its first."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts(column)):
        group.append(text)
        size += len(text)
        if size >= _PIECE:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))


def _matching(docs: DataFrame, known: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, size, terms, counts`` of the documents with any word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in _groups(batch["text"]):
                sizes, text, terms, counts = _counted(group, known)
                cuts = np.searchsorted(text, np.arange(len(group) + 1))
                columns = [batch["doc_id"].slice(first, len(group)), pa.array(sizes), _lists(cuts, terms), _lists(cuts, counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "terms", "counts"]).filter(pa.array(sizes > 0))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>")


def _document_counts(matching: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the words; one row per task and word is added up by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

    held = np.zeros(terms, np.int64)
    for row in matching.mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        held[row.term] = row.held
    return held


def _search_block(matching: DataFrame, queries: list[np.ndarray], terms: int, top: int) -> DataFrame:
    """``query, doc_id, score``: the best of each task for queries given as word numbers."""
    total = matching.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    held = _document_counts(matching, terms)
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    # With both sides scaled by the root of the weight, common words hardly widen a ball.
    scale = np.sqrt(weights)
    flat = np.concatenate(queries)
    asked = Rows(np.cumsum([0] + [len(q) for q in queries]), flat, scale[flat])

    def damped(batch: pa.RecordBatch) -> tuple[np.ndarray, Rows]:
        """Ids and vectors of the documents with any word of the queries that has a weight."""
        cuts, words = batch["terms"].offsets.to_numpy(), batch["terms"].flatten().to_numpy()
        cuts = (cuts - cuts[0]).astype(np.int64)
        counts, kinds = batch["counts"].flatten().to_numpy().astype(np.int64), np.unique(batch["size"].to_numpy(), return_inverse=True)
        length = np.array([50 + 50 * int(n) * total.docs // total.words for n in kinds[0]], np.int64)[kinds[1]]
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(cuts)))
        some = np.flatnonzero(np.diff(cuts))
        return batch["doc_id"].fill_null(_NO_ID).to_numpy()[some], Rows(cuts, words, values).take(some)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]  # heaps of (score, -doc_id)
        for whole in batches:
            for at in range(0, whole.num_rows, _TREE_ROWS):
                ids, rows = damped(whole.slice(at, _TREE_ROWS))
                if not len(ids):
                    continue
                tree = BallTree(rows, scale, asked)
                for number, query in enumerate(queries):
                    own, weight = best[number], np.zeros(terms, np.int64)
                    weight[query] = weights[query]
                    for members in tree.leaves(number, lambda own=own: own[0][0] if len(own) == top else 1):
                        scores = rows.take(members).dot(weight)
                        for score, doc_id in zip(scores.tolist(), ids[members].tolist(), strict=True):
                            if len(own) < top and score > 0:
                                heapq.heappush(own, (score, -doc_id))
                            elif score > 0 and (score, -doc_id) > own[0]:
                                heapq.heapreplace(own, (score, -doc_id))
        found = [(number, None if -minus == _NO_ID else -minus, score) for number, own in enumerate(best) for score, minus in own]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["query", "doc_id", "score"])

    return matching.mapInArrow(search, "query int, doc_id long, score long")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    block: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item, best first.

    Words are runs of letters and digits; only A-Z lose their case.  Equal scores go by
    document id, null ids last.  A null or empty text has no words: such documents never
    appear and such items have no rows.  Repeated documents are ranked each by itself;
    repeated rows of items count once, and an id with several texts has a ranking for each.
    """
    shared_dir(docs.sparkSession)  # names a checkpoint folder where the session has none
    rows = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text")).dropna(subset=["text"]).distinct()
    asked = ((r.item_id, np.unique(word_hashes(bytes(r.text), lower=True, signs=True))) for r in rows.toLocalIterator())
    asked = (item for item in asked if len(item[1]))
    kind, parts = items.schema[item_col].dataType.simpleString(), []
    while part := list(itertools.islice(asked, block)):
        known = np.unique(np.concatenate([words for _, words in part]))
        # Texts are read once a block; counting and searching take the words kept here.
        matching = _matching(docs, known, id_col, text_col).checkpoint()
        found = _search_block(matching, [np.searchsorted(known, words) for _, words in part], len(known), top)
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(part)], f"query int, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        parts.append(ranked.join(F.broadcast(names), "query").select(F.col("item_id").alias(item_col), "rank", "doc_id", "score"))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"{item_col} {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, parts)


def benchmark_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest in wording to each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
