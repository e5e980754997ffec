"""Scores texts with a language model trained on the corpus itself.

The model is a weighted backoff automaton.  Every run of up to ``order - 1`` words
seen in training is a state (the last words read); from it lead arcs for the words
that followed it, and a failure arc to the state without its first word, down to
the root, whose arcs are single words.  A text is read once from left to right,
from the state after an end mark; each word takes its arc, or failure arcs until a
state has one, and the log-probabilities on the way add up.  Arc weights are
smoothed counts: single words by absolute discounting, with the discounted mass for
unknown words, and longer runs by a Dirichlet prior of so many pseudo-counts
(``strengths``) shaped like the state that the failure arc leads to.

The automaton grows with the corpus, so no task holds all of it.  Each chunk of
documents sends its counts to hash shards and hears back the totals of just the
runs of words that it has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm import exchange
from tilth.llm.rolling import word_hashes, word_ranges
from tilth.sources.tables import read_table

RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_TOTALS = -1  # other kinds of message are numbers of words before the last one
_END = np.uint64(0x51ED270B27B4F3CF)


class Automaton:
    """States, arcs and failure arcs for the runs of words of one chunk of texts."""

    def __init__(self, counts: list[np.ndarray], totals: np.ndarray, strengths: Sequence[float]) -> None:
        """Training counts of words, pairs and so on, and ``totals``: tokens, words, words seen once, and twice."""
        self.tokens, self.types, once, twice = (int(x) for x in totals)
        self.counts, self._strengths = counts, strengths
        discount = (once + 0.5) / (once + 2 * twice + 1)
        unknown = discount * self.types / self.tokens if self.tokens else 1.0
        self._root = np.where(counts[0] > 0, (counts[0] - discount) / max(self.tokens, 1), unknown)

    def read(self, start: int, runs: list[np.ndarray]) -> tuple[np.ndarray, float]:
        """Training counts of a text's words, and the log10 probability of the whole path.

        ``runs`` number the text's words, pairs and so on among those of the model;
        ``start`` is the end mark's number.  The state before a word is known from the
        text alone, so all steps are taken at once.
        """
        weight = self._root[runs[0]]
        states = np.concatenate([[start], runs[0]])
        for before, strength in enumerate(self._strengths, 1):
            here, held = self.counts[before][runs[before]], self.counts[before - 1][states[:-1]]
            # Without an arc this is the failure arc's weight times that of the arc it leads to.
            weight[before - 1 :] = (here + strength * weight[before - 1 :]) / (held + strength)
            states = runs[before]
        return self.counts[0][runs[0]], float(np.log10(weight).sum())


def _tokens(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text, lower=True), _END)


def _runs(tokens: np.ndarray, before: int) -> np.ndarray:
    """Every token with the ``before`` tokens ahead of it; an end mark stands ahead of the text."""
    return word_ranges(np.concatenate([[_END], tokens])).windows(before + 1) if before else tokens


def _is_held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % folds == fold


def _counted(parts: list[np.ndarray], learn: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different items of all parts, how often each is in those to learn from, and every item's number."""
    items, known = np.concatenate(parts), np.repeat(learn, [len(p) for p in parts])
    if not len(items):
        return items, np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(items)
    new = np.concatenate([[True], items[order][1:] != items[order][:-1]])
    numbers = np.empty(len(items), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return items[order][new], np.add.reduceat(known[order].astype(np.int64), np.flatnonzero(new)), numbers


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed counts of each different key, and every key's number among them."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new)) if len(keys) else np.zeros(0, np.int64), number


def score_texts(
    docs: DataFrame,
    strengths: Sequence[float] = (200.0,),
    folds: int = 7,
    fold: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = exchange.CHUNK_BYTES,
) -> DataFrame:
    """One row per document: token counts, a single-word score and the model's score.

    There is one strength for each word of context: ``(200.0,)`` weighs pairs of words,
    ``(200.0, 10.0)`` triples too, which fit texts better and move more data.

    Documents whose CRC-32 of the id (as text) falls into ``fold`` are scored but not
    learned from.  A null text is empty and has only its end mark; a null id counts as
    the empty text.  Rows that share an id are separate documents.
    """
    chunks = exchange.chunk_count(docs, text_col, chunk_bytes)
    parts = exchange.chunked(docs, id_col, text_col, chunks)

    def counted(rows: list[tuple[int | None, bytes]]):
        tokens = [_tokens(text) for _, text in rows]
        learn = [not _is_held_out(doc_id, folds, fold) for doc_id, _ in rows]
        marks, none = [np.array([_END])], [False]  # the first state is always needed
        longer = [_counted([_runs(t, before) for t in tokens], learn) for before in range(1, len(strengths) + 1)]
        return tokens, learn, [_counted(tokens + marks, learn + none), *longer]

    def count(chunk: pa.Table) -> pa.Table:
        me, (_, _, found) = chunk["chunk"][0].as_py(), counted(list(exchange.documents(chunk)))
        return exchange.both([exchange.messages(me, exchange.shard_of(keys, chunks), chunks, keys, counts.astype(np.uint32), kind) for kind, (keys, counts, _) in enumerate(found)])

    def sizes(asked: pa.Table) -> pa.Table:
        """A shard's part of the totals."""
        keys, counts, _, _ = exchange.unpack(exchange.of_kind(asked, 0), np.uint64, np.uint32)
        sums = _sums(keys, counts)[0]
        return pa.table([[int(x)] for x in (sums.sum(), (sums > 0).sum(), (sums == 1).sum(), (sums == 2).sum())], names=["tokens", "types", "once", "twice"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One message with the totals for every chunk."""
        for batch in batches:
            for row in batch.to_pylist():
                packed = np.array([x or 0 for x in row.values()], np.int64)
                for at in range(0, chunks, 1 << 12):
                    to = np.repeat(np.arange(at, min(at + (1 << 12), chunks)), 4)
                    yield from exchange.messages(-1, to, chunks, np.resize(packed, len(to)), kind=_TOTALS).to_batches()

    def add_up(asked: pa.Table) -> pa.Table:
        """Sends each chunk what others add to its own counts, in the order asked."""
        me, out = asked["target"][0].as_py(), []
        for kind in range(len(strengths) + 1):
            keys, counts, which, origins = exchange.unpack(exchange.of_kind(asked, kind), np.uint64, np.uint32)
            sums, number = _sums(keys, counts)
            # Mostly zeros, as most runs of words occur in one chunk only; they shrink to little in the shuffle.
            out.append(exchange.messages(me, np.array(origins, np.int32)[which], chunks, sums[number] - counts, kind=kind))
        return exchange.both(out)

    def read(chunk: pa.Table, heard: pa.Table) -> pa.Table:
        rows = list(exchange.documents(chunk)) if chunk.num_rows else []
        out = []
        if rows:
            tokens, learn, found = counted(rows)
            for kind, (keys, counts, _) in enumerate(found):
                others = exchange.unpack(exchange.of_kind(heard, kind).sort_by("origin"), np.int64)[0]
                counts[np.argsort(exchange.shard_of(keys, chunks), kind="stable")] += others
            sums = exchange.unpack(exchange.of_kind(heard, _TOTALS), np.int64)[0]
            model = Automaton([counts for _, counts, _ in found], sums, strengths)
            start, at = int(found[0][2][-1]), [0] * len(found)
            scale = np.log10(model.tokens + model.types + 1)
            for (doc_id, _), own, learned in zip(rows, tokens, learn, strict=True):
                # A text has one pair for each token, one triple less, and so on.
                ends = [a + max(len(own) + min(1 - before, 0), 0) for before, a in enumerate(at)]
                counts, score = model.read(start, [numbers[a:z] for (_, _, numbers), a, z in zip(found, at, ends, strict=True)])
                at = ends
                base = float(np.log10(counts + 1.0).sum() - len(own) * scale)
                out.append((doc_id, not learned, len(own), int((counts > 0).sum()), model.tokens, base, score))
        columns = list(zip(*out, strict=True)) if out else [[]] * 7
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = [x.split()[0] for x in RESULT.split(", ")]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    asked = exchange.ask(parts, count)
    totals = asked.groupBy("target").applyInArrow(sizes, "tokens long, types long, once long, twice long")
    totals = totals.agg(*(F.sum(name).alias(name) for name in totals.columns)).mapInArrow(spread, exchange.MESSAGE)
    return exchange.hear(parts, exchange.answer(asked, add_up).union(totals), read, RESULT)


def text_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"))
