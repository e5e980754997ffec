"""Removes every byte of a long string that occurs more than once in the corpus.

A byte goes if a string of ``length`` bytes covers it that also starts anywhere
else, in the same document or another; no copy is spared.  Strings are judged
on the input, not on what is left.

Each window of ``length`` bytes belongs to the piece of ``length / 2`` bytes
inside it whose hash is smallest (the leftmost, if several are).  Equal windows
belong to equal pieces, so neighbouring windows of one piece travel together as
a fragment, and only fragments with an equal piece need comparing:

* a fragment whose whole text occurs again is repeated as a whole;
* the others of a shared piece are compared by a Burrows-Wheeler transform of
  their texts (see ``suffixes``), which finds every string of ``length`` bytes
  that starts twice;
* where one piece has more than ``crowd`` different fragments, such as a long
  notice that many documents continue in their own way, their windows are
  compared by hash instead, spread over all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilth.llm import exchange
from tilth.llm.rolling import byte_ranges
from tilth.llm.suffixes import repeated_starts
from tilth.sources.tables import read_table

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"

_FRAGMENT = np.dtype([("piece", "u8"), ("content", "u8"), ("number", "i4")])
_RUN = np.dtype([("number", "i4"), ("first", "i4"), ("last", "i4")])
_SENT = np.dtype([("piece", "u8"), ("number", "i4"), ("size", "i4")])
_WHOLE, _SEND_TEXT, _SEND_HASHES = 1, 2, 4
_VERDICTS, _RUNS, _HASHES, _TEXTS = 0, 1, 2, 3
#: Bytes compared in one transform; bounds the memory of a task.
_BLOCK = 1 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class _Fragments:
    """The windows of one text, grouped by the piece that each belongs to."""

    def __init__(self, text: bytes, length: int) -> None:
        self.text, self.data = text, np.frombuffer(text, np.uint8)
        self.first = self.last = self.piece = np.zeros(0, np.int64)
        if len(text) < length:
            return
        piece = length // 2
        self.ranges = byte_ranges(self.data)
        hashes = self.ranges.windows(piece)
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        owner = _sliding_min(ranked, length - piece + 1) & np.uint64(0xFFFFFFFF)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        self.first = np.concatenate([[0], cuts])
        self.last = np.concatenate([cuts, [len(owner)]]) - 1
        self.piece = hashes[owner[self.first].astype(np.int64)]

    def contents(self, length: int) -> np.ndarray:
        return self.ranges(self.first, self.last + length) if len(self.first) else np.zeros(0, np.uint64)


class _Different:
    """The different fragments of a chunk: ``first`` of each, its ``copies``, and every fragment's ``number`` among them."""

    def __init__(self, texts: list[_Fragments], length: int) -> None:
        piece = np.concatenate([np.zeros(0, np.uint64), *(t.piece.astype(np.uint64) for t in texts)])
        content = np.concatenate([np.zeros(0, np.uint64), *(t.contents(length) for t in texts)])
        order = np.lexsort((content, piece))
        new = np.ones(len(order), bool)
        new[1:] = (piece[order][1:] != piece[order][:-1]) | (content[order][1:] != content[order][:-1])
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        self.first, self.copies = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
        self.sent = np.zeros(len(self.first), _FRAGMENT)
        self.sent["piece"], self.sent["content"], self.sent["number"] = piece[self.first], content[self.first], np.arange(len(self.first))


def _judge_fragments(sent: np.ndarray, held: np.ndarray, crowd: int) -> np.ndarray:
    """What each fragment's chunk has to know or do, from all fragments of the same pieces and how often a chunk holds each."""
    verdict = np.zeros(len(sent), np.uint8)
    if not len(sent):
        return verdict
    order = np.lexsort((sent["content"], sent["piece"]))
    piece, content = sent["piece"][order], sent["content"][order]
    new_piece = np.concatenate([[True], piece[1:] != piece[:-1]])
    new_text = new_piece | np.concatenate([[True], content[1:] != content[:-1]])
    of_piece, of_text = np.cumsum(new_piece) - 1, np.cumsum(new_text) - 1
    copies = np.bincount(of_text, weights=held[order])[of_text]
    different = np.bincount(of_piece, weights=new_text)[of_piece]
    found = np.where(copies > 1, _WHOLE, 0)
    found |= np.where(new_text & (different > 1), np.where(different > crowd, _SEND_HASHES, _SEND_TEXT), 0)
    found |= np.where(different > crowd, _SEND_HASHES, 0)
    verdict[order] = found
    return verdict


def _repeated_runs(sent: np.ndarray, origins: np.ndarray, texts: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows that start twice among these fragments, and whose they are."""
    ends = np.cumsum(sent["size"], dtype=np.int64)
    begins = ends - sent["size"]
    order = np.argsort(sent["piece"], kind="stable")
    runs, owners = [], []
    at = 0
    while at < len(order):
        size, stop = 0, at
        while stop < len(order) and (size < _BLOCK or sent["piece"][order[stop]] == sent["piece"][order[stop - 1]]):
            size += int(sent["size"][order[stop]]) + 1
            stop += 1
        block = order[at:stop]
        at = stop
        # 0xFF is no part of UTF-8, so a string without it lies within one fragment.
        joined = np.frombuffer(b"".join(texts[begins[i] : ends[i]] + b"\xff" for i in block), np.uint8)
        twice = repeated_starts(joined, length)
        offset = 0
        for i in block:
            windows = int(sent["size"][i]) - length + 1
            edges = np.flatnonzero(np.diff(np.concatenate([[0], twice[offset : offset + windows].view(np.int8), [0]])))
            for first, after in zip(edges[::2], edges[1::2], strict=True):
                runs.append((sent["number"][i], first, after - 1))
                owners.append(origins[i])
            offset += int(sent["size"][i]) + 1
    return np.array(runs, _RUN), np.array(owners, np.int32)


def suffix_dedup(docs: DataFrame, length: int = 400, crowd: int = 500, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """One row per document: byte counts, removed runs, the bytes kept and their SHA-256.

    A null text is empty.  Rows that share an id are separate documents, so equal
    rows remove each other's long strings.  Other columns are ignored.  ``kept`` is
    binary because a removed string may end inside a character.
    """
    chunks = exchange.chunk_count(docs, text_col, chunk_bytes)
    parts = exchange.chunked(docs, id_col, text_col, chunks)

    def fragments(chunk: pa.Table) -> pa.Table:
        # A passage that many documents share costs a record for each chunk, not for each document.
        own = _Different([_Fragments(text, length) for _, text in exchange.documents(chunk)], length)
        targets = exchange.shard_of(own.sent["piece"], chunks)
        return exchange.messages(chunk["chunk"][0].as_py(), targets, chunks, own.sent, np.minimum(own.copies, 2).astype(np.uint8))

    def judge(asked: pa.Table) -> pa.Table:
        sent, held, which, origins = exchange.unpack(asked, _FRAGMENT)
        verdict = _judge_fragments(sent, held, crowd)
        told = verdict > 0
        own = np.array(origins, np.int32)[which]
        return exchange.messages(asked["target"][0].as_py(), own[told], chunks, sent["number"][told], verdict[told], _VERDICTS)

    def verdicts(heard: pa.Table, count: int) -> np.ndarray:
        numbers, told, _, _ = exchange.unpack(exchange.of_kind(heard, _VERDICTS), np.int32, np.uint8)
        verdict = np.zeros(count, np.uint8)
        verdict[numbers] = told
        return verdict

    def send(chunk: pa.Table, heard: pa.Table) -> pa.Table:
        if not heard.num_rows or not chunk.num_rows:
            return exchange.no_messages()
        texts = [_Fragments(text, length) for _, text in exchange.documents(chunk)]
        different = _Different(texts, length)
        verdict = np.zeros(len(different.number), np.uint8)  # of the first of equal fragments
        verdict[different.first] = verdicts(heard, len(different.first))
        at, sent, bodies, hashes = 0, [], [], []
        for own in texts:
            mine = verdict[at : at + len(own.first)]
            for i in np.flatnonzero(mine & _SEND_TEXT):
                body = own.text[own.first[i] : own.last[i] + length]
                sent.append((own.piece[i], different.number[at + i], len(body)))
                bodies.append(body)
            for i in np.flatnonzero(mine & _SEND_HASHES):
                starts = np.arange(own.first[i], own.last[i] + 1)
                hashes.append(own.ranges(starts, starts + length))
            at += len(own.first)
        me, out = chunk["chunk"][0].as_py(), []
        if sent:
            keys = np.array(sent, _SENT)
            targets = exchange.shard_of(keys["piece"], chunks)
            cuts = np.array([b"", *bodies], object)[1:]
            order = np.argsort(targets, kind="stable")
            table = exchange.messages(me, targets, chunks, keys, kind=_TEXTS)
            edges = np.searchsorted(targets[order], np.arange(chunks + 1))
            values = [b"".join(cuts[order[edges[t] : edges[t + 1]]]) for t in table["target"].to_pylist()]
            out.append(table.set_column(4, "values", pa.array(values, pa.binary())))
        if hashes:
            keys, copies = np.unique(np.concatenate(hashes), return_counts=True)
            out.append(exchange.messages(me, exchange.shard_of(keys, chunks), chunks, keys, np.minimum(copies, 2).astype(np.uint8), _HASHES))
        return exchange.both(out)

    def compare(asked: pa.Table) -> pa.Table:
        me, out = asked["target"][0].as_py(), []
        texts = exchange.of_kind(asked, _TEXTS)
        if texts.num_rows:
            sent, _, which, origins = exchange.unpack(texts.set_column(4, "values", pa.array([b""] * texts.num_rows, pa.binary())), _SENT)
            runs, owners = _repeated_runs(sent, np.array(origins, np.int32)[which], b"".join(texts["values"].to_pylist()), length)
            out.append(exchange.messages(me, owners, chunks, runs, kind=_RUNS))
        hashed = exchange.of_kind(asked, _HASHES)
        if hashed.num_rows:
            keys, copies, which, origins = exchange.unpack(hashed, np.uint64)
            distinct, where = np.unique(keys, return_inverse=True)
            twice = np.bincount(where, weights=copies, minlength=len(distinct))[where] > 1
            out.append(exchange.messages(me, np.array(origins, np.int32)[which][twice], chunks, keys[twice], kind=_HASHES))
        return exchange.both(out)

    def remove(chunk: pa.Table, heard: pa.Table) -> pa.Table:
        rows = list(exchange.documents(chunk)) if chunk.num_rows else []
        texts = [_Fragments(text, length) for _, text in rows]
        different = _Different(texts, length)
        verdict = verdicts(heard, len(different.first))[different.number]
        runs = exchange.unpack(exchange.of_kind(heard, _RUNS), _RUN)[0].copy()
        runs["number"] = different.first[runs["number"]]  # of equal fragments all windows go anyway
        runs = np.sort(runs, order="number")
        hashes = exchange.unpack(exchange.of_kind(heard, _HASHES), np.uint64)[0]
        out, at = [], 0
        for (doc_id, text), own in zip(rows, texts, strict=True):
            mine = verdict[at : at + len(own.first)]
            firsts, lasts = [own.first[(mine & _WHOLE) > 0]], [own.last[(mine & _WHOLE) > 0]]
            found = runs[slice(*np.searchsorted(runs["number"], [at, at + len(own.first)]))]
            begin = own.first[found["number"] - at] if len(found) else np.zeros(0, np.int64)
            firsts.append(begin + found["first"])
            lasts.append(begin + found["last"])
            for i in np.flatnonzero(((mine & _SEND_HASHES) > 0) & ((mine & _WHOLE) == 0)):
                starts = np.arange(own.first[i], own.last[i] + 1)
                starts = starts[np.isin(own.ranges(starts, starts + length), hashes)]
                firsts.append(starts)
                lasts.append(starts)
            at += len(own.first)
            cover = np.zeros(len(text) + 2, np.int64)
            np.add.at(cover, np.concatenate(firsts).astype(np.int64) + 1, 1)
            np.add.at(cover, np.concatenate(lasts).astype(np.int64) + length + 1, -1)
            gone = np.cumsum(cover)[: len(text) + 1] > 0
            kept = own.data[~gone[1:]].tobytes()
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((doc_id, len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) if out else [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    judged = exchange.answer(exchange.ask(parts, fragments), judge)
    compared = exchange.answer(exchange.hear(parts, judged, send), compare)
    return exchange.hear(parts, judged.union(compared), remove, RESULT)


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return suffix_dedup(read_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
