"""Removes passages that already occurred earlier in the corpus.

A word goes if a window of ``window`` consecutive words covers it whose words
also start earlier: in a document with a smaller id, or earlier in the same
document.  Windows are judged on the input, not on what is left.

Hashing every window of every text would move more data than the text.  So
only short anchors at the positions of a difference cover are compared: the
offsets {0, 1, 3, 9} modulo 13 have every difference, so two equal windows,
wherever they start, both have an anchor at the same distance from their start.
Where an anchor occurs in two places, the match is extended: the full windows
around it are compared, and a window stays where it occurs first.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilth.llm import exchange
from tilth.llm.rolling import word_hashes, word_ranges
from tilth.sources.tables import read_table

#: Perfect difference covers: modulus and offsets.
COVERS = {21: (0, 1, 4, 14, 16), 13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
_LAST = np.iinfo(np.int64).max


def _cover(window: int) -> tuple[int, np.ndarray]:
    """The widest cover that leaves anchors of at least two fifths of the window."""
    modulus = next(m for m in COVERS if window - m + 1 >= max(1, 2 * window // 5))
    return modulus, np.array(COVERS[modulus])


def _anchor_places(n_words: int, width: int, modulus: int, offsets: np.ndarray) -> np.ndarray:
    places = (np.arange(0, n_words + modulus, modulus)[:, None] + offsets).ravel()
    return places[places <= n_words - width]


def substring_dedup(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """One row per document: word counts, the kept text and its SHA-256.

    A null text has no words.  Null ids come after all others.  Rows that share
    an id are separate documents, in the order of their texts, so the second of
    two equal rows loses its repeated windows.  Other columns are ignored.
    """
    modulus, offsets = _cover(window)
    width = window - modulus + 1
    chunks = exchange.chunk_count(docs, text_col, chunk_bytes)
    parts = exchange.chunked(docs, id_col, text_col, chunks)

    def anchors(chunk: pa.Table) -> pa.Table:
        found = []
        for _, text in exchange.documents(chunk):
            words = word_hashes(text)
            if len(words) >= window:
                found.append(word_ranges(words).windows(width)[_anchor_places(len(words), width, modulus, offsets)])
        if not found:
            return exchange.no_messages()
        keys = np.unique(np.concatenate(found))
        return exchange.messages(chunk["chunk"][0].as_py(), exchange.shard_of(keys, chunks), chunks, keys)

    def shared_anchors(asked: pa.Table) -> pa.Table:
        """Tells each chunk which of its anchors other chunks have too."""
        keys, _, which, origins = exchange.unpack(asked, np.uint64)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        own = np.array(origins, np.int32)[which]
        return exchange.messages(asked["target"][0].as_py(), own[shared], chunks, keys[shared])

    def windows_at_shared_anchors(chunk: pa.Table, heard: pa.Table) -> pa.Table:
        shared = exchange.unpack(heard, np.uint64)[0]
        if not len(shared) or not chunk.num_rows:
            return exchange.no_messages()
        shared.sort()
        found, firsts = [], []
        for doc_id, text in exchange.documents(chunk):
            words = word_hashes(text)
            if len(words) < window:
                continue
            ranges = word_ranges(words)
            places = _anchor_places(len(words), width, modulus, offsets)
            at = places[_isin_sorted(ranges.windows(width)[places], shared)]
            if not len(at):
                continue
            n = len(words) - window + 1
            reach = np.zeros(n + 1, np.int32)
            np.add.at(reach, np.maximum(at - modulus + 1, 0), 1)
            np.add.at(reach, np.minimum(at + 1, n), -1)
            starts = np.flatnonzero(np.cumsum(reach[:-1]))
            found.append(ranges.windows(window)[starts])
            firsts.append(np.full(len(starts), _LAST if doc_id is None else doc_id))
        if not found:
            return exchange.no_messages()
        keys, first = np.unique(np.concatenate(found), return_index=True)
        return exchange.messages(chunk["chunk"][0].as_py(), exchange.shard_of(keys, chunks), chunks, keys, np.concatenate(firsts)[first])

    def earlier_elsewhere(asked: pa.Table) -> pa.Table:
        """Tells each chunk which of its windows start earlier in another chunk."""
        keys, firsts, which, origins = exchange.unpack(asked, np.uint64, np.int64)
        order = np.lexsort((firsts, keys))
        later = np.zeros(len(keys), bool)
        later[order[1:]] = keys[order][1:] == keys[order][:-1]
        own = np.array(origins, np.int32)[which]
        return exchange.messages(asked["target"][0].as_py(), own[later], chunks, keys[later])

    def remove(chunk: pa.Table, heard: pa.Table) -> pa.Table:
        later = np.sort(exchange.unpack(heard, np.uint64)[0])
        rows = list(exchange.documents(chunk)) if chunk.num_rows else []
        hashes = [word_ranges(word_hashes(text)).windows(window) for _, text in rows]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        repeated = np.ones(len(every), bool)
        repeated[np.unique(every, return_index=True)[1]] = False
        repeated |= _isin_sorted(every, later)
        out, at = [], 0
        for (doc_id, text), own in zip(rows, hashes, strict=True):
            words = text.split()
            starts = np.flatnonzero(repeated[at : at + len(own)])
            at += len(own)
            removed = 0
            if len(starts):
                cover = np.zeros(len(words) + 1, np.int32)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + window, -1)
                keep = np.cumsum(cover[:-1]) == 0
                removed = len(words) - int(keep.sum())
                kept = b" ".join(compress(words, keep.tolist()))
            else:
                kept = b" ".join(words)
            out.append((doc_id, len(words), removed, kept.decode(), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    shared = exchange.answer(exchange.ask(parts, anchors), shared_anchors)
    later = exchange.answer(exchange.hear(parts, shared, windows_at_shared_anchors), earlier_elsewhere)
    return exchange.hear(parts, later, remove, RESULT)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == values


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    return substring_dedup(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
