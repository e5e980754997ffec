"""Question-and-answer exchange between chunks of documents and hash shards.

Corpus-wide questions about text pieces ("does this passage occur elsewhere?",
"how often was this word seen?") need the pieces of all documents together,
but one row per piece costs more than the text itself.  Here documents are
dealt into chunks of bounded size by a hash of their id.  A chunk asks about
each distinct piece once, in packed arrays, one row per shard of the hash
space; a shard answers each chunk in the same form.  A passage that a third of
all documents share therefore reaches its shard once per chunk, and no task
ever holds all places of a passage.

All steps are Spark's grouped and cogrouped Arrow functions over hash
partitions; the shuffled chunks are the same in each step, so Spark reuses the
exchange instead of moving the text again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20
MESSAGE = "target int, origin int, kind int, keys binary, values binary"
_FIELDS = pa.schema([("target", pa.int32()), ("origin", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])


def chunk_count(docs: DataFrame, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks for these texts: ``chunk_bytes`` of text each, and no fewer than the shuffle partitions."""
    total = docs.select(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / chunk_bytes))


def chunked(docs: DataFrame, id_col: str, text_col: str, chunks: int) -> DataFrame:
    """``chunk, doc_id, text``; rows with equal ids share a chunk."""
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)


def messages(origin: int, targets: np.ndarray, count: int, keys: np.ndarray, values: np.ndarray | None = None, kind: int = 0, all_targets: bool = False) -> pa.Table:
    """Packs parallel arrays into one row per target that gets anything (or per target)."""
    values = np.zeros(len(keys), np.uint8) if values is None else values
    order = np.argsort(targets.astype(np.uint16) if count <= 1 << 16 else targets, kind="stable")
    keys, values = keys[order], values[order]
    cuts = np.searchsorted(targets[order], np.arange(count + 1))
    to = np.arange(count) if all_targets else np.flatnonzero(np.diff(cuts))
    return pa.table(
        [
            pa.array(to, pa.int32()),
            pa.array(np.full(len(to), origin), pa.int32()),
            pa.array(np.full(len(to), kind), pa.int32()),
            pa.array([keys[cuts[t] : cuts[t + 1]].tobytes() for t in to], pa.binary()),
            pa.array([values[cuts[t] : cuts[t + 1]].tobytes() for t in to], pa.binary()),
        ],
        schema=_FIELDS,
    )


def no_messages() -> pa.Table:
    return _FIELDS.empty_table()


def of_kind(table: pa.Table, kind: int) -> pa.Table:
    return table.filter(pa.compute.equal(table["kind"], kind))


def unpack(table: pa.Table, key_type, value_type=np.uint8) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Keys, values, each item's message number and the messages' origins."""
    keys = [np.frombuffer(x, key_type) for x in table["keys"].to_pylist()]
    values = [np.frombuffer(x, value_type) for x in table["values"].to_pylist()]
    which = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(keys, key_type), join(values, value_type), which, table["origin"].to_pylist()


def ask(docs: DataFrame, question: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Runs ``question`` on each chunk of documents; it returns messages to shards."""
    return docs.groupBy("chunk").applyInArrow(question, MESSAGE)


def answer(questions: DataFrame, reply: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Runs ``reply`` on all messages of each shard; it returns messages to chunks."""
    return questions.groupBy("target").applyInArrow(reply, MESSAGE)


def hear(docs: DataFrame, answers: DataFrame, act: Callable[[pa.Table, pa.Table], pa.Table], schema: str = MESSAGE) -> DataFrame:
    """Runs ``act`` on each chunk of documents together with the answers it got."""
    return docs.groupBy("chunk").cogroup(answers.groupBy("target")).applyInArrow(act, schema)


def documents(chunk: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    """A chunk's ids and texts, by id (nulls last) and then text, whatever order they came in."""
    ids, raw = chunk["doc_id"].to_pylist(), chunk["text"].cast(pa.binary()).to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, raw[i] or b""))
    for i in order:
        yield ids[i], raw[i] or b""


def both(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts) if parts else no_messages()
