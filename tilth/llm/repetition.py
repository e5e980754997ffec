"""Quality rules for texts that repeat themselves.

A suffix array of a text's words, with the common prefixes of neighbouring
suffixes, gives its repeated substrings: each interval of suffixes that share a
prefix is one, and the deepest interval of a suffix is the longest repeat that
starts there.  The spans of all repeats of at least ``min_words`` words are
united; a text fails if they cover too much of it or if one repeat is too long.
Simple counts (characters, symbols, repeated lines and three-word runs) come
along for reports and for the length and repetition floor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.rolling import word_bounds, word_hashes
from tilth.sources.tables import read_table

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, covered_share double, longest_repeat long, kept boolean"
)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes that continue a character


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest substring from there on that occurs again."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    number = lambda keys: np.unique(keys, return_inverse=True)[1].astype(np.int32)  # all levels are kept, so they are kept small
    ranks = [number(words)]
    span = 1
    while ranks[-1].max() < n - 1:  # ranks of the substrings of 1, 2, 4, ... words
        after = np.zeros(n, np.int64)
        after[: n - span] = ranks[-1][span:] + 1
        ranks.append(number(ranks[-1].astype(np.int64) * (n + 1) + after))
        span *= 2
    suffixes = np.argsort(ranks[-1])
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks.pop(), np.int32(-1))
        same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (a < n) & (b < n)
        common[same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    deepest = np.zeros(n, np.int64)
    deepest[suffixes[1:]] = common
    deepest[suffixes[:-1]] = np.maximum(deepest[suffixes[:-1]], common)
    return deepest


def _covered(n: int, starts: np.ndarray, lengths: np.ndarray) -> int:
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def judge(text: bytes, min_words: int, max_covered: float, max_longest: float) -> tuple:
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    words = word_hashes(text)
    n = len(words)
    repeats = longest_repeats(words)
    triples = np.flatnonzero(repeats >= 3)
    n_repeat = _covered(n, triples, np.full(len(triples), 3))
    long = np.flatnonzero(repeats >= min_words)
    covered, longest = _covered(n, long, repeats[long]), int(repeats[long].max(initial=0))
    characters = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\v\f")]
    failed = n < 50 or 100 * n_repeat > 50 * n
    kept = not failed and covered <= max_covered * n and longest <= max_longest * n
    return n, int((characters[ends] - characters[starts]).sum()), int(_SYMBOL[data].sum()), len(lines) - len(set(lines)), n_repeat, failed, covered / n if n else 0.0, longest, kept


def quality_rules(docs: DataFrame, min_words: int = 10, max_covered: float = 0.3, max_longest: float = 0.2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, repeats and whether it is kept.

    ``covered_share`` and ``longest_repeat`` are judged in words.  A null or blank
    text has no words and is not kept.  Repeated rows are judged each.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RESULT.split(", ")]
        for batch in batches:
            rows = [judge(x or b"", min_words, max_covered, max_longest) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 9
            kinds = (*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, RESULT)


def keep_good(docs: DataFrame, min_words: int = 10, max_covered: float = 0.3, max_longest: float = 0.2, text_col: str = "text") -> DataFrame:
    """The rows whose text ``quality_rules`` keeps, with all their columns."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([judge(x or b"", min_words, max_covered, max_longest)[-1] for x in texts], pa.bool_()))

    return docs.mapInArrow(each, docs.schema)


def repetition_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, repeats and the verdict for every document."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
