"""Finds secrets in texts: by their form, and by how hard they are to guess.

Three forms are always secrets: values assigned to credential names, cloud access
keys, and long runs of lower-case hex digits.  Beyond them, values in any other
credential context (``pwd: ...``, ``passphrase is ...``, ``user:...@host``) are
secrets if they would take at least ``10 ** min_cost`` guesses (see
``guess_cost``), so placeholders and plain words are left alone.  What counts as a
plain word comes from the corpus: the more documents hold a word outside of any
credential context, the earlier it is tried.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.guess_cost import LONGEST_WORD, RANKS, guess_cost
from tilth.sources.tables import read_table

RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|credentials?|private_?key|access_?key|auth)\b[\"']?\s{0,9}(?:[:=]|(\bis\b))\s{0,9}[\"']?([^\s\"'<>]{6,})"
    r"|\b(bearer)\s{1,9}([^\s\"'<>]{6,})"
    r"|://[^\s/:@]{1,64}:([^\s/@]{6,})@",
    re.I | re.A,
)
#: Any context holds one of these, which is quicker to look for.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "://")
_ENDS = ".,;:!?)"


def _bare(word: str) -> str:
    return word.strip(_ENDS)


def _plain_words(text: str, values: list[tuple[int, int]]) -> set[str]:
    """Words of the text, which are easy to guess; ``values`` would be known by themselves and are left out."""
    starts, ends = [0, *(end for _, end in values)], [*(start for start, _ in values), len(text)]
    rest = " ".join(text[a:b] for a, b in zip(starts, ends, strict=True))
    return {w.lower() for w in map(_bare, rest.split()) if w.isalpha() and len(w) > 2}


def common_words(docs: DataFrame, least_share: float = 1e-4, least_docs: int = 3, text_col: str = "text") -> dict[str, int]:
    """Words of the corpus with their ranks, after those that people put into passwords.

    A word counts if at least ``least_docs`` documents and ``least_share`` of all hold
    it.  The share bounds the list at any size of the corpus: at 1/10,000 it has at most
    10,000 times as many words as a document has on average.  What follows a credential
    name is left out, so that a password in many copies of a text stays unknown.
    """
    context = r"(?i)(?:pass|pwd|secret|token|key|credential|auth|bearer)[a-z_]{0,9}[\"']?(?:\s{0,9}[:=]|\s{1,9}is\s|\s)\s{0,9}[^\s]++|://[^\s]++"
    text = F.lower(F.regexp_replace(F.col(text_col).cast("string"), context, " "))
    words = docs.select(F.explode(F.array_distinct(F.split(text, r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    frequent = counts.where(F.col("docs") >= max(least_docs, least_share * docs.count()))
    ranked = sorted(((-r.docs, r.word) for r in frequent.collect()))
    return {word: rank for rank, (_, word) in enumerate(ranked, len(RANKS) + 1)} | RANKS


def secret_spans(text: str, min_cost: float = 8.0, ranks: Mapping[str, int] = RANKS) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in order, in code points; kinds count from 0 as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in _HINTS):
        known, words = sorted(found), None
        contexts = list(_CONTEXT.finditer(text))
        for match in contexts:
            start, end = match.span(match.lastindex)
            inner = start + len(text[start:end].rstrip(_ENDS))
            if any(a <= start and inner <= b for a, _, b in known):
                continue
            if any(a <= start < b for a, _, b in known):  # a secret by its form, which ends before the value does
                found.append((start, 3, inner))
                continue
            if words is None:
                words = _plain_words(text, [m.span(m.lastindex) for m in contexts])
            value = text[start:inner]
            prose = match[1] or match[3]
            if len(value) < 6 or prose and value.isalpha() and (value[1:].islower() or value.isupper()):  # an ordinary word, as in "the password is optional"
                continue
            if guess_cost(value, words, ranks) >= min_cost:
                found.append((start, 3, start + len(value)))
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, min_cost: float = 8.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: secrets of each fixed form, their digest, and all spans.

    A null text is empty.  Repeated rows are scanned each; other columns are ignored.
    """
    ranks = common_words(docs, text_col=text_col)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secret_spans(x or "", min_cost, ranks) for x in batch.column(1).to_pylist()]
            counts = [pa.array([sum(s[1] == kind for s in own) for own in spans], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(_written([s for s in own if s[1] < 3]).encode()).hexdigest() for own in spans]
            names = [x.split()[0] for x in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(_written, spans), pa.string())], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, RESULT)


def redact_secrets(docs: DataFrame, min_cost: float = 8.0, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mark``."""
    ranks = common_words(docs, text_col=text_col)

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in secret_spans(text or "", min_cost, ranks):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if at else text

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([clean(x) for x in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(each, docs.schema)


def secret_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
