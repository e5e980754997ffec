"""Finds personal data in texts, and the terms that would still give people away.

Four kinds of identifiers are found by their form: e-mail and IP addresses, card
numbers and phone numbers.  Masking these alone is not enough where a name, a
nickname or a job title nearby stands for the same person throughout the corpus.
How much a term discloses is estimated from the corpus itself:

* The context of an identifier is the words around it.  A term and an identifier
  occur together where the term lies in such a context.
* Given the term, the doubt left about the identifier is ``-log2 P(identifier |
  term)`` bits, and the term's gain is how much it raises that probability
  (pointwise mutual information).  A term that leaves little doubt and gains much
  is withheld wherever it stands, also in texts without the identifier.
* Copies prove nothing.  A term counts only if it was seen in several different
  contexts, and only for identifiers whose contexts share few words on the whole.

Everything is built from Spark's own functions.  Terms are counted before they are
shuffled, so a frequent word or identifier costs one row per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import output_dir
from tilth.sources.tables import read_table

TERM = "term"
KINDS = ("email", "ip", "card", "phone", TERM)

# The lookbehinds and possessive groups find the same matches as the plain forms,
# in one pass over long runs: a run that cannot start a match is skipped whole.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"[\p{L}\p{N}]"
_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
_BLOCK = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array that isn't empty, cut into blocks."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int")), lambda b: F.slice(items, b * _BLOCK + 1, F.lit(_BLOCK)))


def _running(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array that isn't empty, those before it merged; by blocks, so that long arrays stay quick."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    def before(part: Column) -> Column:
        return F.transform(part, lambda _, i: total(F.slice(part, F.lit(1), i)))

    def joined(blocks: Column, bases: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, b: F.transform(before(block), lambda x: merge(x, F.get(bases, b)))))

    return _let(_let(items, _blocks), lambda blocks: _let(before(F.transform(blocks, total)), lambda bases: joined(blocks, bases)))


def _rewritten(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(rank, length)`` in place of each span; what an earlier span covers is not repeated."""

    def cut(part: Column) -> Column:
        first = F.get(part, F.lit(0))["low"]
        piece = F.substring(text, first + 1, F.element_at(part, -1)["high"] - first)
        own = lambda x, piece: F.concat(F.substring(piece, x["low"] - first + 1, x["high"] - x["low"]), F.when(x["end"] > x["high"], mark(x["rank"], x["end"] - x["high"])).otherwise(""))
        return _let(piece, lambda piece: F.array_join(F.transform(part, lambda x: own(x, piece)), ""))

    def joined(cuts: Column) -> Column:
        return F.concat(F.array_join(F.transform(_blocks(cuts), cut), ""), F.substring(text, F.array_max(F.transform(cuts, lambda x: x["end"])) + 1, F.length(text)))

    covered = _running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    cuts = F.zip_with(spans, covered, lambda x, low: F.struct(x["rank"].alias("rank"), low.alias("low"), F.greatest(x["start"], low).alias("high"), F.greatest(x["end"], low).alias("end")))
    return F.when(F.size(spans) > 0, _let(cuts, joined)).otherwise(text)


def _finds(text: Column, pattern: Column, reach: int) -> Column:
    """All matches of a pattern: place in code points, value, and the text up to ``reach`` characters around."""

    def placed(values: Column, gaps: Column) -> Column:
        steps = F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
        return _let(
            _running(steps, lambda a, b: a + b),
            lambda sums: F.transform(
                values,
                lambda value, i: F.struct(
                    (F.get(sums, i) + F.length(F.get(gaps, i))).alias("start"),
                    (F.get(sums, i) + F.length(F.get(gaps, i)) + F.length(value)).alias("end"),
                    value.alias("value"),
                    F.right(F.get(gaps, i), F.lit(reach)).alias("before"),
                    F.left(F.get(gaps, i + 1), F.lit(reach)).alias("after"),
                ),
            ),
        )

    none = F.array().cast(_SPAN)
    return _let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda values: F.when(F.size(values) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(values, gaps)).cast(_SPAN)).otherwise(none),
    )


def _identifiers(text: Column, kind: str, reach: int = 0) -> Column:
    """The finds of one kind whose numbers are possible ones."""

    def possible(find: Column) -> Column:
        digits = F.regexp_replace(find["value"], "[^0-9]", "")
        if kind == "ip":
            return find["value"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)(?:\.|$)){4}$")
        if kind == "card":
            return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)

    return F.filter(_finds(text, F.lit(_PATTERNS[kind]), reach), possible)


def _ranked(finds: Column, rank: int) -> Column:
    return F.transform(finds, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))


def _terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(text, rf"[^\p{{L}}\p{{N}}]+")), "")


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table, kept in the shared folder: lost executors need not redo it, and later joins know its size."""
    path = f"{output_dir(table.sparkSession, 'disclosure')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def disclosing_terms(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    reach: int = 100,
    least_contexts: int = 3,
    most_shared: float = 0.5,
    most_doubt: float = 1.0,
    least_gain: float = 3.0,
) -> DataFrame:
    """``term, doubt, gain``: terms that give away an identifier of the corpus.

    Args:
        reach: characters before and after an identifier that make its context.
        least_contexts: different contexts of one identifier that must hold the term.
        most_shared: the share of words that two contexts of an identifier have in
            common on average, above which they are taken for copies.
        most_doubt: bits of doubt that the term may leave about the identifier.
        least_gain: bits by which the term must raise the identifier's probability.

    Words count as written.  Rows that share an id are one document.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def named(kind: str) -> Column:
        name = lambda x: F.concat(F.lit(f"{kind}:"), F.lower(F.regexp_replace(x["value"], r"[\x20()]", "")))
        return F.transform(_identifiers(text, kind, reach), lambda x: F.struct(name(x).alias("name"), x["before"].alias("before"), x["after"].alias("after")))

    found = docs.select(F.col(id_col).alias("id"), F.inline(F.concat(*(named(kind) for kind in _PATTERNS))))
    # A word that the context's edge may have cut is left out.
    whole = F.concat_ws(
        " ",
        F.when(F.length("before") == reach, F.regexp_replace("before", f"^{_WORD}+", "")).otherwise(F.col("before")),
        F.when(F.length("after") == reach, F.regexp_replace("after", f"{_WORD}++$", "")).otherwise(F.col("after")),
    )
    mentions = found.select("id", "name", F.array_sort(_terms(whole)).alias("terms"))
    # The empty term stands for the context itself, so its counts are the identifier's own.
    pairs = mentions.select("id", "name", F.xxhash64("terms").alias("context"), F.explode(F.array_append("terms", F.lit(""))).alias("term"))
    pairs = _written(pairs.groupBy("name", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("id").alias("docs")), "pairs")

    is_term, n = F.col("term") != "", F.col("contexts")
    names = pairs.groupBy("name").agg(
        F.max(F.when(~is_term, n)).alias("all_contexts"),
        F.max(F.when(~is_term, F.col("docs"))).alias("all_docs"),
        F.sum(F.when(is_term, n)).alias("places"),
        F.sum(F.when(is_term, n * (n - 1))).alias("shared"),
    )
    names = names.where((F.col("all_contexts") >= least_contexts) & (F.col("shared") <= most_shared * (F.col("all_contexts") - 1) * F.col("places")))
    likely = _written(pairs.where(is_term & (n >= least_contexts)).join(names.select("name", "all_docs"), "name"), "likely")

    held = docs.select(F.explode(_terms(F.col(text_col).cast("string"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    chance = F.least(F.col("docs") / F.col("held"), F.lit(1.0))
    doubt, gain = -F.log2(chance), F.log2(chance * F.col("total") / F.col("all_docs"))
    measured = likely.join(held, "term").join(F.broadcast(total)).select("term", doubt.alias("doubt"), gain.alias("gain"))
    return measured.where((F.col("doubt") <= most_doubt) & (F.col("gain") >= least_gain)).groupBy("term").agg(F.min("doubt").alias("doubt"), F.max("gain").alias("gain"))


def personal_data(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``personal`` and ``sanitized`` columns.

    ``personal`` lists ``start, kind, end`` of identifiers and disclosing terms, in order
    (code points, end exclusive).  In ``sanitized`` identifiers are generalised to their
    kind, like ``[email]``, and terms are taken out, leaving ``[...]``.

    ``terms`` are those to withhold, by default the :func:`disclosing_terms` of these
    documents.  A null text is empty.  Repeated rows all stay; an input column with one
    of the new names is replaced.
    """
    terms = _written((disclosing_terms(docs, id_col, text_col) if terms is None else terms).select("term").distinct(), "terms")
    holding = docs.select(F.col(id_col).alias("id"), F.explode(_terms(F.col(text_col).cast("string"))).alias("term")).join(terms, "term")
    either = F.concat(F.lit(f"(?<!{_WORD})(?:"), F.array_join(F.collect_set("term"), "|"), F.lit(f")(?!{_WORD})"))
    holding = _written(holding.groupBy("id").agg(either.alias("either")), "holding")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("personal", "sanitized")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.join(holding.withColumnRenamed("id", "held_by"), F.col("id").eqNullSafe(F.col("held_by")), "left")

    spans = F.array_sort(F.concat(*(_ranked(_identifiers(F.col("text"), kind), i) for i, kind in enumerate(_PATTERNS))))
    rows = rows.select("row", "text", "either", spans.alias("spans"))
    # Terms inside identifiers are masked with them.
    hidden = F.when(F.col("either").isNotNull(), _rewritten(F.col("text"), F.col("spans"), lambda _, length: F.repeat(F.lit("\x00"), length)))
    rows = rows.withColumn("hidden", hidden)
    found = F.when(F.col("either").isNotNull(), _finds(F.col("hidden"), F.col("either"), 0)).otherwise(F.array().cast(_SPAN))
    rows = rows.withColumn("spans", F.array_sort(F.concat("spans", _ranked(found, len(_PATTERNS)))))
    names = F.array(*(F.lit(k) for k in KINDS))
    marks = F.array(*(F.lit("[...]" if k == TERM else f"[{k}]") for k in KINDS))
    return rows.select("row", "text", F.col("spans").alias("found")).select(
        "row.*",
        F.transform(F.col("found"), lambda x: F.struct(x["start"].alias("start"), F.get(names, x["rank"]).alias("kind"), x["end"].alias("end"))).alias("personal"),
        _rewritten(F.col("text"), F.col("found"), lambda rank, _: F.get(marks, rank)).alias("sanitized"),
    )


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many identifiers of each kind, and the places of all that was found."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = listed(F.filter("personal", lambda x: x["kind"] != TERM))
    return found.select("doc_id", *(of_kind(k) for k in _PATTERNS), F.sha2(by_form, 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
