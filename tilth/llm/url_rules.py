"""Allows or blocks URLs by rules for hosts and paths.

A rule such as ``example.net/en/`` fits the host, all its subdomains, and every
path that starts with the rule's path; the longest fitting rule decides.  Rules
and URLs get canonical keys with the host's labels reversed, so the URLs that a
rule fits are one interval of the sorted keys at the rule's host.  A sorted sweep
over rules and URLs finds the last rule that starts at or before each URL.
Intervals of prefixes are nested or apart, so all rules active at the URL are on
that rule's stack: the rule itself and the rules around it.

The sweep is a Spark window over each host that has rules.  URLs are judged once
each, however many pages repeat them.  A host with more than ``sweep_urls`` different
URLs is swept in several parts, each with that host's rules; all others are swept once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.sources.tables import read_table

#: The production rules: verdict and rule.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Different URLs of a host that one sweep takes.
SWEEP_URLS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``site, path, stack`` for each rule; the stack has the rules around it, longest last.

    ``rules`` has ``verdict`` and ``rule``; a rule without a slash fits every path.  Of rules with the same text, ``block`` wins.
    """
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    parsed = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    parsed = parsed.select(F.array_join(_reversed_labels(host), ".").alias("site"), path.alias("path"), F.struct(F.length("rule").alias("size"), "rule", "verdict", path.alias("start")).alias("active"))
    inner = parsed.select("site", F.col("path").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("path"))).alias("size"))
    around = inner.select("site", "inner", F.expr("left(inner, size)").alias("path")).join(parsed, ["site", "path"])
    return around.groupBy("site", F.col("inner").alias("path")).agg(F.array_sort(F.collect_list("active")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", sweep_urls: int = SWEEP_URLS, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``rule`` is null and the verdict ``otherwise`` where no rule fits, as for a null
    URL or one without ``://``, whose host and path are empty.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = _reversed_labels(F.col("host"))
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    stacks = rule_stacks(rules)
    urls = rows.select("host", "path").distinct().select("host", "path", F.explode(levels).alias("site"))
    parts = urls.groupBy("site").agg(F.ceil(F.count("*") / sweep_urls).cast("int").alias("parts"))
    parts = stacks.select("site").distinct().join(parts, "site")
    spread = urls.join(parts, "site").select("site", "path", "host", F.pmod(F.xxhash64("host", "path"), "parts").cast("int").alias("part"), F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    starts = stacks.join(parts, "site").select("site", "path", F.lit(None).cast("string").alias("host"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "stack")
    sweep = Window.partitionBy("site", "part").orderBy("path", F.col("host").asc_nulls_first())
    # Without its own shuffle the sweep would take the join's, which has all parts of a host in one task.
    events = spread.unionByName(starts).repartition("site", "part")
    met = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where(F.col("host").isNotNull())
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["start"]))
    best = met.groupBy("host", "path").agg(F.max(F.element_at(F.when(F.size(fitting) > 0, fitting), -1)).alias("best"))
    judged = rows.join(best, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules))
    return spark.range(1).select(F.inline(rows))


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the production rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark))
