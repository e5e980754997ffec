"""Measures held as formatted text, and the arithmetic rules of the tables.

Exports deliver acres and shares as text such as ``12,345``, ``0.45M``,
``4.5%``, ``~12,345 ac`` or ``1.234e+04``.  :func:`parse_number` takes the
first number in the text; suffixes (``M``, ``K``, ``%``) carry no meaning and
the caller applies any unit factor.  All helpers return native Spark
``Column`` expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number in a text: optional minus, digits with optional thousands
# commas, optional decimals, optional exponent; or a bare decimal like ".5".
NUMBER_PATTERN = r"-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# One million: the unit of cropland totals (and of district measures).
MILLION = 1_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Double value of the first number in ``text``; null when there is none.

    Commas inside the number are thousands separators.  ``'NA'``, ``'n/a'``,
    ``'-'``, empty text and null all give null.
    """
    found = F.nullif(F.regexp_extract(_col(text).cast("string"), NUMBER_PATTERN, 0), F.lit(""))
    return F.replace(found, F.lit(","), F.lit("")).try_cast("double")


def strict_sum(c: Column | str) -> Column:
    """Sum over a group that is null when any value in the group is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_mean(c: Column | str) -> Column:
    """Mean over a group that is null when any value in the group is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``; null when either is null or the total is zero."""
    return F.try_divide(_col(part), _col(total)) * F.lit(100.0)


def round2(c: Column | str) -> Column:
    """Round to two decimals, exact ties to even (0.125 -> 0.12, 0.375 -> 0.38)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def amount_from_percent(total: Column | str, pct: Column | str) -> Column:
    """``total * pct / 100`` in doubles, in that order."""
    return _col(total) * _col(pct) / F.lit(100.0)
