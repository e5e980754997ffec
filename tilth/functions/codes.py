"""Watershed codes: prefixes, regions and shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HUC8_DIGITS = 8
HUC12_DIGITS = 12
REGION_DIGITS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(code: Column | str, length: int) -> Column:
    """First ``length`` characters; a shorter code gives its whole text."""
    return F.substring(_col(code), 1, length)


def huc8_of_huc12(code: Column | str) -> Column:
    """Watershed (8-digit) code of a sub-watershed (12-digit) code, as text."""
    return code_prefix(code, HUC8_DIGITS)


def region_of_huc8(code: Column | str) -> Column:
    """The 4-digit region (subregion) of a watershed code, as text."""
    return code_prefix(code, REGION_DIGITS)


def has_digit_length(code: Column | str, digits: int) -> Column:
    """True when the code is exactly ``digits`` ASCII digits, untrimmed."""
    return _col(code).rlike(rf"\A[0-9]{{{digits}}}\z")
