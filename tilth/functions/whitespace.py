"""Removal of white space around delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line breaks, form feed and vertical tab.
WHITE_SPACE = " \t\r\n\f\v"


def strip(text: Column) -> Column:
    """The text without surrounding white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))
