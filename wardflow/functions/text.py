"""Size measures of clinical note text, as built-in Column expressions.

Texts can exceed 50,000 characters and are measured whole, inside the JVM:
character counts are Unicode code points, lines count newline characters,
words are maximal runs of non-white-space characters, and placeholders are
the de-identification markers opening with ``[**`` and closing at the next
``**]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


PLACEHOLDER = r"\[\*\*(?s:.*?)\*\*\]"


def line_count(text: Column) -> Column:
    """Number of newline characters (U+000A) plus one."""
    return (F.length(text) - F.length(F.regexp_replace(text, "\n", "")) + 1).cast("int")


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(text, F.lit(r"\S+"), 0)).cast("int")


def placeholder_count(text: Column) -> Column:
    """Number of ``[** ... **]`` placeholders, each closing at the next ``**]``."""
    return F.size(F.regexp_extract_all(text, F.lit(PLACEHOLDER), 0)).cast("int")
