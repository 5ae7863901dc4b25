"""Text helpers shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around keys, names and cells: the characters of Java's \s class.
SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (a plain trim, no regular expression)."""
    return F.trim(c, F.lit(SPACE))
