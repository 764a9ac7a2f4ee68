"""Text clean-up of ids and codes.

Only the space character (U+0020) is trimmed: a tab or other white space is
part of the value, as upstream systems send it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.btrim(col_of(c), F.lit(" "))


def normalize_code(c: Column | str) -> Column:
    """Trim spaces and upper-case; null stays null."""
    return F.upper(trim_spaces(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming spaces; never null."""
    c = col_of(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))
