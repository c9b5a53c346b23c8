"""String helpers built from native Spark expressions (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed by `trimmed`: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def remove_first(c: Column | str, word: str) -> Column:
    """Remove the first occurrence of `word`, wherever it stands.

    The input appears once in the expression (an anchored, reluctant prefix match),
    so nesting two removals does not multiply the work per row.
    """
    return F.regexp_replace(_col(c), "(?s)^(.*?)" + re.escape(word), "$1")


def remove_all(c: Column | str, word: str) -> Column:
    """Remove every occurrence of `word` (plain text, not a pattern)."""
    return F.replace(_col(c), F.lit(word), F.lit(""))
