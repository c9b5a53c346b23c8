"""Month parsing for hand-typed Indonesian month names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlens.functions.text import _col, trimmed

# Indonesian calendar month names, January to December, in the upper-case form the
# reports use. Position in this list is the month number.
MONTH_NAMES = (
    "JANUARI",
    "FEBRUARI",
    "MARET",
    "APRIL",
    "MEI",
    "JUNI",
    "JULI",
    "AGUSTUS",
    "SEPTEMBER",
    "OKTOBER",
    "NOVEMBER",
    "DESEMBER",
)


def month_number(raw: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """1-12 for a month name in any case with surrounding white space; else null.

    Abbreviations and English names are not month names and give null.
    """
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.upper(trimmed(_col(raw))))
    return F.nullif(position, F.lit(0)).cast("int")


def month_label(month_no: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Title-case month name ("Januari") for a month number; null when unknown."""
    titles = [n[:1] + n[1:].lower() for n in names]
    return F.try_element_at(F.array(*[F.lit(t) for t in titles]), _col(month_no))


def month_start(year: Column | str, month_no: Column | str) -> Column:
    """First day of the month as a DATE; null when either part is null."""
    return F.make_date(_col(year), _col(month_no), F.lit(1))
