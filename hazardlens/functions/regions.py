"""Region join keys.

The event log and the boundary features spell region names differently, and the two
sides are cleaned by different rules on purpose: the event key removes only the
first regency or city word, the boundary key removes every occurrence. A city and
a regency with the same base name therefore share one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlens.functions.text import _col, remove_all, remove_first, trimmed

# Administrative words stripped from region names: regency and city.
REGENCY_WORD = "KABUPATEN "
CITY_WORD = "KOTA "


def event_region_key(name: Column | str) -> Column:
    """Trim, upper-case, then drop the first 'KABUPATEN ' and the first 'KOTA '.

    Nothing else changes: 'KAB. X' stays as it is and a double space leaves a
    leading space behind.
    """
    s = F.upper(trimmed(_col(name)))
    return remove_first(remove_first(s, REGENCY_WORD), CITY_WORD)


def boundary_region_key(name: Column | str) -> Column:
    """Upper-case, drop every 'KABUPATEN ' and every 'KOTA ', then trim."""
    s = F.upper(_col(name))
    return trimmed(remove_all(remove_all(s, REGENCY_WORD), CITY_WORD))
