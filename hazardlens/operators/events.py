"""Derived keys of the incident log, shared by every event roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import (
    event_region_key,
    month_label,
    month_number,
    month_start,
    trimmed,
)


def category(hazard_type: Column | str = "hazard_type") -> Column:
    """Hazard category: trimmed, case kept ('Banjir' and 'BANJIR' differ)."""
    return trimmed(hazard_type)


def with_event_keys(events: DataFrame) -> DataFrame:
    """Add month_no, month_name, period, category and region_key.

    Columns a caller never reads are pruned by the optimizer, so adding all keys
    costs nothing for a query that uses one of them. Every step is null-preserving,
    so "key is not null" is tested on the raw column (region_name, hazard_type),
    where the test reaches the Parquet scan.
    """
    return events.withColumns(
        {
            "month_no": month_number("month_raw"),
            "category": category(),
            "region_key": event_region_key("region_name"),
        }
    ).withColumns(
        {
            "month_name": month_label("month_no"),
            "period": month_start("event_year", "month_no"),
        }
    )


def apply_filters(
    df: DataFrame,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
    year_col: str = "event_year",
) -> DataFrame:
    """The dashboard's optional filters; an absent filter adds no predicate.

    A given filter drops rows whose value is null or differs. The year predicate is
    on a stored column and reaches the Parquet scan.
    """
    if year is not None:
        df = df.where(F.col(year_col) == F.lit(year))
    if month is not None:
        df = df.where(F.col("month_no") == F.lit(month))
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    return df


# Month name to number, for the DuckDB SQL below.
MONTH_NO_SQL = """CASE upper(trim({c}))
  WHEN 'JANUARI' THEN 1 WHEN 'FEBRUARI' THEN 2 WHEN 'MARET' THEN 3 WHEN 'APRIL' THEN 4
  WHEN 'MEI' THEN 5 WHEN 'JUNI' THEN 6 WHEN 'JULI' THEN 7 WHEN 'AGUSTUS' THEN 8
  WHEN 'SEPTEMBER' THEN 9 WHEN 'OKTOBER' THEN 10 WHEN 'NOVEMBER' THEN 11
  WHEN 'DESEMBER' THEN 12 END"""

MONTH_NAME_SQL = """CASE {c}
  WHEN 1 THEN 'Januari' WHEN 2 THEN 'Februari' WHEN 3 THEN 'Maret' WHEN 4 THEN 'April'
  WHEN 5 THEN 'Mei' WHEN 6 THEN 'Juni' WHEN 7 THEN 'Juli' WHEN 8 THEN 'Agustus'
  WHEN 9 THEN 'September' WHEN 10 THEN 'Oktober' WHEN 11 THEN 'November'
  WHEN 12 THEN 'Desember' END"""

# DuckDB's regexp_replace without the 'g' flag replaces only the first match.
EVENT_KEY_SQL = (
    "regexp_replace(regexp_replace(upper(trim({c})), 'KABUPATEN ', ''), 'KOTA ', '')"
)

# The event log with its derived keys, as a DuckDB query over the raw table.
EVENTS_KEYED_SQL = f"""
SELECT *,
  {MONTH_NO_SQL.format(c='month_raw')} AS month_no,
  trim(hazard_type) AS category,
  {EVENT_KEY_SQL.format(c='region_name')} AS region_key
FROM disaster_events"""
