"""Month cube and region cube of the incident log.

Both are single-scan aggregations: the scan prunes to the two or three raw columns a
key needs, each task pre-aggregates its rows (map-side partial aggregation), and only
the partial counts are shuffled. A hot region or category therefore costs one row per
task in the shuffle, not a third of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import month_label
from hazardlens.operators.events import (
    EVENT_KEY_SQL,
    MONTH_NAME_SQL,
    MONTH_NO_SQL,
    apply_filters,
    with_event_keys,
)


def month_cube_of(keyed: DataFrame) -> DataFrame:
    """Group rows that already carry event_year, month_no and category."""
    return (
        keyed.groupBy("event_year", "month_no", "category")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            "event_year",
            "month_no",
            month_label("month_no").alias("month_name"),
            "category",
            "event_count",
        )
    )


def region_cube_of(keyed: DataFrame) -> DataFrame:
    """Group rows that already carry region_key and category."""
    return keyed.groupBy("region_key", "category").agg(F.count(F.lit(1)).alias("event_count"))


def month_cube(
    events: DataFrame,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Events per (event_year, month_no, category); nulls form their own groups.

    With no filters this is the month cube every month and category roll-up starts
    from; with filters it is the dashboard's filtered cube.
    """
    return month_cube_of(apply_filters(with_event_keys(events), year, month, category))


def region_cube(events: DataFrame) -> DataFrame:
    """Events per (region_key, category) over all months; nulls form their own groups."""
    return region_cube_of(with_event_keys(events))


MONTH_CUBE_SQL = f"""
SELECT event_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
       category, count(*)::BIGINT AS event_count
FROM (SELECT event_year, {MONTH_NO_SQL.format(c='month_raw')} AS month_no,
             trim(hazard_type) AS category FROM disaster_events)
GROUP BY ALL"""

REGION_CUBE_SQL = f"""
SELECT {EVENT_KEY_SQL.format(c='region_name')} AS region_key,
       trim(hazard_type) AS category, count(*)::BIGINT AS event_count
FROM disaster_events GROUP BY ALL"""
