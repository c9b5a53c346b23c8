"""Where and when hazards strike: regional cubes for the heat map and for free exploration."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import MONTH_NAMES
from hazardlens.operators.events import EVENTS_KEYED_SQL, apply_filters, with_event_keys


def filtered_region_events(
    events: DataFrame, regions: Sequence[str] | None = None, first_month: dt.date | None = None,
    last_month: dt.date | None = None, category: str | None = None,
) -> DataFrame:
    """Events per region, month and category; every filter is optional and inclusive."""
    keyed = with_event_keys(events).where("region_name IS NOT NULL AND hazard_type IS NOT NULL AND period IS NOT NULL")
    if regions is not None:
        keyed = keyed.where(F.col("region_key").isin(list(regions)))
    if first_month is not None:
        keyed = keyed.where((F.col("event_year") >= first_month.year) & (F.col("period") >= F.lit(first_month)))
    if last_month is not None:
        keyed = keyed.where((F.col("event_year") <= last_month.year) & (F.col("period") <= F.lit(last_month)))
    keyed = apply_filters(keyed, category=category)
    return keyed.groupBy("region_key", "period", "category").agg(F.count("*").alias("event_count"))


def region_month_pivot(events: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Regions by calendar month over all years: twelve fixed columns and their total."""
    keyed = apply_filters(with_event_keys(events), year=year, category=category).where("region_name IS NOT NULL AND month_no IS NOT NULL")
    months = [F.count_if(F.col("month_no") == i).alias(name.lower()) for i, name in enumerate(MONTH_NAMES, 1)]
    return keyed.groupBy("region_key").agg(*months, F.count("*").alias("total"))


def hazard_hotspots(events: DataFrame) -> DataFrame:
    """Events per category, region and calendar month, against what the totals suggest.

    If a hazard's season were the same in all regions, a region's share of a month would be
    its share of the year. `excess` is what it has beyond that.
    """
    keyed = with_event_keys(events).withColumn("category", F.upper("category"))
    keyed = keyed.where("category != '' AND region_name IS NOT NULL AND month_no IS NOT NULL")
    cells = keyed.groupBy("category", "region_key", "month_no").agg(F.count("*").alias("events"))

    def total(*by: str):
        return F.sum("events").over(Window.partitionBy(*by))

    expected = total("category", "region_key") * total("category", "month_no") / total("category")
    return cells.withColumn("_expected", expected.cast("double")).select(
        "category", "region_key", "month_no", "events",
        F.round("_expected", 6).alias("expected"), F.round(F.col("events") - F.col("_expected"), 6).alias("excess"),
    )


FILTERED_REGION_EVENTS_SQL = f"""
SELECT region_key, make_date(event_year, month_no, 1) AS period, category, count(*) AS event_count
FROM ({EVENTS_KEYED_SQL})
WHERE region_key IS NOT NULL AND category IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL
GROUP BY ALL"""

REGION_MONTH_PIVOT_SQL = (
    "SELECT region_key, "
    + ", ".join(f"count(*) FILTER (month_no = {i}) AS {name.lower()}" for i, name in enumerate(MONTH_NAMES, 1))
    + f", count(*) AS total FROM ({EVENTS_KEYED_SQL}) WHERE region_key IS NOT NULL AND month_no IS NOT NULL GROUP BY region_key"
)

HAZARD_HOTSPOTS_SQL = f"""
WITH cells AS (
  SELECT upper(category) AS category, region_key, month_no, count(*) AS events FROM ({EVENTS_KEYED_SQL})
  WHERE category != '' AND region_key IS NOT NULL AND month_no IS NOT NULL GROUP BY ALL),
regions AS (SELECT category, region_key, sum(events) AS of_region FROM cells GROUP BY ALL),
months AS (SELECT category, month_no, sum(events) AS of_month FROM cells GROUP BY ALL),
categories AS (SELECT category, sum(events) AS of_all FROM cells GROUP BY ALL)
SELECT category, region_key, month_no, events, round(of_region * of_month / of_all, 6)::DOUBLE AS expected,
  round(events - of_region * of_month / of_all, 6)::DOUBLE AS excess
FROM cells JOIN regions USING (category, region_key) JOIN months USING (category, month_no) JOIN categories USING (category)"""
