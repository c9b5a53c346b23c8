"""When a region's month reaches the medium or high risk tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import event_region_key, month_number, month_start
from hazardlens.functions.values import TIER_HIGH, TIER_MEDIUM
from hazardlens.operators.events import EVENTS_KEYED_SQL

_INCIDENT = ("region_key", "period", "incident_no")


def first_reports(reports: DataFrame) -> DataFrame:
    """(region_key, period, incident_no, first_at): when each incident of a month was first known."""
    period = month_start("event_year", month_number("month_raw"))
    timed = reports.where("region_name IS NOT NULL AND reported_at IS NOT NULL")
    keyed = timed.select(event_region_key("region_name").alias("region_key"), period.alias("period"), "incident_no", F.col("reported_at").alias("first_at"))
    return merge_first_reports(keyed.where("period IS NOT NULL"))


def merge_first_reports(parts: DataFrame) -> DataFrame:
    """The same from rows of several `first_reports`, in any order."""
    return parts.groupBy(*_INCIDENT).agg(F.min("first_at").alias("first_at"))


def risk_alerts(first: DataFrame, medium: int = 15, high: int = 25) -> DataFrame:
    """One row per region, month and tier reached, with the time of the incident that reached it."""
    month = Window.partitionBy("region_key", "period")
    counted = first.withColumns({"_place": F.row_number().over(month.orderBy("first_at")), "incidents": F.count("*").over(month)})
    tiers = [F.when(F.col("_place") == at, F.lit(tier)) for tier, at in ((TIER_MEDIUM, medium), (TIER_HIGH, high))]
    reached = counted.withColumn("tier", F.explode(F.array_compact(F.array(*tiers))))
    return reached.select("region_key", "period", "tier", F.col("first_at").alias("reached_at"), "incidents")


RISK_ALERTS_SQL = f"""
WITH first_reports AS (
  SELECT region_key, make_date(event_year, month_no, 1) AS period, incident_no, min(reported_at) AS first_at
  FROM ({EVENTS_KEYED_SQL})
  WHERE region_key IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL),
months AS (SELECT region_key, period, list(first_at ORDER BY first_at) AS times, count(*) AS incidents FROM first_reports GROUP BY ALL)
SELECT region_key, period, tier, times[least_incidents] AS reached_at, incidents
FROM months JOIN (VALUES ('{TIER_MEDIUM}', 15), ('{TIER_HIGH}', 25)) AS tiers(tier, least_incidents) ON incidents >= least_incidents"""
