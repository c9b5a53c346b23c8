"""Regular monthly series per key, ready for forecasting.

Counts are aggregated per (key, month) first; positions and gap flags come from a
window partitioned by key over those aggregated rows (at most one row per month),
never over the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import month_start
from hazardlens.operators.events import EVENTS_KEYED_SQL, with_event_keys
from hazardlens.operators.readings import READINGS_CLEAN_SQL, RESPONSE, clean_readings


def regular_series(counts: DataFrame, key: str) -> DataFrame:
    """Add t (position among observed periods), n_points and has_gaps per key."""
    ordered = Window.partitionBy(key).orderBy("period")
    whole = Window.partitionBy(key)
    span = F.months_between(F.max("period").over(whole), F.min("period").over(whole)) + 1
    return counts.select(
        key,
        "period",
        F.col("y").cast("double").alias("y"),
        F.row_number().over(ordered).alias("t"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_points"),
        (span > F.count(F.lit(1)).over(whole)).alias("has_gaps"),
    )


def monthly_series(events: DataFrame) -> DataFrame:
    """Event count per (region_key, month) as an ordered series; months without
    events are absent (they close up), not zero-filled."""
    counts = (
        with_event_keys(events)
        .where(
            F.col("region_name").isNotNull()
            & F.col("event_year").isNotNull()
            & F.col("month_no").isNotNull()
        )
        .groupBy("region_key", "period")
        .agg(F.count(F.lit(1)).alias("y"))
    )
    return regular_series(counts, "region_key")


def recorded_monthly_series(raw: DataFrame) -> DataFrame:
    """Recorded event count per (station_id, month) as an ordered series."""
    counts = (
        clean_readings(raw)
        .where(F.col("month_no").isNotNull() & F.col("obs_year").isNotNull())
        .groupBy("station_id", month_start("obs_year", "month_no").alias("period"))
        .agg(F.coalesce(F.sum(RESPONSE), F.lit(0)).alias("y"))
    )
    return regular_series(counts, "station_id")


def recorded_total_series(raw: DataFrame, scope: str = "all") -> DataFrame:
    """Recorded events per month summed over every station: one series, key `scope`."""
    counts = (
        clean_readings(raw)
        .where(F.col("month_no").isNotNull() & F.col("obs_year").isNotNull())
        .groupBy(month_start("obs_year", "month_no").alias("period"))
        .agg(F.coalesce(F.sum(RESPONSE), F.lit(0)).alias("y"))
        .withColumn("scope", F.lit(scope))
    )
    return regular_series(counts, "scope")


def _series_sql(source: str, key: str) -> str:
    return f"""
SELECT {key}, period, y::DOUBLE AS y,
  row_number() OVER (PARTITION BY {key} ORDER BY period)::INT AS t,
  count(*) OVER (PARTITION BY {key})::INT AS n_points,
  (date_diff('month', min(period) OVER (PARTITION BY {key}),
     max(period) OVER (PARTITION BY {key})) + 1) > count(*) OVER (PARTITION BY {key})
     AS has_gaps
FROM ({source})"""


MONTHLY_SERIES_SQL = _series_sql(
    f"""SELECT region_key, make_date(event_year, month_no, 1) AS period, count(*) AS y
FROM ({EVENTS_KEYED_SQL})
WHERE region_key IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL
GROUP BY ALL""",
    "region_key",
)

RECORDED_MONTHLY_SERIES_SQL = _series_sql(
    f"""SELECT station_id, make_date(obs_year, month_no, 1) AS period,
  coalesce(sum(event_count), 0) AS y
FROM ({READINGS_CLEAN_SQL}) WHERE month_no IS NOT NULL AND obs_year IS NOT NULL
GROUP BY ALL""",
    "station_id",
)
