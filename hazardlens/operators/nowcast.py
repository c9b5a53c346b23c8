"""Monthly event counts corrected for reports that are still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import month_number, month_start
from hazardlens.operators.events import MONTH_NO_SQL
from hazardlens.operators.incidents import LATEST_REPORTS_SQL, latest_reports


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def nowcast_event_counts(reports: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Incidents per region and month as known at `as_of`, and how many to expect in the end.

    How counts grow with each month of waiting is learned from all regions' older months
    (chain ladder). `completeness` is the share of a month's incidents reported by now.
    `as_of` is the start of a month in UTC; later reports, and those without a time, are not seen.
    """
    seen = reports.where(F.col("reported_at") < F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)))
    seen = seen.withColumn("chronology", F.lit(None).cast("string"))  # the last to break ties, so no count depends on it
    placed = latest_reports(seen, also={"first_reported": F.min("reported_at")}).withColumn("period", month_start("event_year", month_number("month_raw")))
    placed = placed.where((F.col("period") < F.lit(as_of)) & F.col("region_code").isNotNull())
    reported = F.date_from_unix_date(F.floor(F.unix_micros("first_reported") / 86_400_000_000).cast("int"))  # in UTC
    delay = F.greatest(_months(reported) - _months(F.col("period")), F.lit(0))
    age = F.lit(as_of.year * 12 + as_of.month - 1) - _months(F.col("period"))
    cells = placed.groupBy("region_code", "period", age.alias("age"), delay.alias("delay")).agg(F.count("*").alias("n"))

    # The cells are used twice. Explode and join are outer, though every age has a growth: inner ones
    # add a filter to one use only, and reports would then be merged for each use.

    # growth from waiting j months to waiting one more, from months old enough to have seen both
    waits = cells.groupBy("age", "delay").agg(F.sum("n").alias("n")).withColumn("j", F.explode_outer(F.sequence(F.lit(0), F.col("age"))))
    by_then, one_later = (F.sum(F.when((F.col("age") > F.col("j")) & (F.col("delay") <= F.col("j") + more), F.col("n"))) for more in (0, 1))
    growth = waits.groupBy("j").agg(F.coalesce(one_later / by_then, F.lit(1.0)).alias("growth"))
    to_come = F.product("growth").over(Window.orderBy(F.desc("j")).rowsBetween(Window.unboundedPreceding, 0))
    growth = growth.select(F.col("j").alias("age"), to_come.alias("to_come"))

    counts = cells.groupBy("region_code", "period", "age").agg(F.sum("n").alias("reported"))
    return counts.join(growth, "age", "left").select(
        "region_code", "period", "reported", (1 / F.col("to_come")).alias("completeness"), (F.col("reported") * F.col("to_come")).alias("expected")
    )


NOWCAST_SQL = f"""
WITH seen AS (SELECT * FROM disaster_events WHERE reported_at < TIMESTAMP '2025-01-01'),
latest AS ({LATEST_REPORTS_SQL.replace("disaster_events", "seen")}),
first_reports AS (SELECT incident_no, min(reported_at) AS first_reported FROM seen GROUP BY incident_no),
placed AS (
  SELECT region_code, make_date(event_year, {MONTH_NO_SQL.format(c='month_raw')}, 1) AS period, first_reported
  FROM latest JOIN first_reports USING (incident_no)),
incidents AS (
  SELECT region_code, period, date_diff('month', period, DATE '2025-01-01') - 1 AS age,
    greatest(date_diff('month', period, first_reported::DATE), 0) AS delay
  FROM placed WHERE region_code IS NOT NULL AND period < DATE '2025-01-01'),
growth AS (
  SELECT j, coalesce(count(*) FILTER (delay <= j + 1) / nullif(count(*) FILTER (delay <= j), 0), 1) AS growth
  FROM incidents JOIN range((SELECT max(age) FROM incidents)) AS waits(j) ON age > j GROUP BY j),
months AS (SELECT region_code, period, age, count(*) AS reported FROM incidents GROUP BY ALL)
SELECT region_code, period, reported, 1 / coalesce(product(growth), 1) AS completeness, reported * coalesce(product(growth), 1) AS expected
FROM months LEFT JOIN growth ON j >= age GROUP BY region_code, period, reported"""
