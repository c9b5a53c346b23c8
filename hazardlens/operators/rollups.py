"""Roll-ups, pivots and rankings of the incident log.

Rankings are computed on aggregated rows only (one row per category or region), so
the ordering windows and top-k sorts touch a table whose size is the number of
distinct keys, never the log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import (
    MONTH_NAMES,
    event_region_key,
    month_label,
    month_number,
    month_start,
)
from hazardlens.operators.events import (
    EVENT_KEY_SQL,
    EVENTS_KEYED_SQL,
    MONTH_NAME_SQL,
    MONTH_NO_SQL,
    apply_filters,
    with_event_keys,
)


def _count() -> F.Column:
    return F.count(F.lit(1))


def category_totals(
    events: DataFrame,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Events per category under the filters, position 1 for the fewest."""
    counts = (
        apply_filters(with_event_keys(events), year, month, category)
        .where(F.col("hazard_type").isNotNull())
        .groupBy("category")
        .agg(_count().alias("event_count"))
    )
    order = Window.orderBy("event_count", "category")
    return counts.withColumn("position", F.row_number().over(order))


def monthly_trend(
    events: DataFrame,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Events per observed (event_year, month_no) under the filters; no zero rows."""
    return (
        apply_filters(with_event_keys(events), year, month, category)
        .where(F.col("event_year").isNotNull() & F.col("month_no").isNotNull())
        .groupBy("event_year", "month_no")
        .agg(_count().alias("event_count"))
        .select(
            "event_year",
            "month_no",
            month_label("month_no").alias("month_name"),
            month_start("event_year", "month_no").alias("period"),
            "event_count",
        )
    )


def category_month_pivot(
    events: DataFrame,
    year: int | None = None,
    month: int | None = None,
    category: str | None = None,
    min_cells: int = 2,
) -> DataFrame:
    """Category x calendar-month counts with a fixed twelve-column layout.

    The month columns are given, so no job runs to discover pivot values. Empty when
    the filtered rows form fewer than `min_cells` (year, month, category) cells.
    """
    cells = (
        apply_filters(with_event_keys(events), year, month, category)
        .where(F.col("hazard_type").isNotNull() & F.col("month_no").isNotNull())
        .groupBy("category", "event_year", "month_no")
        .agg(_count().alias("n"))
    )
    month_cols = [n.lower() for n in MONTH_NAMES]
    pivot = cells.groupBy("category").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("month_no") == i + 1, F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for i, name in enumerate(month_cols)
        ],
        F.sum("n").cast("bigint").alias("total"),
        _count().alias("_cells"),
    )
    # one row per category, so the window over all of them is small
    every = F.sum("_cells").over(Window.partitionBy())
    return pivot.withColumn("_every", every).where(F.col("_every") >= min_cells).select("category", *month_cols, "total")


def category_profile(events: DataFrame) -> DataFrame:
    """Per category: total, mean per active month and the peak (earliest on ties)."""
    cells = (
        with_event_keys(events)
        .where(
            F.col("hazard_type").isNotNull()
            & F.col("event_year").isNotNull()
            & F.col("month_no").isNotNull()
        )
        .groupBy("category", "event_year", "month_no")
        .agg(_count().alias("n"))
    )
    peak = F.min_by(
        F.struct("event_year", "month_no"),
        F.struct((-F.col("n")).alias("neg_n"), "event_year", "month_no"),
    )
    return (
        cells.groupBy("category")
        .agg(
            F.sum("n").cast("bigint").alias("total_events"),
            _count().alias("active_months"),
            peak.alias("peak"),
        )
        .select(
            "category",
            "total_events",
            "active_months",
            (F.col("total_events") / F.col("active_months")).alias("mean_per_active_month"),
            F.col("peak.event_year").alias("peak_year"),
            F.col("peak.month_no").alias("peak_month_no"),
            month_label("peak.month_no").alias("peak_month_name"),
        )
    )


def distinct_categories(events: DataFrame) -> DataFrame:
    """Categories offered by the filter, position 1 first in binary string order."""
    counts = (
        with_event_keys(events)
        .where(F.col("hazard_type").isNotNull() & (F.col("category") != ""))
        .groupBy("category")
        .agg(_count().alias("event_count"))
    )
    return counts.withColumn("position", F.row_number().over(Window.orderBy("category")))


def region_totals(events: DataFrame, category: str | None = None) -> DataFrame:
    """Events per region key under the optional category filter."""
    return (
        apply_filters(with_event_keys(events), category=category)
        .where(F.col("region_name").isNotNull())
        .groupBy("region_key")
        .agg(_count().alias("total_events"))
    )


def region_profile(events: DataFrame) -> DataFrame:
    """Per region: total, dominant category and its count, position by total."""
    pairs = (
        with_event_keys(events)
        .where(F.col("region_name").isNotNull() & F.col("hazard_type").isNotNull())
        .groupBy("region_key", "category")
        .agg(_count().alias("n"))
    )
    regions = pairs.groupBy("region_key").agg(
        F.sum("n").cast("bigint").alias("total_events"),
        F.min_by("category", F.struct((-F.col("n")).alias("neg_n"), "category")).alias(
            "dominant_category"
        ),
        F.max("n").alias("dominant_count"),
    )
    order = Window.orderBy(F.desc("total_events"), "region_key")
    return regions.withColumn("position", F.row_number().over(order))


def top_regions(events: DataFrame, k: int = 10) -> DataFrame:
    """The k regions with most events over the whole log (a top-k sort)."""
    totals = region_totals(events)
    top = totals.orderBy(F.desc("total_events"), "region_key").limit(k)
    order = Window.orderBy(F.desc("total_events"), "region_key")
    return top.select("region_key", "total_events", F.row_number().over(order).alias("position"))


def top_regions_by_category(events: DataFrame, k: int = 10) -> DataFrame:
    """For each category, its k regions with most events."""
    pairs = (
        with_event_keys(events)
        .where(F.col("region_name").isNotNull() & F.col("hazard_type").isNotNull())
        .groupBy("category", "region_key")
        .agg(_count().alias("event_count"))
    )
    order = Window.partitionBy("category").orderBy(F.desc("event_count"), "region_key")
    return (
        pairs.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("category", "position", "region_key", "event_count")
    )


def distinct_region_keys(events: DataFrame) -> DataFrame:
    """Region keys with their event count and number of distinct region codes.

    Distinct codes are counted on (key, code) pairs aggregated first, so the
    count-distinct never holds raw rows.
    """
    pairs = (
        with_event_keys(events)
        .where(F.col("region_name").isNotNull())
        .groupBy("region_key", "region_code")
        .agg(_count().alias("n"))
    )
    return pairs.groupBy("region_key").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count("region_code").alias("code_count"),
    )


def region_key_audit(events: DataFrame) -> DataFrame:
    """Each raw region spelling with its cleaned key, row count and region codes."""
    pairs = (
        events.where(F.col("region_name").isNotNull())
        .groupBy("region_name", "region_code")
        .agg(_count().alias("n"))
    )
    return (
        pairs.groupBy("region_name")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count("region_code").alias("code_count"),
            F.min("region_code").alias("min_code"),
        )
        .select(
            "region_name",
            event_region_key("region_name").alias("region_key"),
            "row_count",
            "code_count",
            "min_code",
        )
    )


def month_name_audit(events: DataFrame) -> DataFrame:
    """Every raw month spelling (null included) with the month it maps to."""
    return (
        events.groupBy("month_raw")
        .agg(_count().alias("row_count"))
        .select("month_raw", month_number("month_raw").alias("month_no"), "row_count")
    )


def region_month_counts(events: DataFrame) -> DataFrame:
    """Events per observed (region_key, event_year, month_no)."""
    return (
        with_event_keys(events)
        .where(
            F.col("region_name").isNotNull()
            & F.col("event_year").isNotNull()
            & F.col("month_no").isNotNull()
        )
        .groupBy("region_key", "event_year", "month_no")
        .agg(_count().alias("event_count"))
        .select(
            "region_key",
            "event_year",
            "month_no",
            month_start("event_year", "month_no").alias("period"),
            "event_count",
        )
    )


# ---- The same results in DuckDB SQL (no filters set), used by the tests ----

CATEGORY_TOTALS_SQL = f"""
SELECT category, count(*)::BIGINT AS event_count,
       row_number() OVER (ORDER BY count(*), category)::INT AS position
FROM ({EVENTS_KEYED_SQL}) WHERE category IS NOT NULL GROUP BY category"""

MONTHLY_TREND_SQL = f"""
SELECT event_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
       make_date(event_year, month_no, 1) AS period, count(*)::BIGINT AS event_count
FROM ({EVENTS_KEYED_SQL}) WHERE event_year IS NOT NULL AND month_no IS NOT NULL
GROUP BY event_year, month_no"""

CATEGORY_MONTH_PIVOT_SQL = f"""
WITH cells AS (
  SELECT category, event_year, month_no, count(*) AS n FROM ({EVENTS_KEYED_SQL})
  WHERE category IS NOT NULL AND month_no IS NOT NULL GROUP BY ALL)
SELECT category,
  {", ".join(f"coalesce(sum(n) FILTER (WHERE month_no = {i + 1}), 0)::BIGINT AS {m.lower()}" for i, m in enumerate(MONTH_NAMES))},
  sum(n)::BIGINT AS total
FROM cells GROUP BY category HAVING (SELECT count(*) FROM cells) >= 2"""

CATEGORY_PROFILE_SQL = f"""
WITH cells AS (
  SELECT category, event_year, month_no, count(*) AS n FROM ({EVENTS_KEYED_SQL})
  WHERE category IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL
  GROUP BY ALL)
SELECT category, sum(n)::BIGINT AS total_events, count(*)::BIGINT AS active_months,
  sum(n) / count(*) AS mean_per_active_month,
  arg_min(event_year, (-n, event_year, month_no)) AS peak_year,
  arg_min(month_no, (-n, event_year, month_no)) AS peak_month_no,
  {MONTH_NAME_SQL.format(c='arg_min(month_no, (-n, event_year, month_no))')} AS peak_month_name
FROM cells GROUP BY category"""

DISTINCT_CATEGORIES_SQL = f"""
SELECT category, count(*)::BIGINT AS event_count,
  row_number() OVER (ORDER BY category)::INT AS position
FROM ({EVENTS_KEYED_SQL}) WHERE category IS NOT NULL AND category <> '' GROUP BY category"""

REGION_TOTALS_SQL = f"""
SELECT region_key, count(*)::BIGINT AS total_events FROM ({EVENTS_KEYED_SQL})
WHERE region_key IS NOT NULL GROUP BY region_key"""

REGION_PROFILE_SQL = f"""
WITH pairs AS (
  SELECT region_key, category, count(*) AS n FROM ({EVENTS_KEYED_SQL})
  WHERE region_key IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT region_key, sum(n)::BIGINT AS total_events,
  arg_min(category, (-n, category)) AS dominant_category,
  max(n)::BIGINT AS dominant_count,
  row_number() OVER (ORDER BY sum(n) DESC, region_key)::INT AS position
FROM pairs GROUP BY region_key"""

TOP_REGIONS_SQL = f"""
SELECT region_key, total_events, position FROM (
  SELECT region_key, count(*)::BIGINT AS total_events,
    row_number() OVER (ORDER BY count(*) DESC, region_key)::INT AS position
  FROM ({EVENTS_KEYED_SQL}) WHERE region_key IS NOT NULL GROUP BY region_key)
WHERE position <= 10"""

TOP_REGIONS_BY_CATEGORY_SQL = f"""
SELECT category, position, region_key, event_count FROM (
  SELECT category, region_key, count(*)::BIGINT AS event_count,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, region_key)::INT
      AS position
  FROM ({EVENTS_KEYED_SQL}) WHERE region_key IS NOT NULL AND category IS NOT NULL
  GROUP BY category, region_key)
WHERE position <= 10"""

DISTINCT_REGION_KEYS_SQL = f"""
SELECT region_key, count(*)::BIGINT AS event_count,
  count(DISTINCT region_code)::BIGINT AS code_count
FROM ({EVENTS_KEYED_SQL}) WHERE region_key IS NOT NULL GROUP BY region_key"""

REGION_KEY_AUDIT_SQL = f"""
SELECT region_name, {EVENT_KEY_SQL.format(c='region_name')} AS region_key,
  count(*)::BIGINT AS row_count, count(DISTINCT region_code)::BIGINT AS code_count,
  min(region_code) AS min_code
FROM disaster_events WHERE region_name IS NOT NULL GROUP BY region_name"""

MONTH_NAME_AUDIT_SQL = f"""
SELECT month_raw, {MONTH_NO_SQL.format(c='month_raw')} AS month_no,
  count(*)::BIGINT AS row_count
FROM disaster_events GROUP BY month_raw"""

REGION_MONTH_COUNTS_SQL = f"""
SELECT region_key, event_year, month_no, make_date(event_year, month_no, 1) AS period,
  count(*)::BIGINT AS event_count
FROM ({EVENTS_KEYED_SQL})
WHERE region_key IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL
GROUP BY ALL"""
