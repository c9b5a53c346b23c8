"""Monthly station readings: cleaning, current readings, scaling and summaries.

All statistics are single-pass aggregations computed for the four measures at once,
then turned into long form with `inline` on the aggregated row. Exact quartiles use
Spark's `percentile`, whose buffer holds one count per distinct value (sensor values
have fixed precision, so that is bounded by the value range, not the row count);
`approx_measure_quantiles` is the bounded-memory alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import (
    month_label,
    month_number,
    month_start,
    nan_to_null,
    thousands,
)
from hazardlens.operators.events import MONTH_NAME_SQL, MONTH_NO_SQL, apply_filters
from hazardlens.operators.quantiles import quantiles

MEASURES = ("temperature", "humidity", "wind_speed", "rainfall")
RESPONSE = "event_count"
ANALYSIS_COLUMNS = (RESPONSE,) + MEASURES
READING_KEY = ("station_id", "obs_year", "month_no")


def clean_readings(raw: DataFrame) -> DataFrame:
    """NaN becomes null in the four measures; month_no is derived from month_raw.

    Already-cleaned readings (with month_no and no month_raw) pass through.
    """
    cleaned = raw.withColumns({m: nan_to_null(m) for m in MEASURES})
    if "month_raw" not in raw.columns and "month_no" in raw.columns:
        return cleaned
    return cleaned.withColumn("month_no", month_number("month_raw"))


def is_analysis_row(columns: Sequence[str] = ANALYSIS_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def analysis_rows(raw: DataFrame) -> DataFrame:
    """Complete readings: response and all four measures present (NaN as null)."""
    return clean_readings(raw).where(is_analysis_row())


def current_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest submission per (station_id, obs_year, month_no), and the quarantine.

    The winner has the latest submitted_at; ties go to the smallest
    (event_count, temperature, humidity, wind_speed, rainfall), nulls first.
    `submissions` counts the valid rows of the key, exact copies included. The pick
    is an aggregate (`min_by` over an ordering struct), so each task pre-reduces its
    rows before the shuffle and a hot station never needs a full sort in one task.
    """
    month_no = month_number("month_raw")
    reason = (
        F.when(month_no.isNull(), F.lit("invalid_month"))
        .when(F.col("station_id").isNull(), F.lit("missing_station"))
        .when(F.col("obs_year").isNull(), F.lit("missing_year"))
    )
    flagged = raw.withColumn("_reason", reason)
    valid = clean_readings(flagged.where(F.col("_reason").isNull()))
    payload = F.struct(RESPONSE, *MEASURES, "submitted_at")
    newest_first = F.coalesce(-F.unix_micros("submitted_at"), F.lit(2**63 - 1))
    order = F.struct(newest_first.alias("newest"), RESPONSE, *MEASURES)
    current = (
        valid.groupBy(*READING_KEY)
        .agg(F.min_by(payload, order).alias("w"), F.count(F.lit(1)).alias("submissions"))
        .select(
            *READING_KEY,
            month_label("month_no").alias("month_name"),
            month_start("obs_year", "month_no").alias("period"),
            *[F.col(f"w.{c}").alias(c) for c in (RESPONSE, *MEASURES, "submitted_at")],
            "submissions",
        )
    )
    quarantine = flagged.where(F.col("_reason").isNotNull()).select(
        *raw.columns, F.col("_reason").alias("reason")
    )
    return current, quarantine


def measure_series(
    raw: DataFrame, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Four rows per reading, one per measure, under the optional filters."""
    filtered = apply_filters(clean_readings(raw), year, month, year_col="obs_year")
    return filtered.select(
        "station_id",
        "obs_year",
        "month_no",
        month_label("month_no").alias("month_name"),
        "submitted_at",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                    for m in MEASURES
                ]
            )
        ),
    )


def _scaled(m: str, lo: Column, hi: Column) -> Column:
    return (F.try_divide(F.col(m) - lo, hi - lo) * 100).alias(f"{m}_scaled")


def normalized_measures(
    raw: DataFrame, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Rescale each measure to 0-100 between its min and max over the filtered rows."""
    filtered = apply_filters(clean_readings(raw), year, month, year_col="obs_year")
    bounds = filtered.agg(
        *[F.min(m).alias(f"{m}_lo") for m in MEASURES],
        *[F.max(m).alias(f"{m}_hi") for m in MEASURES],
    )
    # One aggregated row, so the broadcast has a fixed size.
    joined = filtered.crossJoin(F.broadcast(bounds))
    return joined.select(
        "station_id",
        "obs_year",
        "month_no",
        "submitted_at",
        *[_scaled(m, F.col(f"{m}_lo"), F.col(f"{m}_hi")) for m in MEASURES],
    )


def normalized_measures_by_station(raw: DataFrame) -> DataFrame:
    """Rescale each station's measures to 0-100 within its own readings.

    Per-station bounds are an aggregate (partial per task, so a hot station is fine)
    joined back on station_id, instead of a window that would sort a hot station's
    rows in one task.
    """
    clean = clean_readings(raw)
    bounds = clean.groupBy("station_id").agg(
        *[F.min(m).alias(f"{m}_lo") for m in MEASURES],
        *[F.max(m).alias(f"{m}_hi") for m in MEASURES],
    )
    joined = clean.join(bounds, "station_id")
    return joined.select(
        "station_id",
        "obs_year",
        "month_no",
        "submitted_at",
        *[_scaled(m, F.col(f"{m}_lo"), F.col(f"{m}_hi")) for m in MEASURES],
    )


_QUARTILES = (0.25, 0.5, 0.75)


def _summaries(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Six-number summary, count and missing count of each column, in long form."""
    def stats(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("measure"), F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"),
            F.count(v).alias("n"), F.count_if(v.isNull()).alias("missing"),
        ).alias(c)

    summary = rows.groupBy(*by).agg(*map(stats, columns)).select(*by, F.inline(F.array(*columns)))
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns)))
    found = quantiles(rows.select(*by, values), (*by, "measure"), _QUARTILES)
    same = summary["measure"] == found["measure"]
    for c in by:
        same = same & summary[c].eqNullSafe(found[c])
    q = F.col("quantiles")
    return summary.join(found, same, "left").select(
        *(summary[c] for c in by), summary["measure"], "min", q[0].alias("q1"), q[1].alias("median"), "mean", q[2].alias("q3"), "max", "n", "missing"
    )


def measure_summary(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Min, quartiles, mean, max, count and missing count of each measure.

    `by` gives one summary per key (for example per station) from the same plan.
    """
    return _summaries(clean_readings(raw), MEASURES, by)


def measure_summary_by_station(raw: DataFrame) -> DataFrame:
    return measure_summary(raw, by=("station_id",))


def analysis_summary(raw: DataFrame) -> DataFrame:
    """The summary of the response and four measures over complete readings only."""
    rows_ = _summaries(analysis_rows(raw), ANALYSIS_COLUMNS)
    return rows_.where("n > 0").drop("missing").withColumnRenamed("measure", "variable")


def measure_extremes(raw: DataFrame) -> DataFrame:
    """Readings with the highest and lowest temperature and rainfall.

    Ties go to the earliest obs_year, then month_no (null last), then the smallest
    station_id, then the earliest submitted_at. A null value never wins.
    """
    clean = clean_readings(raw)
    payload = F.struct("station_id", "obs_year", "month_no")
    tie = [
        F.col("obs_year"),
        F.coalesce(F.col("month_no"), F.lit(13)),
        F.col("station_id"),
        F.col("submitted_at"),
    ]
    aggs = []
    for m in ("temperature", "rainfall"):
        v = F.col(m)
        for extreme, key in (("max", -v), ("min", v)):
            order = F.when(v.isNotNull(), F.struct(key.alias("k"), *tie))
            aggs.append(
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(extreme).alias("extreme"),
                    (F.max(v) if extreme == "max" else F.min(v)).alias("value"),
                    F.min_by(payload, order).alias("at"),
                ).alias(f"{m}_{extreme}")
            )
    one = clean.agg(*aggs)
    rows_ = one.select(F.inline(F.array(*[F.col(c) for c in one.columns])))
    return rows_.where(F.col("value").isNotNull()).select(
        "measure",
        "extreme",
        "value",
        F.col("at.station_id").alias("station_id"),
        F.col("at.obs_year").alias("obs_year"),
        F.col("at.month_no").alias("month_no"),
        month_label("at.month_no").alias("month_name"),
    )


def approx_measure_quantiles(
    raw: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    eps: float = 0.01,
) -> DataFrame:
    """Quantiles with rank error at most eps * n, from a mergeable sketch per task."""
    import math

    accuracy = max(1, int(math.ceil(1.0 / eps)))
    clean = clean_readings(raw)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for i, m in enumerate(MEASURES):
        aggs.append(F.percentile_approx(m, probs, accuracy).alias(f"q{i}"))
        aggs.append(F.count(m).alias(f"n{i}"))
    stats = clean.agg(*aggs)
    rows_ = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.lit(float(p)).alias("p"),
                F.when(F.col(f"n{i}") > 0, F.col(f"q{i}")[j]).alias("value"),
                F.col(f"n{i}").alias("n"),
            )
            for i, m in enumerate(MEASURES)
            for j, p in enumerate(probabilities)
        ]
    )
    return stats.select(F.inline(rows_))


def kpi_summary(raw: DataFrame) -> DataFrame:
    """Total recorded events, mean temperature and total rainfall with labels."""
    clean = clean_readings(raw)
    one = clean.agg(
        F.coalesce(F.sum(RESPONSE), F.lit(0)).cast("bigint").alias("total_events"),
        F.bround(F.avg("temperature"), 1).alias("mean_temperature"),
        F.coalesce(F.sum("rainfall"), F.lit(0.0)).alias("total_rainfall"),
    )
    return one.select(
        "total_events",
        "mean_temperature",
        "total_rainfall",
        thousands("total_events").alias("events_label"),
        F.concat(thousands(F.bround("total_rainfall", 0)), F.lit(" mm")).alias("rainfall_label"),
        F.concat(F.col("mean_temperature").cast("string"), F.lit("°C")).alias(
            "temperature_label"
        ),
    )


def monthly_response_totals(raw: DataFrame) -> DataFrame:
    """Recorded events per (obs_year, month_no); a null month forms its own group."""
    return (
        clean_readings(raw)
        .groupBy("obs_year", "month_no")
        .agg(
            F.coalesce(F.sum(RESPONSE), F.lit(0)).cast("bigint").alias("total_events"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .select(
            "obs_year",
            "month_no",
            month_label("month_no").alias("month_name"),
            "total_events",
            "row_count",
        )
    )


def _period_totals(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        clean.where(F.col("month_no").isNotNull())
        .groupBy(*by, "obs_year", "month_no")
        .agg(F.coalesce(F.sum(RESPONSE), F.lit(0)).cast("bigint").alias("total_events"))
    )


def _peak(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    order = F.struct((-F.col("total_events")).alias("neg"), "obs_year", "month_no")
    pick = F.min_by(F.struct("obs_year", "month_no", "total_events"), order).alias("p")
    peaks = totals.groupBy(*by).agg(pick) if by else totals.agg(pick)
    return peaks.where(F.col("p").isNotNull()).select(
        *by,
        F.col("p.obs_year").alias("obs_year"),
        F.col("p.month_no").alias("month_no"),
        month_label("p.month_no").alias("month_name"),
        F.col("p.total_events").alias("total_events"),
    )


def peak_month(raw: DataFrame) -> DataFrame:
    """The month with most recorded events; the earliest wins a tie."""
    return _peak(_period_totals(clean_readings(raw)))


def rows_at_maximum(raw: DataFrame) -> DataFrame:
    """Every month whose recorded total equals the highest monthly total."""
    totals = _period_totals(clean_readings(raw))
    top = totals.agg(F.max("total_events").alias("total_events"))
    return totals.join(F.broadcast(top), "total_events", "left_semi").select(
        "obs_year", "month_no", month_label("month_no").alias("month_name"), "total_events"
    )


def with_region(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach region_code by station_id; readings of unknown stations are dropped."""
    return readings.join(stations.select("station_id", "region_code"), "station_id")


def peak_month_by_region(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """For every region, the month its stations recorded most events."""
    joined = with_region(clean_readings(raw), stations)
    return _peak(_period_totals(joined, by=("region_code",)), by=("region_code",))


def log_measurement_agreement(
    events: DataFrame, raw: DataFrame, stations: DataFrame
) -> DataFrame:
    """Log counts against station-recorded counts per (region_code, year, month).

    Station side: the latest submission per station-month (ties to the largest
    event_count), summed over the region's stations.
    """
    log = (
        events.withColumn("month_no", month_number("month_raw"))
        .where(
            F.col("region_code").isNotNull()
            & F.col("event_year").isNotNull()
            & F.col("month_no").isNotNull()
        )
        .groupBy("region_code", F.col("event_year").alias("year"), "month_no")
        .agg(F.count(F.lit(1)).alias("log_events"))
    )
    latest = (
        clean_readings(raw)
        .where(F.col("month_no").isNotNull())
        .groupBy(*READING_KEY)
        .agg(F.max_by(RESPONSE, F.struct("submitted_at", RESPONSE)).alias(RESPONSE))
    )
    recorded = (
        with_region(latest, stations)
        .groupBy("region_code", F.col("obs_year").alias("year"), "month_no")
        .agg(F.coalesce(F.sum(RESPONSE), F.lit(0)).cast("bigint").alias("recorded_events"))
    )
    both = log.join(recorded, ["region_code", "year", "month_no"], "full")
    return both.select(
        "region_code",
        "year",
        "month_no",
        F.coalesce("log_events", F.lit(0)).cast("bigint").alias("log_events"),
        "recorded_events",
        (F.coalesce("log_events", F.lit(0)) - F.col("recorded_events")).alias("difference"),
    )


# ---- The same results in DuckDB SQL, used by the tests ----

# NaN to NULL in DuckDB; a text test, because this DuckDB build skips isnan() in CASE.
NAN_TO_NULL_SQL = "CASE WHEN {c}::VARCHAR ILIKE 'nan' THEN NULL ELSE {c} END"

READINGS_CLEAN_SQL = f"""
SELECT station_id, obs_year, month_raw, event_count,
  {", ".join(NAN_TO_NULL_SQL.format(c=m) + f" AS {m}" for m in MEASURES)},
  submitted_at, {MONTH_NO_SQL.format(c='month_raw')} AS month_no
FROM climate_months"""

MEASURE_SERIES_SQL = f"""
SELECT station_id, obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
  submitted_at, measure, value
FROM ({READINGS_CLEAN_SQL})
UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, humidity, wind_speed, rainfall))"""

NORMALIZED_MEASURES_SQL = f"""
SELECT station_id, obs_year, month_no, submitted_at,
  {", ".join(f"(({m} - min({m}) OVER ()) / nullif(max({m}) OVER () - min({m}) OVER (), 0)) * 100 AS {m}_scaled" for m in MEASURES)}
FROM ({READINGS_CLEAN_SQL})"""

NORMALIZED_MEASURES_BY_STATION_SQL = f"""
SELECT station_id, obs_year, month_no, submitted_at,
  {", ".join(f"(({m} - min({m}) OVER w) / nullif(max({m}) OVER w - min({m}) OVER w, 0)) * 100 AS {m}_scaled" for m in MEASURES)}
FROM ({READINGS_CLEAN_SQL}) WINDOW w AS (PARTITION BY station_id)"""


def _summary_sql(by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}, measure" if by else "GROUP BY measure"
    return f"""
SELECT {key}measure, min(value) AS min, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, avg(value) AS mean,
  quantile_cont(value, 0.75) AS q3, max(value) AS max,
  count(value)::BIGINT AS n, count(*) FILTER (WHERE value IS NULL)::BIGINT AS missing
FROM ({READINGS_CLEAN_SQL})
UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, humidity, wind_speed, rainfall))
{group}"""


MEASURE_SUMMARY_SQL = _summary_sql()
MEASURE_SUMMARY_BY_STATION_SQL = _summary_sql("station_id")

ANALYSIS_SUMMARY_SQL = f"""
SELECT variable, min(value) AS min, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, avg(value) AS mean,
  quantile_cont(value, 0.75) AS q3, max(value) AS max, count(*)::BIGINT AS n
FROM (SELECT event_count::DOUBLE AS event_count, temperature, humidity, wind_speed, rainfall
      FROM ({READINGS_CLEAN_SQL})
      WHERE event_count IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
        AND wind_speed IS NOT NULL AND rainfall IS NOT NULL)
UNPIVOT (value FOR variable IN (event_count, temperature, humidity, wind_speed, rainfall))
GROUP BY variable"""

MEASURE_EXTREMES_SQL = f"""
WITH c AS ({READINGS_CLEAN_SQL}),
u AS (SELECT * FROM c UNPIVOT (value FOR measure IN (temperature, rainfall))),
r AS (
  SELECT measure, 'max' AS extreme, value, station_id, obs_year, month_no,
    row_number() OVER (PARTITION BY measure ORDER BY value DESC, obs_year,
      coalesce(month_no, 13), station_id, submitted_at) AS rn FROM u
  UNION ALL
  SELECT measure, 'min', value, station_id, obs_year, month_no,
    row_number() OVER (PARTITION BY measure ORDER BY value, obs_year,
      coalesce(month_no, 13), station_id, submitted_at) FROM u)
SELECT measure, extreme, value, station_id, obs_year, month_no,
  {MONTH_NAME_SQL.format(c='month_no')} AS month_name
FROM r WHERE rn = 1"""

KPI_SUMMARY_SQL = f"""
WITH a AS (SELECT coalesce(sum(event_count), 0)::BIGINT AS total_events,
  round_even(avg(temperature), 1) AS mean_temperature,
  coalesce(sum(rainfall), 0.0) AS total_rainfall FROM ({READINGS_CLEAN_SQL}))
SELECT total_events, mean_temperature, total_rainfall,
  format('{{:,d}}', total_events) AS events_label,
  format('{{:,d}}', round_even(total_rainfall, 0)::BIGINT) || ' mm' AS rainfall_label,
  mean_temperature::VARCHAR || '°C' AS temperature_label
FROM a"""

MONTHLY_RESPONSE_TOTALS_SQL = f"""
SELECT obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
  coalesce(sum(event_count), 0)::BIGINT AS total_events, count(*)::BIGINT AS row_count
FROM ({READINGS_CLEAN_SQL}) GROUP BY obs_year, month_no"""

_PERIOD_TOTALS_SQL = f"""
SELECT obs_year, month_no, coalesce(sum(event_count), 0)::BIGINT AS total_events
FROM ({READINGS_CLEAN_SQL}) WHERE month_no IS NOT NULL GROUP BY obs_year, month_no"""

PEAK_MONTH_SQL = f"""
SELECT obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name, total_events
FROM ({_PERIOD_TOTALS_SQL}) ORDER BY total_events DESC, obs_year, month_no LIMIT 1"""

ROWS_AT_MAXIMUM_SQL = f"""
WITH t AS ({_PERIOD_TOTALS_SQL})
SELECT obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name, total_events
FROM t WHERE total_events = (SELECT max(total_events) FROM t)"""

PEAK_MONTH_BY_REGION_SQL = f"""
WITH t AS (
  SELECT s.region_code, c.obs_year, c.month_no,
    coalesce(sum(c.event_count), 0)::BIGINT AS total_events
  FROM ({READINGS_CLEAN_SQL}) c JOIN weather_stations s USING (station_id)
  WHERE c.month_no IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region_code
        ORDER BY total_events DESC, obs_year, month_no) AS rn FROM t)
SELECT region_code, obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
  total_events FROM r WHERE rn = 1"""

LOG_MEASUREMENT_AGREEMENT_SQL = f"""
WITH log AS (
  SELECT region_code, event_year AS year, month_no, count(*) AS log_events
  FROM (SELECT region_code, event_year, {MONTH_NO_SQL.format(c='month_raw')} AS month_no
        FROM disaster_events)
  WHERE region_code IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL
  GROUP BY ALL),
latest AS (
  SELECT station_id, obs_year, month_no, event_count FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_year, month_no
      ORDER BY submitted_at DESC, event_count DESC NULLS LAST) AS rn
    FROM ({READINGS_CLEAN_SQL}) WHERE month_no IS NOT NULL)
  WHERE rn = 1),
rec AS (
  SELECT s.region_code, l.obs_year AS year, l.month_no,
    coalesce(sum(l.event_count), 0)::BIGINT AS recorded_events
  FROM latest l JOIN weather_stations s USING (station_id) GROUP BY ALL)
SELECT coalesce(log.region_code, rec.region_code) AS region_code,
  coalesce(log.year, rec.year) AS year, coalesce(log.month_no, rec.month_no) AS month_no,
  coalesce(log.log_events, 0)::BIGINT AS log_events, rec.recorded_events,
  coalesce(log.log_events, 0) - rec.recorded_events AS difference
FROM log FULL JOIN rec ON log.region_code = rec.region_code AND log.year = rec.year
  AND log.month_no = rec.month_no"""

CURRENT_READINGS_SQL = f"""
SELECT station_id, obs_year, month_no, {MONTH_NAME_SQL.format(c='month_no')} AS month_name,
  make_date(obs_year, month_no, 1) AS period, event_count, temperature, humidity,
  wind_speed, rainfall, submitted_at, submissions
FROM (
  SELECT *, count(*) OVER w AS submissions,
    row_number() OVER (w ORDER BY submitted_at DESC, event_count NULLS FIRST,
      temperature NULLS FIRST, humidity NULLS FIRST, wind_speed NULLS FIRST,
      rainfall NULLS FIRST) AS rn
  FROM ({READINGS_CLEAN_SQL})
  WHERE month_no IS NOT NULL AND station_id IS NOT NULL AND obs_year IS NOT NULL
  WINDOW w AS (PARTITION BY station_id, obs_year, month_no))
WHERE rn = 1"""
