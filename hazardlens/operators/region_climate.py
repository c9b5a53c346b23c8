"""Events beside climate, one row per region and month, and the forecast that rests on both."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import month_number, month_start
from hazardlens.functions.distributions import f_upper
from hazardlens.operators.events import MONTH_NO_SQL
from hazardlens.operators.incidents import LATEST_REPORTS_SQL, latest_reports
from hazardlens.operators.readings import CURRENT_READINGS_SQL, MEASURES, RESPONSE, current_readings

KEY = ["region_code", "period"]


def regional_measures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean measures per region and month over its stations, each of which counts once a month."""
    placed = current_readings(readings)[0].join(stations.select("station_id", "region_code"), "station_id")
    return placed.groupBy(*KEY).agg(*(F.avg(m).alias(m) for m in MEASURES), F.count("*").alias("stations"))


def region_climate(events: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents and mean measures per region and month that any station reported on.

    Each incident counts once, as its latest report says, and each station once a month.
    """
    current = latest_reports(events).select("region_code", month_start("event_year", month_number("month_raw")).alias("period"))
    incidents = current.where("region_code IS NOT NULL AND period IS NOT NULL").groupBy(*KEY).agg(F.count("*").alias("events"))
    joined = regional_measures(readings, stations).join(incidents, KEY, "left")
    return joined.select(*KEY, F.coalesce("events", F.lit(0)).cast("long").alias(RESPONSE), *MEASURES, "stations")


MODEL = (
    "region_code int, n long, status string, last_period date, r_squared double, p_value double, intercept double, "
    + ", ".join(f"{m}_{part} double" for m in MEASURES for part in ("slope", "level", "trend"))
)


def _final_states(y: np.ndarray, alpha: float, beta: float) -> tuple[float, float]:
    """Level and trend after the last value, from the line through the first ten."""
    first = min(10, len(y))
    trend, level = np.polyfit(np.arange(1.0, first + 1), y[:first], 1)
    for value in y:
        ahead = level + trend
        level, trend = ahead + alpha * (value - ahead), trend + beta * (value - ahead)
    return float(level), float(trend)


def climate_models(table: DataFrame, alpha: float = 0.5, beta: float = 0.1) -> DataFrame:
    """Per region, the regression of events on the measures, and where each measure stands.

    Only months with all four measures count. `status` is too_few_rows below six of them,
    no_unique_fit if they do not determine the coefficients, else ok. A region's table has
    one row per month, so each is fitted whole in one task.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        used = rows.dropna(subset=list(MEASURES)).sort_values("period")
        x, y, n = used[list(MEASURES)].to_numpy(float), used[RESPONSE].to_numpy(float), len(used)
        model = {c.split()[0]: None for c in MODEL.split(", ")} | {"region_code": rows["region_code"].iloc[0], "n": n, "status": "ok"}
        if n < 6:
            return pd.DataFrame([model | {"status": "too_few_rows"}])
        mean, spread = x.mean(axis=0), x.std(axis=0)
        flat = spread <= 1e-12 * np.maximum(np.abs(mean), 1)
        scaled = (x - mean) / np.where(flat, 1, spread)
        if flat.any() or np.linalg.matrix_rank(scaled, tol=1e-9 * np.sqrt(n)) < x.shape[1]:
            return pd.DataFrame([model | {"status": "no_unique_fit"}])
        slopes = np.linalg.lstsq(scaled, y - y.mean(), rcond=None)[0]
        left, total = float(((y - y.mean() - scaled @ slopes) ** 2).sum()), float(((y - y.mean()) ** 2).sum())
        if np.ptp(y) > 0:
            k, rest = x.shape[1], n - x.shape[1] - 1
            model["r_squared"] = 1 - left / total
            model["p_value"] = f_upper((total - left) / k / (left / rest), k, rest) if left > 1e-20 * total else 0.0
        slopes = slopes / spread
        model |= {"last_period": used["period"].iloc[-1], "intercept": float(y.mean() - mean @ slopes)}
        for i, measure in enumerate(MEASURES):
            level, trend = _final_states(x[:, i], alpha, beta)
            model |= {f"{measure}_slope": float(slopes[i]), f"{measure}_level": level, f"{measure}_trend": trend}
        return pd.DataFrame([model])

    return table.select(*KEY, RESPONSE, *MEASURES).groupBy("region_code").applyInPandas(fit, MODEL)


def climate_driven_forecast(models: DataFrame, h: int = 3) -> DataFrame:
    """Each region's climate and expected events for the next `h` months."""
    ahead = {m: F.col(f"{m}_level") + F.col("step") * F.col(f"{m}_trend") for m in MEASURES}
    events = sum((F.col(f"{m}_slope") * ahead[m] for m in MEASURES), F.col("intercept"))
    return models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h)))).select(
        "region_code", "step", F.add_months("last_period", F.col("step")).alias("period"), *(ahead[m].alias(m) for m in MEASURES),
        F.round(events, 6).alias("predicted_events"), F.round("r_squared", 6).alias("r_squared"), F.round("p_value", 6).alias("p_value"), "n", "status",
    )


REGION_CLIMATE_SQL = f"""
WITH incidents AS (
  SELECT region_code, make_date(event_year, month_no, 1) AS period, count(*) AS events
  FROM (SELECT *, {MONTH_NO_SQL.format(c='month_raw')} AS month_no FROM ({LATEST_REPORTS_SQL}))
  WHERE region_code IS NOT NULL AND event_year IS NOT NULL AND month_no IS NOT NULL GROUP BY ALL),
climate AS (
  SELECT region_code, period, avg(temperature) AS temperature, avg(humidity) AS humidity,
    avg(wind_speed) AS wind_speed, avg(rainfall) AS rainfall, count(*) AS stations
  FROM ({CURRENT_READINGS_SQL}) JOIN weather_stations USING (station_id) GROUP BY ALL)
SELECT region_code, period, coalesce(events, 0)::BIGINT AS event_count, temperature, humidity, wind_speed, rainfall, stations
FROM climate LEFT JOIN incidents USING (region_code, period)"""
