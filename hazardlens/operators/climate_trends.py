"""Long-term trends of the climate and of disasters, free of seasons and station mix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.quantiles import quantiles
from hazardlens.operators.readings import ANALYSIS_COLUMNS, CURRENT_READINGS_SQL, current_readings, with_region

KEY = ("region_code", "series")
TREND = "region_code int, series string, pairs long, slope_per_year double, score long, p_value double, trend string"


def yearly_changes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """(region_code, series, pairs, variance): how values changed from year to year.

    Only values of one station and calendar month are compared with each other, so neither
    seasons nor new stations look like a trend. There is one value a year, so the pairs of a
    group are few however many readings there are. `variance` is that of the number of rising
    minus falling pairs if there were no trend.
    """
    placed = with_region(current_readings(readings)[0], stations).where("region_code IS NOT NULL")
    series = F.array(*(F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in ANALYSIS_COLUMNS))
    values = placed.select("region_code", "station_id", "month_no", "obs_year", F.inline(series))
    known = F.when(F.col("value").isNotNull(), F.struct("obs_year", "value"))
    groups = values.groupBy(*KEY, "station_id", "month_no").agg(F.array_sort(F.collect_list(known)).alias("years"))

    def with_later(year, i):
        later = F.filter("years", lambda _, j: j > i)
        return F.transform(later, lambda to: F.struct((to["value"] - year["value"]).alias("change"), (to["obs_year"] - year["obs_year"]).alias("years")))

    m = F.size("years").cast("double")
    equal = F.transform("years", lambda a: F.size(F.filter("years", lambda b: a["value"] == b["value"])).cast("double"))
    # each of the g members of a group of equal values adds a g-th of the group's term
    ties = F.aggregate(equal, F.lit(0.0), lambda total, g: total + (g - 1) * (2 * g + 5))
    return groups.select(*KEY, F.flatten(F.transform("years", with_later)).alias("pairs"), ((m * (m - 1) * (2 * m + 5) - ties) / 18).alias("variance"))


def climate_change_report(changes: DataFrame) -> DataFrame:
    """Per region and series: the median change per year, and whether it is more than chance.

    `changes` are the rows of `yearly_changes`. The test is the seasonal Mann-Kendall test,
    the slope that of Theil and Sen.
    """
    signs = F.aggregate("pairs", F.lit(0.0), lambda total, pair: total + F.signum(pair["change"]))
    sums = changes.groupBy(*KEY).agg(F.sum(F.size("pairs")).alias("pairs"), F.sum(signs).cast("long").alias("score"), F.sum("variance").alias("variance"))
    named = changes.where("region_code IS NOT NULL AND series IS NOT NULL")  # as the join below asks, so the values are exchanged once
    slopes = named.select(*KEY, F.inline("pairs")).select(*KEY, (F.col("change") / F.col("years")).alias("value"))
    medians = quantiles(slopes, KEY, [0.5]).select(*KEY, F.col("quantiles")[0].alias("slope_per_year"))

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            z = [(abs(s) - 1) / math.sqrt(v) if s else 0.0 for s, v in zip(frame["score"], frame["variance"], strict=True)]
            frame["p_value"] = [round(math.erfc(x / math.sqrt(2)), 6) for x in z]
            sure = frame["p_value"] < 0.05
            frame["trend"] = [("up" if s > 0 else "down") if ok else "none" for s, ok in zip(frame["score"], sure, strict=True)]
            yield frame[[c.split()[0] for c in TREND.split(", ")]]

    return sums.join(medians, list(KEY), "left").mapInPandas(test, TREND)


#: All but the p-value and the trend, which need the normal distribution.
CLIMATE_TRENDS_SQL = f"""
WITH years AS (
  UNPIVOT (SELECT region_code, station_id, month_no, obs_year, {", ".join(f"{c}::DOUBLE AS {c}" for c in ANALYSIS_COLUMNS)}
           FROM ({CURRENT_READINGS_SQL}) JOIN weather_stations USING (station_id))
  ON {", ".join(ANALYSIS_COLUMNS)} INTO NAME series VALUE value),
pairs AS (
  SELECT region_code, series, b.value - a.value AS change, b.obs_year - a.obs_year AS years
  FROM years a JOIN years b USING (region_code, station_id, month_no, series) WHERE b.obs_year > a.obs_year)
SELECT region_code, series, count(*) AS pairs, median(change / years) AS slope_per_year, sum(sign(change))::BIGINT AS score
FROM pairs GROUP BY ALL"""
