"""The climate of every region on the map, estimated from the nearest stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.boundaries import BOUNDARIES_CLEAN_SQL
from hazardlens.operators.readings import CURRENT_READINGS_SQL, MEASURES

EARTH_KM = 6371.0
#: Regions that a task estimates together, for one month.
BLOCK = 512
ESTIMATE = "feature_id long, period date, " + ", ".join(f"{m} double" for m in MEASURES) + ", nearest_km double"


def feature_points(boundaries: DataFrame) -> DataFrame:
    """(feature_id, lon, lat): the middle of each boundary's extent, if it has positions."""
    positions = boundaries.select("feature_id", F.flatten(F.flatten("coordinates")).alias("at")).where(F.size("at") > 0)

    def middle(axis: int):
        values = F.transform("at", lambda position: position[axis])
        return (F.array_min(values) + F.array_max(values)) / 2

    return positions.select("feature_id", middle(0).alias("lon"), middle(1).alias("lat"))


def _distances(points: pd.DataFrame, stations: pd.DataFrame) -> np.ndarray:
    """Great-circle distances in km, at least a metre."""
    lon, lat = (np.radians(points[c].to_numpy(float))[:, None] for c in ("lon", "lat"))
    to_lon, to_lat = (np.radians(stations[c].to_numpy(float))[None, :] for c in ("longitude", "latitude"))
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return np.maximum(2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), 0.001)


def estimate_region_climate(points: DataFrame, readings: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Each measure per region and month, from the `k` nearest stations that reported it.

    Nearer stations weigh more, by the inverse square of the distance. `readings` holds one row
    per station and month. A task handles one month and a block of regions, so it holds at most
    one reading per station.
    """
    blocks = points.count() // BLOCK + 1
    placed = readings.join(stations.select("station_id", "longitude", "latitude"), "station_id")
    placed = placed.select("period", "station_id", "longitude", "latitude", *(F.col(m).cast("double") for m in MEASURES))
    asked = points.withColumn("block", F.pmod(F.xxhash64("feature_id"), F.lit(blocks)))
    months = placed.select(F.col("period").alias("month")).distinct()
    reported = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def estimate(key: tuple, regions: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("station_id")
        chunks = []
        for start in range(0, len(regions), 64):
            some = regions.iloc[start : start + 64]
            distance = _distances(some, found)
            order = np.argsort(distance, axis=1, kind="stable")  # equal distances: smaller station_id first
            sorted_distance = np.take_along_axis(distance, order, axis=1)
            out = {"feature_id": some["feature_id"].to_numpy(), "period": key[0]}
            for measure in MEASURES:
                values = found[measure].to_numpy(float)[order]
                known = ~np.isnan(values)
                weights = np.where(known & (known.cumsum(axis=1) <= k), sorted_distance**-2.0, 0)
                total = weights.sum(axis=1)
                mean = (weights * np.where(known, values, 0)).sum(axis=1) / np.where(total > 0, total, np.nan)
                if known.any():  # rounding may not carry a mean beyond the values themselves
                    mean = np.clip(mean, np.nanmin(values), np.nanmax(values))
                out[measure] = mean
            chunks.append(pd.DataFrame(out | {"nearest_km": sorted_distance[:, 0]}))
        return pd.concat(chunks) if chunks else pd.DataFrame(columns=[c.split()[0] for c in ESTIMATE.split(", ")])

    regions = asked.join(F.broadcast(months))  # the rows of the result
    estimated = regions.groupBy("month", "block").cogroup(reported.groupBy("period", "block")).applyInPandas(estimate, ESTIMATE)
    return estimated.withColumns({m: F.nanvl(m, F.lit(None).cast("double")) for m in MEASURES})


_NEAREST_SQL = "\n".join(
    f"""LEFT JOIN (
  SELECT feature_id, period, sum({m} / d ** 2) / sum(1 / d ** 2) AS {m} FROM (
    SELECT *, row_number() OVER (PARTITION BY feature_id, period ORDER BY d, station_id) AS place FROM away WHERE {m} IS NOT NULL)
  WHERE place <= 5 GROUP BY ALL) USING (feature_id, period)"""
    for m in MEASURES
)
REGION_ESTIMATES_SQL = f"""
WITH positions AS (SELECT feature_id, unnest(flatten(flatten(coordinates))) AS p FROM ({BOUNDARIES_CLEAN_SQL})),
points AS (SELECT feature_id, radians((min(p[1]) + max(p[1])) / 2) AS lon, radians((min(p[2]) + max(p[2])) / 2) AS lat FROM positions GROUP BY feature_id),
away AS MATERIALIZED (
  SELECT feature_id, period, station_id, {", ".join(MEASURES)}, greatest(0.001, 2 * {EARTH_KM} * asin(sqrt(
    sin((radians(latitude) - lat) / 2) ** 2 + cos(lat) * cos(radians(latitude)) * sin((radians(longitude) - lon) / 2) ** 2))) AS d
  FROM ({CURRENT_READINGS_SQL}) JOIN weather_stations USING (station_id) CROSS JOIN points)
SELECT feature_id, period, {", ".join(MEASURES)}, nearest_km
FROM (SELECT feature_id, period, min(d) AS nearest_km FROM away GROUP BY ALL)
{_NEAREST_SQL}"""
