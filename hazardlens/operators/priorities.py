"""Which regions need mitigation first, and against which hazard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.events import EVENTS_KEYED_SQL, with_event_keys


def mitigation_priorities(events: DataFrame) -> DataFrame:
    """Regions ranked by how hard they are hit across all hazards.

    A hazard's intensity runs from 0 in the region with the fewest such events to 1 in the
    one with the most, so a rare hazard weighs as much as a common one. `hazard_index` is the
    mean over all hazards of the log, also those that a region never had.
    """
    keyed = with_event_keys(events).withColumn("category", F.upper("category")).where("region_name IS NOT NULL AND category != ''")
    cells = keyed.groupBy("region_key", "category").agg(F.count("*").alias("events"))

    # the cells are few, regions times hazards, so the whole table's figures come from windows over them
    every, same = Window.partitionBy(), Window.partitionBy("category")
    numbered = cells.withColumns({"_region": F.dense_rank().over(Window.orderBy("region_key")), "_category": F.dense_rank().over(Window.orderBy("category"))})
    known = numbered.withColumns({
        "regions": F.max("_region").over(every), "categories": F.max("_category").over(every), "first_category": F.min("category").over(every),
        "hit": F.count("*").over(same), "fewest": F.min("events").over(same), "most": F.max("events").over(same),
    })
    # a region without a row for the hazard has none of its events
    fewest = F.when(F.col("hit") == F.col("regions"), F.col("fewest")).otherwise(0)
    intensity = F.coalesce(F.try_divide((F.col("events") - fewest).cast("double"), (F.col("most") - fewest).cast("double")), F.lit(0.0))
    hardest = F.min_by("category", F.struct(-F.col("intensity"), "category"))
    ranked = known.withColumn("intensity", intensity).groupBy("region_key").agg(
        F.sum("events").alias("total_events"), F.count("*").cast("int").alias("hazards"),
        F.round(F.sum("intensity") / F.max("categories"), 6).alias("hazard_index"),
        F.when(F.max("intensity") > 0, hardest).otherwise(F.max("first_category")).alias("leading_hazard"),
    )
    return ranked.withColumn("position", F.row_number().over(Window.orderBy(F.desc("hazard_index"), "region_key")))


MITIGATION_PRIORITIES_SQL = f"""
WITH keyed AS (
  SELECT region_key, upper(category) AS category FROM ({EVENTS_KEYED_SQL})
  WHERE region_key IS NOT NULL AND category != ''),
cells AS (
  SELECT region_key, category, count(k.region_key) AS events
  FROM (SELECT DISTINCT region_key FROM keyed) CROSS JOIN (SELECT DISTINCT category FROM keyed)
  LEFT JOIN keyed k USING (region_key, category) GROUP BY ALL),
scaled AS (
  SELECT *, coalesce((events - min(events) OVER c)::DOUBLE / nullif(max(events) OVER c - min(events) OVER c, 0), 0) AS intensity
  FROM cells WINDOW c AS (PARTITION BY category)),
indexed AS (
  SELECT region_key, sum(events)::BIGINT AS total_events, count(*) FILTER (events > 0)::INT AS hazards,
    round(avg(intensity), 6) AS hazard_index, first(category ORDER BY intensity DESC, category) AS leading_hazard
  FROM scaled GROUP BY region_key)
SELECT *, row_number() OVER (ORDER BY hazard_index DESC, region_key)::INT AS position FROM indexed"""
