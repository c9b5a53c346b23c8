"""Jobs over the incident log: cubes, roll-ups, rankings, map joins and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import boundaries as bnd
from hazardlens.operators import cubes, hotspots, nowcast, priorities, rollups, significance
from hazardlens.plans import inputs


def filtered_month_cube(
    spark: SparkSession, folder: str, year=None, month=None, category=None
) -> DataFrame:
    return cubes.month_cube(inputs.events(spark, folder), year, month, category)


def category_totals(
    spark: SparkSession, folder: str, year=None, month=None, category=None
) -> DataFrame:
    return rollups.category_totals(inputs.events(spark, folder), year, month, category)


def monthly_trend(
    spark: SparkSession, folder: str, year=None, month=None, category=None
) -> DataFrame:
    return rollups.monthly_trend(inputs.events(spark, folder), year, month, category)


def category_month_pivot(
    spark: SparkSession, folder: str, year=None, month=None, category=None
) -> DataFrame:
    return rollups.category_month_pivot(inputs.events(spark, folder), year, month, category)


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.category_profile(inputs.events(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.distinct_categories(inputs.events(spark, folder))


def region_totals(spark: SparkSession, folder: str, category=None) -> DataFrame:
    return rollups.region_totals(inputs.events(spark, folder), category)


def region_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.region_profile(inputs.events(spark, folder))


def top_regions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rollups.top_regions(inputs.events(spark, folder), k)


def top_regions_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rollups.top_regions_by_category(inputs.events(spark, folder), k)


def distinct_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.distinct_region_keys(inputs.events(spark, folder))


def region_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.region_key_audit(inputs.events(spark, folder))


def month_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.month_name_audit(inputs.events(spark, folder))


def region_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.region_month_counts(inputs.events(spark, folder))


def region_map_totals(spark: SparkSession, folder: str, category=None) -> DataFrame:
    return bnd.region_map_totals(
        inputs.events(spark, folder), inputs.boundaries(spark, folder), category
    )


def region_intensity(spark: SparkSession, folder: str, category=None) -> DataFrame:
    return bnd.region_intensity(
        inputs.events(spark, folder), inputs.boundaries(spark, folder), category
    )


def unmatched_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.unmatched_region_keys(inputs.events(spark, folder), inputs.boundaries(spark, folder))


def filtered_region_events(
    spark: SparkSession, folder: str, regions=None, first_month=None, last_month=None, category=None
) -> DataFrame:
    return hotspots.filtered_region_events(inputs.events(spark, folder), regions, first_month, last_month, category)


def region_month_pivot(spark: SparkSession, folder: str, year=None, category=None) -> DataFrame:
    return hotspots.region_month_pivot(inputs.events(spark, folder), year, category)


def hazard_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hazard_hotspots(inputs.events(spark, folder))


def category_anova(spark: SparkSession, folder: str) -> DataFrame:
    return significance.category_anova(inputs.events(spark, folder))


def mitigation_priorities(spark: SparkSession, folder: str) -> DataFrame:
    return priorities.mitigation_priorities(inputs.events(spark, folder))


def nowcast_event_counts(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return nowcast.nowcast_event_counts(inputs.events(spark, folder), as_of)
