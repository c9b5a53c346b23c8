"""The raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlens.sources import (
    BOUNDARY_FEATURES,
    CLIMATE_MONTHS,
    DISASTER_EVENTS,
    WEATHER_STATIONS,
    read_table,
)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DISASTER_EVENTS)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLIMATE_MONTHS)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_STATIONS)


def boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOUNDARY_FEATURES)
