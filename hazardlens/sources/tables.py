"""Declared schemas and readers for the four raw tables.

Tables live in one folder as `<folder>/<name>.parquet` (a file or a directory of
parts). Every read uses a declared schema, so no inference job runs and a drifted
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

DISASTER_EVENTS = "disaster_events"
CLIMATE_MONTHS = "climate_months"
WEATHER_STATIONS = "weather_stations"
BOUNDARY_FEATURES = "boundary_features"

SCHEMAS: dict[str, T.StructType] = {
    DISASTER_EVENTS: T.StructType(
        [
            T.StructField("incident_no", T.LongType()),
            T.StructField("region_code", T.IntegerType()),
            T.StructField("month_raw", T.StringType()),
            T.StructField("hazard_type", T.StringType()),
            T.StructField("region_name", T.StringType()),
            T.StructField("event_year", T.IntegerType()),
            T.StructField("reported_at", T.TimestampType()),
            T.StructField("chronology", T.StringType()),
        ]
    ),
    CLIMATE_MONTHS: T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("obs_year", T.IntegerType()),
            T.StructField("month_raw", T.StringType()),
            T.StructField("event_count", T.LongType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("humidity", T.DoubleType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("rainfall", T.DoubleType()),
            T.StructField("submitted_at", T.TimestampType()),
        ]
    ),
    WEATHER_STATIONS: T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("station_name", T.StringType()),
            T.StructField("region_code", T.IntegerType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("elevation_m", T.DoubleType()),
            T.StructField("opened_on", T.DateType()),
        ]
    ),
    BOUNDARY_FEATURES: T.StructType(
        [
            T.StructField("feature_id", T.LongType()),
            T.StructField("namobj", T.StringType()),
            T.StructField("geometry_json", T.StringType()),
            T.StructField("province_code", T.IntegerType()),
        ]
    ),
}


class InputUnreadableError(RuntimeError):
    """An input table is missing or cannot be read; the message names it."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from `folder` with its declared schema.

    A table that lacks a declared column is an error, not a column of nulls.
    """
    path = table_path(folder, name)
    try:
        table = spark.read.schema(SCHEMAS[name]).parquet(path)
        if missing := set(SCHEMAS[name].names).difference(spark.read.parquet(path).columns):
            raise InputUnreadableError(f"input table {name!r} at {path} has no column {', '.join(sorted(missing))}")
        return table
    except AnalysisException as exc:
        raise InputUnreadableError(f"cannot read input table {name!r} at {path}: {exc}") from exc


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of new files arriving in a folder.

    A single Parquet file is also accepted; it is turned into a glob that matches
    only that file, since file streams list a folder or a pattern.
    """
    source = path
    if _is_file(spark, path):
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
