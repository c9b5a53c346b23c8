"""Reading the raw tables and writing result tables."""

from hazardlens.sources.tables import (
    BOUNDARY_FEATURES,
    CLIMATE_MONTHS,
    DISASTER_EVENTS,
    SCHEMAS,
    WEATHER_STATIONS,
    InputUnreadableError,
    read_table,
    stream_table,
    table_path,
)
from hazardlens.sources.csv_tables import read_csv_table
from hazardlens.sources.geojson import read_geojson_features, write_geojson_features
from hazardlens.sources.store import TableStore, output_root

__all__ = [
    "BOUNDARY_FEATURES",
    "CLIMATE_MONTHS",
    "DISASTER_EVENTS",
    "SCHEMAS",
    "WEATHER_STATIONS",
    "InputUnreadableError",
    "TableStore",
    "output_root",
    "read_csv_table",
    "read_geojson_features",
    "read_table",
    "stream_table",
    "table_path",
    "write_geojson_features",
]
