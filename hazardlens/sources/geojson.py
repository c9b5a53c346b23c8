"""GeoJSON feature collections as boundary rows, and rows as GeoJSON features."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.sources.tables import InputUnreadableError

_FEATURE = "id string, properties map<string,string>, geometry string"


def read_geojson_features(
    spark: SparkSession, path: str | list[str], name_property: str = "NAMOBJ", one_feature_per_line: bool = False
) -> DataFrame:
    """Read GeoJSON into the columns of the boundary table.

    `path` names files, folders or patterns. A file that holds one FeatureCollection is read
    by one task, so split large collections into many files; newline-delimited features
    (`one_feature_per_line=True`) split freely. `feature_id` and `province_code` come from
    the properties of these names (the feature's own id standing in for the first) and are
    null without them. Geometry stays as written and is parsed by `parse_boundaries`. A file
    that is no GeoJSON stops the read with an error that names it.
    """
    reader = spark.read.option("mode", "FAILFAST")
    try:
        if one_feature_per_line:
            features = reader.schema(_FEATURE).json(path)
        else:
            features = reader.schema(f"features array<struct<{_FEATURE.replace(' string', ':string').replace(' map', ':map')}>>").option("multiLine", True).json(path)
            whole = F.raise_error(F.concat(F.lit("no GeoJSON feature collection: "), F.col("_metadata.file_path"))).cast(features.schema["features"].dataType)
            features = features.select(F.inline(F.coalesce("features", whole)))
    except AnalysisException as exc:
        raise InputUnreadableError(f"cannot read GeoJSON boundaries at {path}: {exc}") from exc
    properties = F.col("properties")
    return features.select(
        F.coalesce(properties["feature_id"], "id").try_cast("bigint").alias("feature_id"),
        properties[name_property].alias("namobj"), F.col("geometry").alias("geometry_json"),
        properties["province_code"].try_cast("int").alias("province_code"),
    )


def write_geojson_features(df: DataFrame, path: str, geometry: str, **properties: str) -> None:
    """Write one GeoJSON feature per line and row; `properties` maps their names to columns."""
    values = F.struct(*(F.col(column).alias(name) for name, column in properties.items()))
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'), F.to_json(values, {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'), F.coalesce(geometry, F.lit("null")), F.lit("}"),
    )
    # a line break inside the geometry's text would end the line
    df.select(F.regexp_replace(feature, "[\r\n]+", " ").alias("value")).write.text(path)
