"""GeoJSON expressions for the speed map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_SCHEMA = "type string, geometry struct<type:string, coordinates:array<double>>, properties struct<speed:double>"

MAX_DOCUMENT_BYTES = 2**31 - 2**16
"""Each document is a single column value, which Spark limits to 2 GB."""

_MAX_FEATURE_BYTES = 170


def point_feature(longitude: Column, latitude: Column, speed: Column) -> Column:
    """Build a Point feature with speed as its only property."""
    geometry = F.struct(
        F.lit("Point").alias("type"), F.array(longitude, latitude).alias("coordinates")
    )
    properties = F.struct(speed.alias("speed"))
    return F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )


def feature_collection(points: Column) -> Column:
    """Serialize an array of (longitude, latitude, speed) structs as a FeatureCollection.

    The job fails if a document exceeds :data:`MAX_DOCUMENT_BYTES`.
    """
    features = F.transform(
        points,
        lambda point: point_feature(
            point["longitude"], point["latitude"], point["speed"]
        ),
    )
    json_length = F.aggregate(
        features,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.length(F.to_json(x)) + 1,
    )
    is_too_long = (F.size(points) > MAX_DOCUMENT_BYTES // _MAX_FEATURE_BYTES) & (
        json_length > MAX_DOCUMENT_BYTES
    )
    error_message = "A GeoJSON document cannot exceed 2 GB. Choose a finer key, or use geojson_features (one per line)."
    document = F.to_json(
        F.struct(F.lit("FeatureCollection").alias("type"), features.alias("features"))
    )
    return F.when(is_too_long, F.raise_error(error_message)).otherwise(document)
