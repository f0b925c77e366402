"""Publish speed maps as ``.geojson`` files that a map page loads by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.functions import geojson
from fleettrail.jobs import exports
from fleettrail.jobs.exports import POINT_COLUMNS
from fleettrail.jobs.warehouse import report
from fleettrail.operators import cells
from fleettrail.sinks import named_files
from fleettrail.sources.result_dumps import parse_points


def publish_tiles(
    breadcrumbs: DataFrame,
    folder: str,
    min_zoom: int = 10,
    max_zoom: int = 16,
    subtile_levels: int = 4,
) -> DataFrame:
    """Write the whole network to a new folder as ``<zoom>/<tile_x>/<tile_y>.geojson`` and return the written tiles.

    A tile contains one point per non-empty sub-tile, so each file has at most ``4 ** subtile_levels`` features
    regardless of the number of input readings.
    """
    tiles = cells.tile_points(breadcrumbs, min_zoom, max_zoom, subtile_levels)
    map_path = F.concat(F.concat_ws("/", "zoom", "tile_x", "tile_y"), F.lit(".geojson"))
    files = tiles.select(
        map_path.alias("map_path"),
        geojson.feature_collection(F.col("points")).alias("geojson"),
    )
    report("tiles published", {"files_written": named_files.write_files(files, folder)})
    return read_tiles(breadcrumbs.sparkSession, folder)


def read_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read each published tile's ``map_path`` and ``geojson``, with its ``feature_count``, ``speeds`` and ``bbox``."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.geojson"
    )
    parsed_tiles = files.select(
        F.substring_index("_metadata.file_path", "/", -3).alias("map_path"),
        F.col("value").alias("geojson"),
        F.from_json("value", f"features array<struct<{geojson.FEATURE_SCHEMA}>>")[
            "features"
        ].alias("features"),
    )
    coords_by_axis = [
        F.expr(f"transform(features, feature -> feature.geometry.coordinates[{axis}])")
        for axis in (0, 1)
    ]
    return parsed_tiles.select(
        "map_path",
        "geojson",
        F.size("features").cast("bigint").alias("feature_count"),
        F.col("features.properties.speed").alias("speeds"),
        F.array(
            *map(F.array_min, coords_by_axis), *map(F.array_max, coords_by_axis)
        ).alias("bbox"),
    )


def publish_map(points: DataFrame, path: str, whole_only: bool = False) -> None:
    """Write points, such as a query result, to a new file as one FeatureCollection of any size, preserving order."""
    feature = F.to_json(geojson.point_feature(*map(F.col, POINT_COLUMNS))).alias(
        "feature"
    )
    features = exports.filter_exportable_points(points, whole_only).select(feature)
    named_files.write_list(
        features, path, '{"type":"FeatureCollection","features":[\n', "]}\n"
    )


def publish_dump(
    spark: SparkSession, dump_path: str, path: str, whole_only: bool = False
) -> None:
    """Convert the query result dump at ``dump_path`` to a single new GeoJSON file."""
    points = spark.read.text(dump_path, wholetext=True).select(
        F.inline(parse_points(F.col("value")))
    )
    publish_map(points.filter("whole_speed") if whole_only else points, path)


def publish_dumps(dumps: DataFrame, folder: str, whole_only: bool = False) -> int:
    """Write the query result dumps to a new folder, each named after its ``file_path`` with a ``.geojson`` extension."""
    files_written = named_files.write_files(
        exports.convert_dumps_to_geojson(dumps, whole_only).select(
            "map_path", "geojson"
        ),
        folder,
    )
    return report("saved results published", {"files_written": files_written})[
        "files_written"
    ]
