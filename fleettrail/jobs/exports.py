"""GeoJSON exports for the speed map. The output path of an export must not already exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import geojson
from fleettrail.functions.numbers import all_finite
from fleettrail.operators.spreading import prevent_inlining, repartition_small_input
from fleettrail.session import checkpoint
from fleettrail.sources.result_dumps import parse_points

POINT_COLUMNS = ("longitude", "latitude", "speed")


def export_features(
    points: DataFrame, path: str, whole_only: bool = False
) -> DataFrame:
    """Write one Point feature per line and return the written features. Scales to any number of points."""
    feature = geojson.point_feature(*map(F.col, POINT_COLUMNS))
    filter_exportable_points(points, whole_only).select(
        feature.alias("feature")
    ).select("feature.*").write.json(path)
    return points.sparkSession.read.schema(geojson.FEATURE_SCHEMA).json(path)


def export_collections(
    points: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    whole_only: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Write one FeatureCollection per key and return them with ``feature_count``, ``speeds`` and ``bbox``.

    Features are sorted by the ``order_by`` columns, then by position and speed. Documents are stored as Parquet rows
    sorted by key, so a filter on the key skips every file but the one that contains it. Requires a single shuffle.
    """
    if not keys:
        raise ValueError(
            "Name at least one key column; export_features writes a map of all points."
        )
    point = F.struct(*dict.fromkeys([*order_by, *POINT_COLUMNS]))
    partitioned = filter_exportable_points(points, whole_only).repartitionByRange(*keys)
    grouped = (partitioned.distinct() if distinct else partitioned).groupBy(*keys)
    points_by_key = grouped.agg(F.sort_array(F.collect_list(point)).alias("_points"))
    bounds = (
        bound_fn(f"_points.{axis}")
        for bound_fn in (F.array_min, F.array_max)
        for axis in POINT_COLUMNS[:2]
    )
    documents = points_by_key.sortWithinPartitions(*keys).select(
        *keys,
        geojson.feature_collection(F.col("_points")).alias("geojson"),
        F.size("_points").cast("bigint").alias("feature_count"),
        F.col("_points.speed").alias("speeds"),
        F.array(*bounds).alias("bbox"),
    )
    documents.write.parquet(path)
    return points.sparkSession.read.schema(documents.schema).parquet(path)


def export_query_result(
    query_result: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    whole_only: bool = False,
) -> DataFrame:
    """Run :func:`export_collections` on points that are expensive to compute, such as a user's SQL query result.

    Range partitioning takes an extra pass to sample the keys, so the required rows and columns are checkpointed first.
    """
    points = filter_exportable_points(query_result, whole_only).select(
        *dict.fromkeys([*keys, *order_by, *POINT_COLUMNS])
    )
    return export_collections(checkpoint(points), path, keys, order_by)


def export_trips(breadcrumbs: DataFrame, path: str) -> DataFrame:
    """Write one FeatureCollection per positive ``trip_id``, with its points deduplicated and sorted by timestamp."""
    trip_points = breadcrumbs.select(*schemas.BREADCRUMB_SCHEMA).filter("trip_id > 0")
    return export_collections(trip_points, path, ["trip_id"], ["tstamp"], distinct=True)


def write_geojson_files(documents: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write each ``geojson`` document as a file that a map page can load, partitioned by ``keys``."""
    repartition_small_input(documents.select(*keys, "geojson")).write.partitionBy(
        *keys
    ).text(path)


def export_dumps(dumps: DataFrame, path: str, whole_only: bool = False) -> DataFrame:
    """Write the output of :func:`convert_dumps_to_geojson`, partitioned by ``map_path``, and return it."""
    maps = checkpoint(convert_dumps_to_geojson(dumps, whole_only))
    write_geojson_files(maps, ["map_path"], path)
    return maps


def convert_dumps_to_geojson(dumps: DataFrame, whole_only: bool = False) -> DataFrame:
    """Convert each query result dump to a FeatureCollection, with its ``map_path`` and summary statistics.

    If ``whole_only`` is set, keep only points whose speed is written in the dump without a fractional part.
    """
    points = parse_points(F.col("body"))
    if whole_only:
        points = F.filter(points, lambda point: point["whole_speed"])
    parsed_dumps = repartition_small_input(dumps).select(
        "file_path", prevent_inlining(points).alias("points")
    )
    return parsed_dumps.select(
        "file_path",
        F.concat(
            F.regexp_replace("file_path", r"\.tsv\z", ""), F.lit(".geojson")
        ).alias("map_path"),
        geojson.feature_collection(F.col("points")).alias("geojson"),
        F.expr("bigint(size(points)) AS feature_count"),
        F.expr("bigint(size(array_remove(points.whole_speed, false))) AS whole_count"),
        F.array_min("points.speed").alias("min_speed"),
        F.array_max("points.speed").alias("max_speed"),
        F.expr(
            "if(size(points) > 0, array(points[0].longitude, points[0].latitude), NULL) AS first_point"
        ),
    )


def filter_exportable_points(points: DataFrame, whole_only: bool) -> DataFrame:
    """Keep points with finite values, as JSON requires. With ``whole_only``, also require a whole-number speed."""
    finite_points = points.filter(all_finite(*POINT_COLUMNS))
    return finite_points.filter("speed = rint(speed)") if whole_only else finite_points
