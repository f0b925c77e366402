"""Infer a polyline per route and direction from noisy GPS tracks, and project readings onto it.

Trips of typical length are resampled at the same fractions of their total distance. Each vertex is the median of
those samples, which makes it robust to GPS noise, detours and mislabelled trips.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import geo, speeds
from fleettrail.operators.despike import despike
from fleettrail.operators.ordering import (
    Ordering,
    apply_ordered,
    max_group_rows,
    lag_struct,
    running_sum,
)
from fleettrail.operators.points import clean_points, join_known_routes
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

LINE_KEYS = ("route_id", "direction")

_MEDIAN_ACCURACY = 200
_PROJECTED_SCHEMA = {
    "route_id": "bigint",
    "direction": "string",
    **schemas.BREADCRUMB_SCHEMA,
    "meters_along": "double",
    "meters_off": "double",
    "line_meters": "double",
}


def infer_route_lines(
    breadcrumbs: DataFrame,
    trips: DataFrame,
    spacing_meters: float = 50.0,
    length_tolerance: float = 0.15,
) -> DataFrame:
    """Return each line's vertices: ``vertex_no``, plane coordinates ``x`` and ``y``, ``meters_along`` and ``trips``.

    Trips off the median length by more than ``length_tolerance`` are excluded and counted in ``trips_left_out``.
    """
    steps = checkpoint(_steps(breadcrumbs, trips))
    trip_lengths = checkpoint(
        _join_line_keys(
            steps.groupBy("trip_id").agg(F.max("driven").alias("length")), trips
        )
    )
    moving_by_line = trip_lengths.filter("length > 0").groupBy(*LINE_KEYS)
    median_lengths = moving_by_line.agg(
        F.percentile_approx("length", 0.5, _MEDIAN_ACCURACY).alias("usual")
    )
    with_median = lookup(trip_lengths, checkpoint(median_lengths), LINE_KEYS, "inner")
    is_typical = F.abs(F.col("length") - F.col("usual")) <= length_tolerance * F.col(
        "usual"
    )
    outlier_counts = with_median.groupBy(*LINE_KEYS).agg(
        F.count_if(~is_typical).alias("trips_left_out")
    )
    typical_trips = with_median.filter(is_typical).withColumn(
        "segments", F.ceil(F.col("usual") / spacing_meters)
    )
    # Explode each step into the sample points that fall within it.
    samples = (
        lookup(steps.filter("step > 0"), typical_trips, ["trip_id"], "inner")
        .selectExpr(
            "*",
            "(driven - step) / length * segments AS start",
            "driven / length * segments AS end",
        )
        .withColumn("vertex_no", F.expr("explode(sequence(floor(start), floor(end)))"))
        .filter("vertex_no > start OR start = 0")
        .withColumn("share", F.expr("try_divide(vertex_no - start, end - start)"))
    )
    interpolated = {
        axis: F.expr(f"before.{axis} + share * ({axis} - before.{axis})")
        for axis in "xy"
    }
    medians = (
        F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias(axis)
        for axis, value in interpolated.items()
    )
    vertices = samples.groupBy(*LINE_KEYS, "vertex_no").agg(
        *medians, F.count("*").alias("trips")
    )
    line_window = Window.partitionBy(*LINE_KEYS).orderBy("vertex_no")
    segment_length = F.coalesce(
        F.hypot(*(F.col(axis) - F.lag(axis).over(line_window) for axis in "xy")),
        F.lit(0.0),
    )
    with_segments = vertices.join(outlier_counts, list(LINE_KEYS)).withColumn(
        "segment", segment_length
    )
    return with_segments.withColumn(
        "meters_along", F.sum("segment").over(line_window)
    ).drop("segment")


def to_line_strings(lines: DataFrame) -> DataFrame:
    """Convert each line to a GeoJSON LineString, with its length and its counts of included and excluded trips."""
    lon_lat = F.array(
        F.col("x") / geo.METERS_PER_DEGREE_EAST,
        F.col("y") / geo.METERS_PER_DEGREE_NORTH,
    )
    coordinates = F.sort_array(
        F.collect_list(F.struct("vertex_no", lon_lat.alias("place")))
    )["place"]
    return lines.groupBy(*LINE_KEYS).agg(
        F.min_by("trips", "vertex_no").alias("trips"),
        F.count("*").alias("vertices"),
        F.max("meters_along").alias("line_meters"),
        F.to_json(
            F.struct(
                F.lit("LineString").alias("type"), coordinates.alias("coordinates")
            )
        ).alias("geojson"),
        F.max("trips_left_out").alias("trips_left_out"),
    )


def project_readings(
    breadcrumbs: DataFrame, trips: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each clean point with a known route and direction, with its distance along and offset from its line.

    The distances are null where no trip moved enough to infer a line. To handle skew, a busy line's points are salted
    into shards of bounded size, and its vertices are replicated to each shard.
    """
    max_rows = max_group_rows(breadcrumbs.sparkSession)
    counts_by_line = _join_line_keys(
        breadcrumbs.groupBy("trip_id").count(), trips
    ).groupBy(*LINE_KEYS)
    shard_counts = counts_by_line.agg(F.ceil(F.sum("count") / max_rows).alias("shares"))
    points = lookup(
        _join_line_keys(clean_points(breadcrumbs), trips),
        shard_counts,
        LINE_KEYS,
        "inner",
    ).select(
        *LINE_KEYS,
        F.pmod(F.xxhash64(*schemas.BREADCRUMB_SCHEMA), "shares").alias("share"),
        *schemas.BREADCRUMB_SCHEMA,
    )
    replicated_vertices = lookup(lines, shard_counts, LINE_KEYS, "inner").selectExpr(
        *LINE_KEYS,
        "explode(sequence(0L, shares - 1)) AS share",
        "vertex_no",
        "x",
        "y",
        "meters_along",
    )
    shard_keys = [*LINE_KEYS, "share"]
    cogrouped = (
        points.withColumns(geo.plane_columns())
        .groupBy(*shard_keys)
        .cogroup(checkpoint(replicated_vertices).groupBy(*shard_keys))
    )
    return cogrouped.applyInArrow(_project_onto_line, schemas.to_ddl(_PROJECTED_SCHEMA))


def speeds_by_distance(
    projected: DataFrame, stretch_meters: int = 200, max_off_meters: float = 100.0
) -> DataFrame:
    """Aggregate speeds by line and distance bucket, using projected readings within ``max_off_meters`` of the line.

    Other readings are counted in ``points_left_out``. Those without a line are grouped under a null ``from_meters``.
    """
    bucket_start = (
        F.floor(F.col("meters_along") / stretch_meters) * stretch_meters
    ).alias("from_meters")
    is_close = F.col("meters_off") <= max_off_meters
    masked = projected.withColumns(
        {name: F.when(is_close, F.col(name)) for name in ("trip_id", "speed")}
    )
    return masked.groupBy(*LINE_KEYS, bucket_start).agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count("speed").alias("points"),
        F.count_if(speeds.is_slow()).alias("slow_points"),
        F.avg("speed").alias("mean_speed"),
        F.count_if(F.isnull("speed")).alias("points_left_out"),
    )


def _join_line_keys(df: DataFrame, trips: DataFrame) -> DataFrame:
    return join_known_routes(
        df, trips.select("trip_id", *LINE_KEYS).filter("direction IS NOT NULL")
    )


def _steps(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Drop GPS spikes, then add the previous point (``before``), ``step`` length and cumulative distance ``driven``."""

    def add_distances(points: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.annotate(
            points.select("trip_id", "seq", "x", "y"), before=lag_struct("x", "y")
        )
        with_step = with_previous.withColumn(
            "step", F.expr("coalesce(hypot(x - before.x, y - before.y), 0)")
        )
        return ordering.annotate(with_step, driven=running_sum(F.col("step")))

    despiked = (
        despike(_join_line_keys(breadcrumbs, trips))
        .filter("accepted")
        .withColumns(geo.plane_columns())
    )
    return apply_ordered(
        despiked,
        ["trip_id"],
        ["seq"],
        add_distances,
        sizes_from=breadcrumbs.filter("trip_id > 0"),
    )


def _project_onto_line(points: pa.Table, vertices: pa.Table) -> pa.Table:
    """Project each point in a shard onto the nearest segment of its line."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    line = vertices.sort_by("vertex_no").select(["x", "y", "meters_along"]).to_pylist()
    meters_along = np.zeros(len(points))
    meters_off = np.full(len(points), np.inf)
    for a, b in zip(line, line[1:]):
        dx = b["x"] - a["x"]
        dy = b["y"] - a["y"]
        px = x - a["x"]
        py = y - a["y"]
        fraction = ((px * dx + py * dy) / (dx * dx + dy * dy or 1.0)).clip(0, 1)
        distance = np.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)
        meters_along = np.where(
            distance < meters_off,
            a["meters_along"] + fraction * (b["meters_along"] - a["meters_along"]),
            meters_along,
        )
        meters_off = np.minimum(distance, meters_off)

    line_meters = np.full(len(points), line[-1]["meters_along"] if line else 0.0)
    projected = points.select([*LINE_KEYS, *schemas.BREADCRUMB_SCHEMA])
    for name, values in {
        "meters_along": meters_along,
        "meters_off": meters_off,
        "line_meters": line_meters,
    }.items():
        projected = projected.append_column(
            name, pa.array(values, mask=np.isinf(meters_off))
        )
    return projected
