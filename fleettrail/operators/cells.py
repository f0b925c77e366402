"""Speed map aggregations by grid cell and web map tile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import geo, speeds, times
from fleettrail.functions.geo import CELL_KEYS
from fleettrail.functions.numbers import all_finite
from fleettrail.operators.points import clean_points

_TRIP_SKETCH_BITS = 13
"""8192 HyperLogLog registers: at most 8 KB per sketch, and a standard error of about 1.2 percent."""


def assign_cells(breadcrumbs: DataFrame) -> DataFrame:
    """Return clean points with their grid cell columns."""
    return clean_points(breadcrumbs).withColumns(geo.cell_columns())


def additive_speed_aggregates() -> list[Column]:
    """Return aggregates that can be rolled up by summing: ``points``, ``slow_points`` and ``speed_sum``."""
    return [
        F.count("*").alias("points"),
        F.count_if(speeds.is_slow()).alias("slow_points"),
        F.sum("speed").alias("speed_sum"),
    ]


def speed_tiles(
    breadcrumbs: DataFrame, min_zoom: int = 10, max_zoom: int = 16
) -> DataFrame:
    """Aggregate points, trips and speeds per web map tile at each zoom level, rolling up from ``max_zoom``."""
    base_tiles = (
        clean_points(breadcrumbs)
        .withColumns(geo.tile_columns(max_zoom))
        .groupBy("trip_id", "tile_x", "tile_y")
        .agg(*additive_speed_aggregates())
    )
    pyramid = base_tiles.withColumn(
        "zoom", F.expr(f"explode(sequence({min_zoom}, {max_zoom}))")
    ).withColumns(
        {
            axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)")
            for axis in ("tile_x", "tile_y")
        }
    )
    return pyramid.groupBy("zoom", "tile_x", "tile_y").agg(
        F.sum("points").alias("points"),
        F.count_distinct("trip_id").alias("trips"),
        F.sum("slow_points").alias("slow_points"),
        (F.sum("speed_sum") / F.sum("points")).alias("mean_speed"),
    )


def tile_points(
    breadcrumbs: DataFrame, min_zoom: int, max_zoom: int, zoom_offset: int
) -> DataFrame:
    """Downsample each web map tile to a ``points`` array holding the mean position and speed of each sub-tile.

    Sub-tiles are ``zoom_offset`` zoom levels deeper and are sorted west to east, then north to south. Readings are
    aggregated once at the deepest zoom level and rolled up from there.
    """
    axes = ("tile_x", "tile_y")
    measures = ("longitude", "latitude", "speed")
    sums = [F.sum(name).alias(name) for name in (*measures, "readings")]
    points = clean_points(breadcrumbs).withColumns(
        {**geo.tile_columns(max_zoom + zoom_offset), "readings": F.lit(1)}
    )
    pyramid = (
        points.groupBy(*axes)
        .agg(*sums)
        .withColumn("zoom", F.expr(f"explode(sequence({min_zoom}, {max_zoom}))"))
    )
    sub_tile_keys = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS sub_{axis}") for axis in axes
    )
    point = F.struct(
        *(f"sub_{axis}" for axis in axes),
        *(F.expr(f"{name} / readings AS {name}") for name in measures),
    )
    tile_keys = (
        F.expr(f"shiftright(sub_{axis}, {zoom_offset}) AS {axis}") for axis in axes
    )
    sub_tiles = pyramid.groupBy("zoom", *sub_tile_keys).agg(*sums)
    return sub_tiles.groupBy("zoom", *tile_keys).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )


def daily_cell_summaries(breadcrumbs: DataFrame) -> DataFrame:
    """Compute the reading count and a bounded-size HyperLogLog sketch of trip IDs per cell and day."""
    return (
        _with_cell_columns(breadcrumbs)
        .filter("trip_id > 0")
        .groupBy(*CELL_KEYS, F.col("tstamp").cast("date").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("trip_id", _TRIP_SKETCH_BITS).alias("trip_sketch"),
        )
    )


def weekly_cell_trips(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into readings, active days and approximate distinct trips per cell and week."""
    return summaries.groupBy(
        *CELL_KEYS, times.week_start(F.col("reading_date")).alias("week_start")
    ).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("trip_sketch")).alias("trips"),
    )


def busiest_cells(breadcrumbs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return cells that contain at least ``min_share`` of all readings.

    The counts are exact. The service area bounds the number of cells, so each task's partial aggregates are already
    as small as a frequent-items sketch and, unlike a sketch, are merged in parallel.
    """
    readings = _with_cell_columns(breadcrumbs)
    counts = readings.groupBy(*CELL_KEYS).agg(F.count("*").alias("readings"))
    with_total = counts.withColumn(
        "total_readings", readings.agg(F.count("*")).scalar()
    )
    return with_total.filter(F.col("readings") >= min_share * F.col("total_readings"))


def sample_points(breadcrumbs: DataFrame, per_cell: int = 20) -> DataFrame:
    """Sample points uniformly within each cell. ``weight`` is the number of points each sampled row represents.

    Points with the smallest hashes are selected, so the result is independent of row order and each task shuffles
    only its top ``per_cell`` candidates for a cell.
    """
    points = assign_cells(breadcrumbs)
    hash_window = Window.partitionBy(*CELL_KEYS).orderBy(
        F.xxhash64(*schemas.BREADCRUMB_SCHEMA), *schemas.BREADCRUMB_SCHEMA
    )
    sampled = points.withColumn("pick_no", F.row_number().over(hash_window)).filter(
        F.col("pick_no") <= per_cell
    )
    weights = points.groupBy(*CELL_KEYS).agg(
        F.greatest(F.count("*") / per_cell, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, list(CELL_KEYS)).select(
        *CELL_KEYS, "pick_no", *schemas.BREADCRUMB_SCHEMA, "weight"
    )


def _with_cell_columns(breadcrumbs: DataFrame) -> DataFrame:
    return breadcrumbs.filter(all_finite("longitude", "latitude")).withColumns(
        geo.cell_columns()
    )
