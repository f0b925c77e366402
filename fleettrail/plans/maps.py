"""Filters, aggregations and exports for the speed map."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleettrail.functions.geo import Area
from fleettrail.jobs import exports, map_site
from fleettrail.jobs.warehouse import run_sql
from fleettrail.operators import cells, points, zones
from fleettrail.operators.points import PointFilter
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.plans.workspace import resolve_output_folder
from fleettrail.sinks.tables import Table, new_batch_label
from fleettrail.sources.datasets import Dataset
from fleettrail.sources.result_dumps import extract_dump_points

DOWNTOWN_CROSSING = Area(west=-122.655, east=-122.645, south=45.506, north=45.514)
MAIN_ROUTE_EVENING_PEAK = PointFilter(
    route_id=301,
    service_key="Weekday",
    direction="Out",
    hours=(datetime.time(16), datetime.time(18)),
)
READINGS_ON_KNOWN_ROUTES = """
    SELECT *, date(tstamp) AS reading_date FROM breadcrumb JOIN trip USING (trip_id) WHERE route_id <> -1
"""


def speeds_in_area(
    spark: SparkSession, folder: str, area: Area = DOWNTOWN_CROSSING
) -> DataFrame:
    """Return the stored speed points inside a small bounding box, across all trips."""
    area_points = points.filter_by_area(_read_breadcrumbs(spark, folder), area)
    return area_points.select("longitude", "latitude", "speed", "tstamp", "trip_id")


def speeds_by_trip_attrs(
    spark: SparkSession, folder: str, selection: PointFilter = MAIN_ROUTE_EVENING_PEAK
) -> DataFrame:
    """Filter the stored speed points by route, vehicle, service, direction and time."""
    filtered = points.select_points(
        *Dataset(spark, folder).tables("stored_breadcrumbs", "stored_trips"), selection
    )
    return filtered.select("trip_id", "vehicle_id", *points.TRACK_ORDER)


def speed_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored speed point with its colour on the map's red-to-green ramp."""
    return points.add_speed_colours(_read_breadcrumbs(spark, folder))


def speed_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speeds per web map tile at zoom levels 10 to 16."""
    return cells.speed_tiles(_read_breadcrumbs(spark, folder))


def map_point_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted, stratified sample of at most 20 points per map cell."""
    return cells.sample_points(_read_breadcrumbs(spark, folder))


def approx_cell_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches, then merge them to estimate distinct trips per map cell and week."""
    daily_summaries = cells.daily_cell_summaries(_read_breadcrumbs(spark, folder))
    summary_table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/cell_days",
        dict(daily_summaries.dtypes),
        "reading_date",
    )
    summary_table.replace(daily_summaries, new_batch_label("days"))
    return cells.weekly_cell_trips(summary_table.read())


def approx_busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the map cells that contain at least 0.2% of all readings."""
    return cells.busiest_cells(_read_breadcrumbs(spark, folder))


def congestion_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent slow map cells into congestion zones."""
    return zones.congestion_zones(_read_breadcrumbs(spark, folder))


def result_dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the speed points from saved query results."""
    return extract_dump_points(
        repartition_small_input(Dataset(spark, folder).table("result_dumps"))
    )


def speed_map_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    whole_only: bool = False,
) -> DataFrame:
    """Write each saved query result as a GeoJSON FeatureCollection."""
    dumps = Dataset(spark, folder).table("result_dumps")
    return exports.export_dumps(
        dumps, f"{resolve_output_folder(spark, output)}/maps", whole_only
    )


def geojson_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    whole_only: bool = False,
) -> DataFrame:
    """Write the stored facts as GeoJSON point features, one per line."""
    return exports.export_features(
        _read_breadcrumbs(spark, folder),
        f"{resolve_output_folder(spark, output)}/features",
        whole_only,
    )


def geojson_trip_collections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one GeoJSON FeatureCollection per stored trip."""
    return exports.export_trips(
        _read_breadcrumbs(spark, folder),
        f"{resolve_output_folder(spark, output)}/trips",
    )


def sql_map_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    query: str = READINGS_ON_KNOWN_ROUTES,
    keys: Sequence[str] = ("route_id", "direction", "reading_date"),
    order: Sequence[str] = ("tstamp", "trip_id"),
    whole_only: bool = False,
) -> DataFrame:
    """Write a SQL query result as one GeoJSON FeatureCollection per key (by default route, direction and day)."""
    points = run_sql(
        query, *Dataset(spark, folder).tables("stored_breadcrumbs", "stored_trips")
    )
    return exports.export_query_result(
        points,
        f"{resolve_output_folder(spark, output)}/collections",
        keys,
        order,
        whole_only,
    )


def map_site_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the whole network as one small ``<zoom>/<x>/<y>.geojson`` file per map tile and read the files back."""
    return map_site.publish_tiles(
        _read_breadcrumbs(spark, folder), resolve_output_folder(spark, output)
    )


def _read_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("stored_breadcrumbs")
