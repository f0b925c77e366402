"""Service performance analysis of the stored trips and routes."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.functions.geo import Area
from fleettrail.operators import bunching, points, quality, routes, tracks
from fleettrail.operators.despike import despike
from fleettrail.operators.simplify import simplify
from fleettrail.plans.maps import DOWNTOWN_CROSSING
from fleettrail.session import checkpoint
from fleettrail.sources.datasets import Dataset


def trip_track(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered speed points of each route's best-recorded trip."""
    breadcrumbs, trips = _read_breadcrumbs_and_trips(spark, folder)
    track_points = points.get_trip_tracks(
        breadcrumbs, checkpoint(points.best_recorded_trips(breadcrumbs, trips))
    )
    return track_points.select("route_id", "trip_id", "seq", *points.TRACK_ORDER)


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each trip's time range, distance and speed."""
    return tracks.trip_summaries(*_read_breadcrumbs_and_trips(spark, folder))


def area_passes(
    spark: SparkSession, folder: str, area: Area = DOWNTOWN_CROSSING
) -> DataFrame:
    """Return every pass of a bus through a small bounding box, with its times, speed and heading."""
    return tracks.area_passes(_read_breadcrumbs(spark, folder), area)


def standstill_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and duration of each period in which a bus was stationary for at least a minute."""
    return tracks.find_standstills(_read_breadcrumbs(spark, folder))


def track_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every track at 30-second intervals, for playback and comparison."""
    return tracks.resample(_read_breadcrumbs(spark, folder))


def track_despike(spark: SparkSession, folder: str) -> DataFrame:
    """Return every point with a flag for physically implausible GPS jumps."""
    return despike(_read_breadcrumbs(spark, folder)).drop("speed")


def track_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each track to the points needed to draw it within a 25-metre tolerance."""
    return simplify(_read_breadcrumbs(spark, folder))


def vehicle_trip_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag overlapping trips of the same vehicle, and compute the layover before each trip."""
    return tracks.trip_overlaps(*_read_breadcrumbs_and_trips(spark, folder))


def trip_service_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored trips whose service key, such as a placeholder's Weekday, does not match the day they ran."""
    return quality.find_service_conflicts(*_read_breadcrumbs_and_trips(spark, folder))


def bus_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of trips on the same route and direction that ran close together."""
    return bunching.find_bunched_trips(*_read_breadcrumbs_and_trips(spark, folder))


def trip_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag trips that ran unusually slow or fast for their route."""
    return routes.speed_outliers(*_read_breadcrumbs_and_trips(spark, folder))


def route_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speeds by route, direction, service and hour of day, with exact percentiles."""
    return routes.speed_profile(*_read_breadcrumbs_and_trips(spark, folder))


def route_speed_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each colour band by route and direction, with route and network totals."""
    return routes.speed_bands(*_read_breadcrumbs_and_trips(spark, folder))


def route_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's daily mean speed with its trailing week and the same day a week earlier."""
    return routes.speed_trend(*_read_breadcrumbs_and_trips(spark, folder))


def slowest_route_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five map cells on each route where buses are most often slow."""
    return routes.slowest_cells(*_read_breadcrumbs_and_trips(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate speed quantiles per route, for dashboards and for tuning the colour ramp."""
    return routes.approximate_quantiles(*_read_breadcrumbs_and_trips(spark, folder))


def _read_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("stored_breadcrumbs")


def _read_breadcrumbs_and_trips(spark: SparkSession, folder: str) -> list[DataFrame]:
    return Dataset(spark, folder).tables("stored_breadcrumbs", "stored_trips")
