"""Queries on the breadcrumb table, which may contain duplicate loads, implausible speeds and rows with no trip."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import speeds, times
from fleettrail.functions.geo import Area
from fleettrail.functions.numbers import all_finite
from fleettrail.operators.ordering import Analysis, Ordering, apply_ordered, row_number
from fleettrail.operators.spreading import earliest, lookup

TRACK_ORDER = ("tstamp", "longitude", "latitude", "speed")


@dataclass(frozen=True)
class PointFilter:
    """Optional filters for selecting speed points. Ranges are start-inclusive and end-exclusive."""

    route_id: int | None = None
    vehicle_id: int | None = None
    service_key: str | None = None
    direction: str | None = None
    dates: tuple[datetime.date, datetime.date] | None = None
    hours: tuple[datetime.time, datetime.time] | None = None
    """Time-of-day range. Wraps around midnight if the end is before the start."""


def filter_usable_rows(breadcrumbs: DataFrame) -> DataFrame:
    """Return rows with a valid trip id, finite coordinates and a plausible speed, keeping duplicates."""
    is_usable = (
        (F.col("trip_id") > 0)
        & all_finite("longitude", "latitude")
        & speeds.is_plausible()
    )
    return breadcrumbs.select(*schemas.BREADCRUMB_SCHEMA).filter(is_usable)


def clean_points(breadcrumbs: DataFrame) -> DataFrame:
    """Return deduplicated usable rows, so that loading a trip twice does not affect downstream analyses."""
    return filter_usable_rows(breadcrumbs).distinct()


def apply_along_tracks(breadcrumbs: DataFrame, transform: Analysis) -> DataFrame:
    """Apply ``transform`` to each trip's clean points in track order."""
    return apply_ordered(
        filter_usable_rows(breadcrumbs),
        ["trip_id"],
        TRACK_ORDER,
        lambda rows, ordering: transform(rows.distinct(), ordering),
        sizes_from=breadcrumbs.filter("trip_id > 0"),
    )


def join_known_routes(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join ``rows`` to the trips that have a known route."""
    return lookup(
        rows, trips.filter(f"route_id <> {schemas.UNKNOWN_ROUTE}"), ["trip_id"], "inner"
    )


def filter_by_area(breadcrumbs: DataFrame, area: Area) -> DataFrame:
    """Return rows inside ``area`` that have a finite speed."""
    return breadcrumbs.filter(area.contains() & all_finite("speed"))


def select_points(
    breadcrumbs: DataFrame, trips: DataFrame, point_filter: PointFilter
) -> DataFrame:
    """Return rows of stored trips that match ``point_filter`` and have a finite speed, adding ``vehicle_id``."""
    for name in ("route_id", "vehicle_id", "service_key", "direction"):
        if (filter_value := getattr(point_filter, name)) is not None:
            trips = trips.filter(F.col(name) == filter_value)
    rows = breadcrumbs.filter(all_finite("speed"))
    tstamp = F.col("tstamp")
    if point_filter.dates:
        start, end = (F.lit(day).cast("timestamp_ntz") for day in point_filter.dates)
        rows = rows.filter((tstamp >= start) & (tstamp < end))
    if point_filter.hours:
        start, end = (
            bound.hour * 3600 + bound.minute * 60 + bound.second
            for bound in point_filter.hours
        )
        seconds = times.whole_seconds_between(
            tstamp.cast("date").cast("timestamp_ntz"), tstamp
        )
        rows = rows.filter(
            (seconds >= start) & (seconds < end)
            if start <= end
            else (seconds >= start) | (seconds < end)
        )
    return lookup(rows, trips.select("trip_id", "vehicle_id"), ["trip_id"], "inner")


def get_trip_tracks(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Return distinct rows with a finite speed for the given trips, numbered in track order as ``seq``."""
    rows = lookup(
        breadcrumbs.select(*schemas.BREADCRUMB_SCHEMA).filter(all_finite("speed")),
        trips,
        ["trip_id"],
        "inner",
    )
    return apply_ordered(rows, ["trip_id"], TRACK_ORDER, numbered_once)


def numbered_once(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate rows and add a per-key row number as ``seq``."""
    return ordering.annotate(rows.distinct(), seq=row_number())


def best_recorded_trips(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trip with the most distinct points for each known route."""
    counts = (
        breadcrumbs.select(*schemas.BREADCRUMB_SCHEMA)
        .filter(all_finite("speed"))
        .distinct()
        .groupBy("trip_id")
        .count()
    )
    with_routes = join_known_routes(counts, trips.select("trip_id", "route_id"))
    return earliest(with_routes, ["route_id"], [-F.col("count"), "trip_id"]).drop(
        "count"
    )


def add_speed_colours(breadcrumbs: DataFrame) -> DataFrame:
    """Add the speed ``band`` and its colour from the map's colour ramp, dropping null and NaN speeds."""
    speed = F.col("speed")
    return breadcrumbs.filter(~F.isnan(speed)).withColumns(
        {"band": speeds.band(speed), **speeds.colour_columns(speed)}
    )
