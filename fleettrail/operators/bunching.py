"""Bus bunching detection: trips on the same route and direction that ran close together."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import geo, times
from fleettrail.operators.points import clean_points, join_known_routes
from fleettrail.operators.spreading import lookup

_LINE_KEYS = ("route_id", "direction")
_READING_COLUMNS = ("tstamp", "longitude", "latitude")


def find_bunched_trips(
    breadcrumbs: DataFrame,
    trips: DataFrame,
    max_seconds: int = 30,
    max_meters: int = 150,
) -> DataFrame:
    """Return each pair of trips with points close in both time and space, and the number of matching point pairs.

    Points are bucketed by space and time. Each point probes for later points of other trips in only the eight buckets
    that can contain a match, so the join scales with the number of matches rather than the size of the route.
    """
    # A polar orthographic projection never overestimates ground distance, so bucketing cannot miss a match.
    polar_radius = F.cos(F.radians("latitude")) * (
        geo.EARTH_RADIUS_METERS / (2 * max_meters)
    )
    t = times.period_index(F.col("tstamp"), max_seconds)
    u = polar_radius * F.cos(F.radians("longitude"))
    v = polar_radius * F.sin(F.radians("longitude"))

    with_routes = join_known_routes(
        clean_points(breadcrumbs), trips.filter("direction IS NOT NULL")
    )
    points = with_routes.select(
        "trip_id",
        *_LINE_KEYS,
        *_READING_COLUMNS,
        t.alias("t"),
        u.alias("u"),
        v.alias("v"),
    )
    bucketed = points.select(
        _bucket_key("t", "floor(u)", "floor(v)"),
        F.col("trip_id").alias("other_trip"),
        F.struct(*_LINE_KEYS, *_READING_COLUMNS).alias("other"),
    )
    probe_keys = [
        _bucket_key(f"t + {dt}", f"floor(u - 0.5) + {du}", f"floor(v - 0.5) + {dv}")
        for dt, du, dv in product((0, 1), repeat=3)
    ]
    probes = points.select(
        "trip_id",
        *_LINE_KEYS,
        *_READING_COLUMNS,
        F.explode(F.array(*probe_keys)).alias("box"),
    )

    # Join to trips before points, so that a trip with many points in one bucket is never joined to itself.
    bucket_trips = bucketed.select("box", "other_trip").distinct()
    candidates = lookup(probes, bucket_trips, ["box"], "inner").filter(
        "trip_id <> other_trip"
    )
    matches = (
        lookup(candidates, bucketed, ["box", "other_trip"], "inner")
        .filter("route_id = other.route_id AND direction = other.direction")
        .filter(
            "tstamp < other.tstamp OR (tstamp = other.tstamp AND trip_id < other_trip)"
        )
        .filter(
            times.seconds_between(F.col("tstamp"), F.col("other.tstamp")) <= max_seconds
        )
        .withColumn("meters", geo.distance_meters_from("other"))
        .filter(F.col("meters") <= max_meters)
    )
    pair_keys = (
        F.least("trip_id", "other_trip").alias("trip_a"),
        F.greatest("trip_id", "other_trip").alias("trip_b"),
    )
    return matches.groupBy(*pair_keys, "route_id", "direction").agg(
        F.count("*").alias("meetings"),
        F.expr("min(if(trip_id < other_trip, tstamp, other.tstamp)) AS first_met"),
        F.min("meters").alias("min_meters"),
    )


def _bucket_key(*coordinates: str) -> Column:
    """Hash the route, direction and bucket coordinates into a single join key to keep the join narrow."""
    return F.xxhash64(*_LINE_KEYS, *map(F.expr, coordinates)).alias("box")
