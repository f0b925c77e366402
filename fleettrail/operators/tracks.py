"""Analyses of each trip's time-ordered track points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import geo, times
from fleettrail.operators.ordering import (
    Ordering,
    apply_ordered,
    max_before,
    lag_struct,
    running_sum,
)
from fleettrail.operators.points import apply_along_tracks
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint


def trip_summaries(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Summarize each trip's time span, distance and speed, with its stored route and vehicle."""

    def summarize(points: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.annotate(
            points, before=lag_struct("longitude", "latitude")
        )
        return with_previous.groupBy("trip_id").agg(
            *_time_span_aggregates(),
            F.count("*").alias("points"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            F.coalesce(F.sum(geo.distance_meters_from("before")), F.lit(0.0)).alias(
                "gps_meters"
            ),
        )

    summaries = apply_along_tracks(breadcrumbs, summarize)
    return trips.select("trip_id", "route_id", "vehicle_id").join(
        summaries, "trip_id", "right"
    )


def runs(breadcrumbs: DataFrame, condition: Column, max_gap_seconds: int) -> DataFrame:
    """Return points matching ``condition``, with ``run_no`` numbering each trip's consecutive runs of them."""
    gap = times.seconds_between(F.col("before.tstamp"), F.col("tstamp"))
    is_run_start = F.when(
        F.col("before.belongs") & (gap <= max_gap_seconds), 0
    ).otherwise(1)

    def number_runs(points: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.annotate(
            points.withColumn("belongs", condition),
            before=lag_struct("tstamp", "belongs"),
        )
        return ordering.annotate(
            with_previous.filter("belongs"), run_no=running_sum(is_run_start)
        )

    return apply_along_tracks(breadcrumbs, number_runs).drop("belongs", "before")


def area_passes(
    breadcrumbs: DataFrame, area: geo.Area, max_gap_seconds: int = 300
) -> DataFrame:
    """Return each pass of a trip through ``area``, with entry and exit times, mean speed and east/west heading."""
    position = F.struct("tstamp", "longitude")
    longitude_delta = F.max(position)["longitude"] - F.min(position)["longitude"]
    trips_in_area = checkpoint(
        breadcrumbs.filter(area.contains()).select("trip_id").distinct()
    )
    return (
        runs(
            lookup(breadcrumbs, trips_in_area, ["trip_id"], "left_semi"),
            area.contains(),
            max_gap_seconds,
        )
        .groupBy("trip_id", F.col("run_no").alias("pass_no"))
        .agg(
            F.min("tstamp").alias("entered_at"),
            F.max("tstamp").alias("left_at"),
            F.count("*").alias("points"),
            F.avg("speed").alias("mean_speed"),
            F.when(longitude_delta > 0, "east")
            .when(longitude_delta < 0, "west")
            .alias("heading"),
        )
    )


def find_standstills(
    breadcrumbs: DataFrame,
    speed_threshold: float = 0.5,
    max_gap_seconds: int = 60,
    min_seconds: int = 60,
) -> DataFrame:
    """Return the location and duration of each period in which a bus was stationary."""
    return (
        runs(breadcrumbs, F.col("speed") < speed_threshold, max_gap_seconds)
        .groupBy("trip_id", "run_no")
        .agg(
            *_time_span_aggregates(),
            F.count("*").alias("points"),
            F.avg("longitude").alias("longitude"),
            F.avg("latitude").alias("latitude"),
        )
        .filter(F.col("duration_seconds") >= min_seconds)
        .drop("run_no")
    )


def resample(
    breadcrumbs: DataFrame, tick_seconds: int = 30, max_gap_seconds: int = 120
) -> DataFrame:
    """Resample tracks at a fixed interval, interpolating short gaps. ``observed`` marks ticks with an actual point."""
    value_cols = ("longitude", "latitude", "speed")

    def deduplicate_and_lag(points: DataFrame, ordering: Ordering) -> DataFrame:
        deduped = points.groupBy("trip_id", "tstamp").agg(
            F.min(F.struct(*value_cols)).alias("least")
        )
        return ordering.annotate(
            deduped.select("trip_id", "tstamp", "least.*"),
            before=lag_struct("tstamp", *value_cols),
        )

    # Each point generates the ticks in the interval (previous timestamp, current timestamp].
    curr_ts = F.col("tstamp")
    prev_ts = F.col("before.tstamp")
    tick = F.col("tick")
    gap = F.col("gap")
    is_short_gap = gap <= max_gap_seconds
    first, last = (
        times.period_index(ts, tick_seconds)
        for ts in (F.when(is_short_gap, prev_ts).otherwise(curr_ts), curr_ts)
    )
    ticks = (
        apply_along_tracks(breadcrumbs, deduplicate_and_lag)
        .withColumn("gap", times.seconds_between(prev_ts, curr_ts))
        .withColumn("tick_no", F.explode(F.sequence(first, last)))
        .withColumn("tick", times.period_start(F.col("tick_no"), tick_seconds))
        .filter((tick == curr_ts) | (is_short_gap & (tick > prev_ts)))
        .withColumns(
            {
                "observed": tick == curr_ts,
                "share": times.seconds_between(prev_ts, tick) / gap,
            }
        )
    )
    interpolated = (
        f"if(observed, {name}, before.{name} + share * ({name} - before.{name})) AS {name}"
        for name in value_cols
    )
    return ticks.selectExpr("trip_id", "tick", *interpolated, "observed")


def trip_overlaps(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """For each trip, count the overlapping trips of the same vehicle and compute the preceding layover.

    Avoids a self-join, because the default vehicle id has many concurrent trips. A sweep line over each vehicle's
    start and end events gives the count: trips started by this trip's end, minus those that ended before its start.
    """
    vehicle_trips = trips.filter("trip_id > 0 AND vehicle_id IS NOT NULL").select(
        "trip_id", "vehicle_id"
    )
    spans = breadcrumbs.groupBy("trip_id").agg(
        F.min("tstamp").alias("started_at"), F.max("tstamp").alias("ended_at")
    )
    trip_cols = ("trip_id", "vehicle_id", "started_at", "ended_at")
    events = lookup(spans, vehicle_trips, ["trip_id"], "inner").selectExpr(
        *trip_cols, "posexplode(array(started_at, ended_at)) AS (is_end, moment)"
    )
    is_end = F.col("is_end")
    layover = times.whole_seconds_between(F.col("busy_until"), F.col("started_at"))

    def sweep(subset: DataFrame, ordering: Ordering) -> DataFrame:
        busy_until = max_before(F.when(is_end == 0, F.col("ended_at")))
        cumulative = ordering.annotate(
            subset,
            begun=running_sum(1 - is_end),
            ended=running_sum(is_end),
            busy_until=busy_until,
        )
        return cumulative.groupBy(*trip_cols).agg(
            F.expr("sum(if(is_end = 1, begun, -ended)) - 1").alias("overlapping_trips"),
            F.max(F.when(is_end == 0, layover)).alias("layover_seconds"),
        )

    return apply_ordered(
        events,
        ["vehicle_id"],
        ["moment", "is_end", "trip_id"],
        sweep,
        sizes_from=vehicle_trips.union(vehicle_trips),
    )


def _time_span_aggregates() -> list[Column]:
    start, end = F.min("tstamp"), F.max("tstamp")
    duration = times.whole_seconds_between(start, end)
    return [
        start.alias("started_at"),
        end.alias("ended_at"),
        duration.alias("duration_seconds"),
    ]
