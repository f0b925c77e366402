"""Derive timestamps, speeds and breadcrumb fact rows from valid pings.

Trip sizes are computed before sorting. Functions that accept ``raw_pings`` (the pings before validation) compute
them from that DataFrame's trip column alone, which avoids running validation twice.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import geo, times
from fleettrail.functions.speeds import MAX_PLAUSIBLE_SPEED
from fleettrail.operators.ordering import (
    Analysis,
    Ordering,
    following,
    apply_ordered,
    max_group_rows,
    lag_struct,
    running_sum,
)

TRIP_DAY_KEYS = ("trip_id", "service_date")
"""Speeds are computed per trip and service date, because trip IDs are reused across dates."""

_PING_ORDER = (
    "act_time",
    "meters",
    "event_no_stop",
    "longitude",
    "latitude",
    "vehicle_id",
)
_RENAMES = {
    "event_no_trip": "trip_id",
    "gps_longitude": "longitude",
    "gps_latitude": "latitude",
}
_READING_COLUMNS = (
    "event_no_trip",
    "meters",
    "event_no_stop",
    "gps_longitude",
    "gps_latitude",
)


def decode_times(pings: DataFrame) -> DataFrame:
    """Parse each distinct ``(opd_date, act_time)`` pair into a service date, clock time and timestamp."""
    date_text = F.col("opd_date")
    seconds = F.col("act_time")
    pairs = (
        pings.dropna(subset=["opd_date", "act_time"])
        .groupBy(date_text, seconds)
        .agg(F.count("*").alias("pings"))
    )
    decoded = pairs.withColumns(
        {
            "date_token": times.date_token(date_text),
            "service_date": times.service_date(date_text),
            "clock": times.clock(seconds),
            "next_day": times.is_next_day(seconds),
        }
    )
    tstamp = F.when(
        F.col("clock").isNotNull(), times.timestamp_at(F.col("service_date"), seconds)
    )
    return decoded.withColumn("tstamp", tstamp)


def ping_time() -> Column:
    """Return the timestamp expression for a valid ping."""
    return times.timestamp_at(F.col("service_date"), F.col("act_time"))


def filter_in_service(pings: DataFrame) -> DataFrame:
    """Keep only pings from buses that were in service."""
    return pings.filter(f"event_no_trip <> {schemas.NO_TRIP}")


def ping_speeds(
    valid_pings: DataFrame, raw_pings: DataFrame | None = None
) -> DataFrame:
    """Return every valid ping with its ``seq`` in the trip, distance and time since the previous ping, and speed.

    A trip's first speed is backfilled from the second ping. A ping in the same second as the previous has null speed.
    """
    copy_no = F.col("copy_no")

    def mask_duplicates(name: str, fill_value: int | None) -> Column:
        return F.when(copy_no == 1, F.col(name)).otherwise(fill_value).alias(name)

    return _apply_in_trip_order(valid_pings, raw_pings, _replicate_steps).select(
        "service_date",
        "trip_id",
        (F.col("pings_so_far") - F.col("copies") + copy_no).alias("seq"),
        "vehicle_id",
        "tstamp",
        "longitude",
        "latitude",
        mask_duplicates("delta_meters", 0),
        mask_duplicates("delta_seconds", 0),
        mask_duplicates("speed", None),
    )


def facts(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None = None,
    keep_infinite: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Build breadcrumb fact rows, with ``service_date``, from in-service pings that have a non-null speed.

    A trip has at most one fact per second. With ``keep_infinite``, an odometer change within a second yields an extra
    fact with infinite speed. ``at_most``, a known upper bound on the ping count, may avoid computing trip sizes.
    """
    steps = _compute_in_service_steps(valid_pings, raw_pings, keep_infinite, at_most)
    return steps.filter("speed IS NOT NULL").select(
        *schemas.BREADCRUMB_SCHEMA, "service_date"
    )


def gaps(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None = None,
    threshold_seconds: int = 60,
) -> DataFrame:
    """Find reporting gaps within trips, each with the last known position before the gap."""
    steps = _compute_in_service_steps(valid_pings, raw_pings)
    return steps.filter(F.col("delta_seconds") > threshold_seconds).select(
        "service_date",
        "trip_id",
        times.timestamp_at(F.col("service_date"), F.col("before.act_time")).alias(
            "gap_start"
        ),
        F.col("tstamp").alias("gap_end"),
        F.col("delta_seconds").alias("gap_seconds"),
        F.col("delta_meters").alias("gap_meters"),
        "before.vehicle_id",
        "before.longitude",
        "before.latitude",
    )


def find_dead_spots(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None = None,
    threshold_seconds: int = 60,
    min_vehicles: int = 2,
) -> DataFrame:
    """Find grid cells where reporting gaps start, flagging those that affect ``min_vehicles`` or more as dead spots."""
    is_gap = F.col("delta_seconds") > threshold_seconds
    return (
        _compute_in_service_steps(valid_pings, raw_pings)
        .filter("delta_seconds > 0")
        .select("before.*", "delta_seconds")
        .withColumns(geo.cell_columns())
        .groupBy(*geo.CELL_KEYS)
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_gap).alias("gaps"),
            F.count_distinct(F.when(is_gap, F.col("vehicle_id"))).alias(
                "silent_vehicles"
            ),
            F.avg(is_gap.cast("int")).alias("gap_share"),
        )
        .filter("gaps > 0")
        .withColumn("dead_spot", F.col("silent_vehicles") >= min_vehicles)
    )


def daily_distances(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None = None,
    max_step_seconds: int = 120,
) -> DataFrame:
    """Sum odometer and GPS distances per vehicle and service date, excluding implausible steps."""
    steps = _compute_in_service_steps(valid_pings, raw_pings)
    max_meters = F.col("delta_seconds") * MAX_PLAUSIBLE_SPEED
    is_plausible = (
        F.col("delta_seconds").between(1, max_step_seconds)
        & F.col("delta_meters").between(0, max_meters)
        & (F.col("gps_meters") <= max_meters)
    )
    return (
        steps.withColumn("gps_meters", geo.distance_meters_from("before"))
        .filter(is_plausible)
        .groupBy("vehicle_id", "service_date")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("trip_id").alias("trips"),
            F.sum("delta_seconds").alias("tracked_seconds"),
            F.sum("delta_meters").alias("odometer_meters"),
            F.sum("gps_meters").alias("gps_meters"),
        )
        .withColumn("odometer_ratio", F.try_divide("odometer_meters", "gps_meters"))
    )


def deduplicate_pings(valid_pings: DataFrame) -> DataFrame:
    """Keep the minimum reading per vehicle and second, with the ping count and a flag for conflicting readings."""
    reading = F.struct(*_READING_COLUMNS)
    deduplicated = valid_pings.groupBy("vehicle_id", "service_date", "act_time").agg(
        F.min(reading).alias("kept"),
        F.count("*").alias("copies"),
        (F.min(reading) != F.max(reading)).alias("conflicting"),
    )
    return deduplicated.select(
        "vehicle_id", "service_date", "act_time", "kept.*", "copies", "conflicting"
    )


def _compute_in_service_steps(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None,
    keep_infinite: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    raw_pings = None if raw_pings is None else filter_in_service(raw_pings)
    return _apply_in_trip_order(
        filter_in_service(valid_pings),
        raw_pings,
        partial(_steps, keep_infinite=keep_infinite),
        at_most,
    )


def _apply_in_trip_order(
    valid_pings: DataFrame,
    raw_pings: DataFrame | None,
    analyse: Analysis,
    at_most: int | None = None,
) -> DataFrame:
    pings = valid_pings.withColumnsRenamed(_RENAMES).select(
        *TRIP_DAY_KEYS, *_PING_ORDER
    )
    trip_ids = (
        None
        if raw_pings is None
        else raw_pings.selectExpr("event_no_trip AS trip_id").filter("trip_id <> 0")
    )
    return apply_ordered(pings, TRIP_DAY_KEYS, _PING_ORDER, analyse, trip_ids, at_most)


def _steps(
    pings: DataFrame, ordering: Ordering, keep_infinite: bool = False
) -> DataFrame:
    """Deduplicate pings and add the ``copies`` count, the previous ping (``before``), the deltas from it and speed."""
    deduplicated = pings.groupBy(*pings.columns).agg(F.count("*").alias("copies"))
    with_neighbours = ordering.annotate(
        deduplicated,
        before=lag_struct("act_time", "meters", "longitude", "latitude", "vehicle_id"),
        after=following("act_time", "meters"),
        pings_so_far=running_sum(F.col("copies")),
    )
    meters = F.expr("meters - before.meters")
    seconds = F.expr("act_time - before.act_time")
    speed_from_prev = _speed(meters, seconds, keep_infinite)
    speed_to_next = _speed(
        F.expr("after.meters - meters"),
        F.expr("after.act_time - act_time"),
        keep_infinite,
    )
    # If a trip's first ping is duplicated, the second ping is a duplicate and has no speed to backfill from.
    speed = F.when(F.col("before").isNotNull(), speed_from_prev).when(
        F.col("copies") == 1, speed_to_next
    )
    columns = {
        "tstamp": ping_time(),
        "delta_meters": meters,
        "delta_seconds": seconds,
        "speed": speed,
    }
    return with_neighbours.withColumns(columns)


def _speed(meters: Column, seconds: Column, keep_infinite: bool) -> Column:
    speed = F.try_divide(meters, seconds)
    return (
        F.coalesce(speed, F.when(meters != 0, meters * float("inf")))
        if keep_infinite
        else speed
    )


def _replicate_steps(pings: DataFrame, ordering: Ordering) -> DataFrame:
    """Explode each step into ``copies`` rows numbered by ``copy_no``, repartitioning skewed steps in blocks first."""
    steps = _steps(pings, ordering)
    if not ordering.is_sliced:
        return steps.withColumn("copy_no", F.expr("explode(sequence(1L, copies))"))
    block_size = max_group_rows(steps.sparkSession)
    blocks = steps.withColumn(
        "first_copy", F.expr(f"explode(sequence(1L, copies, {block_size}L))")
    )
    num_partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.repartition(
        num_partitions, *TRIP_DAY_KEYS, "pings_so_far", "first_copy"
    )
    copy_no = F.expr(
        f"explode(sequence(first_copy, least(first_copy + {block_size - 1}, copies)))"
    )
    return repartitioned.withColumn("copy_no", copy_no).drop("first_copy")
