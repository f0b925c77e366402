"""Transit network analysis: stop patterns per route and transfers between routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import times
from fleettrail.operators import calls, trips
from fleettrail.operators.motion import TRIP_DAY_KEYS
from fleettrail.operators.ordering import Ordering, apply_ordered, row_number
from fleettrail.operators.spreading import prevent_inlining, earliest, lookup
from fleettrail.session import checkpoint

_LINE_KEYS = ["route_id", "direction"]


def stop_patterns(stop_events: DataFrame) -> DataFrame:
    """Return each distinct stop sequence per route and direction, with its differences from the primary pattern.

    A run is a trip on one service date; consecutive duplicate stops count once. Patterns are ranked by run count
    descending, then by length descending, then by their stops. The top-ranked pattern is the primary one.
    """
    departures = calls.sequence_calls(stop_events).filter(
        "location_id IS DISTINCT FROM next.location_id"
    )
    stops = F.sort_array(F.collect_list(F.struct("seq", "location_id")))["location_id"]
    runs = _join_line_keys(
        departures.groupBy(*TRIP_DAY_KEYS).agg(stops.alias("stops")), stop_events
    )
    patterns = runs.groupBy(*_LINE_KEYS, "stops").agg(
        F.count("*").alias("runs"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    patterns = checkpoint(
        patterns.selectExpr("*", "-runs AS rarity", "-size(stops) AS shortness")
    )
    sort_keys = ["rarity", "shortness", "stops"]

    def rank_patterns(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.annotate(df, pattern_no=row_number())

    primary = earliest(patterns, _LINE_KEYS, sort_keys).selectExpr(
        *_LINE_KEYS, "stops AS usual"
    )
    return lookup(
        apply_ordered(patterns, _LINE_KEYS, sort_keys, rank_patterns),
        primary,
        _LINE_KEYS,
    ).selectExpr(
        *_LINE_KEYS,
        "int(pattern_no) AS pattern_no",
        "stops",
        "runs",
        "first_date",
        "last_date",
        "sort_array(array_except(usual, stops)) AS skipped_stops",
        "sort_array(array_except(stops, usual)) AS extra_stops",
    )


def transfer_waits(
    stop_events: DataFrame, min_seconds: int = 60, max_seconds: int = 3600
) -> DataFrame:
    """Aggregate connection counts and wait times per stop for transfers between routes, by direction.

    Each arrival is matched to the other route's earliest bus within the wait bounds, regardless of service date.

    To avoid a pairwise join of buses, time is bucketed into periods of ``max_seconds``, and each route gets a sorted
    timetable per stop and period with at most one entry per second. Arrivals are matched to the timetables by binary
    search, so a busy stop is distributed across as many tasks as it has periods.
    """
    epoch_second = F.unix_date("service_date").cast(
        "bigint"
    ) * times.SECONDS_PER_DAY + F.col("arrive_time")
    enriched_calls = _join_line_keys(
        calls.filter_valid_calls(stop_events).distinct(), stop_events
    )
    per_second = enriched_calls.groupBy(
        "location_id", *_LINE_KEYS, epoch_second.alias("second")
    )
    bus_counts = checkpoint(per_second.agg(F.count("*").alias("buses")))

    def get_period(offset_seconds: int) -> Column:
        return F.floor((F.col("second") - offset_seconds) / max_seconds)

    bucketed = bus_counts.withColumn(
        "period",
        F.explode(F.sequence(get_period(max_seconds), get_period(min_seconds))),
    )
    timetables = bucketed.groupBy("location_id", "period", *_LINE_KEYS).agg(
        F.sort_array(F.collect_list("second"))
    )
    timetables = timetables.toDF(
        "location_id", "period", "to_route", "to_direction", "timetable"
    )
    candidates = lookup(
        bus_counts.withColumn("period", get_period(0)),
        timetables,
        ["location_id", "period"],
        "inner",
    )
    wait = _first_at_least(F.col("timetable"), F.col("second") + min_seconds) - F.col(
        "second"
    )
    waits = candidates.filter("route_id <> to_route").withColumn(
        "wait", prevent_inlining(wait)
    )

    connections = waits.filter(F.col("wait") <= max_seconds).groupBy(
        "location_id", *_LINE_KEYS, "to_route", "to_direction"
    )
    summaries = connections.agg(
        F.sum("buses").alias("connections"),
        F.min("wait").alias("min_wait_seconds"),
        F.expr("sum(wait * buses) / sum(buses) AS mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )
    arrival_counts = bus_counts.groupBy("location_id", *_LINE_KEYS).agg(
        F.sum("buses").alias("arrivals")
    )
    return lookup(
        summaries, arrival_counts, ["location_id", *_LINE_KEYS], "inner"
    ).selectExpr(
        "location_id",
        "route_id AS from_route",
        "direction AS from_direction",
        "to_route",
        "to_direction",
        "arrivals",
        "connections",
        "min_wait_seconds",
        "mean_wait_seconds",
        "max_wait_seconds",
    )


def _join_line_keys(df: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Add route and direction to ``df``, dropping rows whose trip is missing or ambiguous in the stop events."""
    return lookup(
        df,
        trips.trips_from_pages(stop_events).select("trip_id", *_LINE_KEYS),
        ["trip_id"],
        "inner",
    )


def _first_at_least(sorted_array: Column, lower_bound: Column) -> Column:
    """Binary search an ascending array for the first value >= ``lower_bound``. Return null if there is none."""

    def advance(offset: Column, bit: Column) -> Column:
        next_offset = offset + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_offset - 1) < lower_bound, next_offset
        ).otherwise(offset)

    bits = F.sequence(F.length(F.bin(F.size(sorted_array))) - 1, F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance))
