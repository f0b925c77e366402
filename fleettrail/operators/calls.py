"""Stop calls (a trip's arrival at a stop) and hops (the segments between consecutive calls)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions import codes, speeds, times
from fleettrail.operators import graphs, quantiles, trips
from fleettrail.operators.motion import TRIP_DAY_KEYS
from fleettrail.operators.ordering import (
    Ordering,
    following,
    apply_ordered,
    max_before,
    row_number,
    lag_struct,
)
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

_CALL_ORDER = ("arrive_time", "location_id")


def filter_valid_calls(stop_events: DataFrame) -> DataFrame:
    """Return stop events with a valid trip ID, service date, arrival time and stop. Duplicates are kept."""
    return stop_events.select(
        codes.trip_number(F.col("trip_id")).alias("trip_id"),
        F.col("page_date").alias("service_date"),
        *_CALL_ORDER,
    ).filter(
        "trip_id > 0 AND service_date IS NOT NULL AND location_id IS NOT NULL "
        f"AND arrive_time BETWEEN 0 AND {times.LAST_SERVICE_SECOND}"
    )


def sequence_calls(stop_events: DataFrame) -> DataFrame:
    """Deduplicate calls and add the ``reports`` count, ``arrival`` timestamp, ``seq`` number and ``next`` call."""

    def deduplicate_and_sequence(
        valid_calls: DataFrame, ordering: Ordering
    ) -> DataFrame:
        deduplicated = valid_calls.groupBy(*valid_calls.columns).agg(
            F.count("*").alias("reports")
        )
        return ordering.annotate(
            deduplicated, seq=row_number(), next=following(*_CALL_ORDER)
        )

    calls = apply_ordered(
        filter_valid_calls(stop_events),
        TRIP_DAY_KEYS,
        _CALL_ORDER,
        deduplicate_and_sequence,
    )
    return calls.withColumn(
        "arrival", times.timestamp_at(F.col("service_date"), F.col("arrive_time"))
    )


def arrivals(stop_events: DataFrame) -> DataFrame:
    """Return each call with its arrival timestamp, sequence number within the trip and report count."""
    return sequence_calls(stop_events).select(
        "service_date", "trip_id", "seq", "location_id", "arrival", "reports"
    )


def hops(calls: DataFrame) -> DataFrame:
    """Return sequenced calls whose next call is later and at another stop, with both stops and travel ``seconds``."""
    departures = calls.filter(
        "next.location_id <> location_id AND next.arrive_time > arrive_time"
    )
    return departures.selectExpr(
        "*",
        "location_id AS from_stop",
        "next.location_id AS to_stop",
        "next.arrive_time - arrive_time AS seconds",
    )


def arrival_positions(
    stop_events: DataFrame, facts: DataFrame, max_age_seconds: int = 60
) -> DataFrame:
    """Left as-of join each call to its trip's latest fact, with a tolerance of ``max_age_seconds``.

    Calls and facts are unioned into a timeline per trip and day. Each call matches the latest fact at or before it.
    """
    fact_columns = ["tstamp", "longitude", "latitude", "speed"]
    calls = arrivals(stop_events).select(
        *TRIP_DAY_KEYS, F.col("arrival").alias("tstamp"), "seq", "location_id"
    )
    timeline = calls.unionByName(
        facts.select(*TRIP_DAY_KEYS, *fact_columns), allowMissingColumns=True
    )
    timeline = checkpoint(timeline.withColumn("is_call", F.isnotnull("seq")))

    def with_latest_fact(events: DataFrame, ordering: Ordering) -> DataFrame:
        latest_fact = max_before(F.when(~F.col("is_call"), F.struct(*fact_columns)))
        return (
            ordering.annotate(events, fact=latest_fact)
            .filter("is_call")
            .withColumnRenamed("tstamp", "arrival")
        )

    call_columns = ["service_date", "trip_id", "seq", "location_id", "arrival"]
    age = times.whole_seconds_between(F.col("fact.tstamp"), F.col("arrival"))
    matched = apply_ordered(
        timeline, TRIP_DAY_KEYS, ["tstamp", "is_call", "seq"], with_latest_fact
    )
    recent = matched.withColumn(
        "fact", F.when(age.between(0, max_age_seconds), F.col("fact"))
    )
    return recent.select(
        *call_columns,
        "fact.longitude",
        "fact.latitude",
        "fact.speed",
        age.alias("age_seconds"),
    )


def estimate_stop_locations(
    stop_events: DataFrame, facts: DataFrame, max_age_seconds: int = 10
) -> DataFrame:
    """Estimate each stop's location as the median position of arriving buses, which is robust to GPS spikes."""
    positions = arrival_positions(stop_events, facts, max_age_seconds).filter(
        "age_seconds IS NOT NULL"
    )
    coordinates = checkpoint(
        positions.unpivot("location_id", ["longitude", "latitude"], "axis", "degrees")
    )
    medians = quantiles.lower_median(coordinates, ["location_id", "axis"], "degrees")
    per_stop = medians.groupBy("location_id", F.col("size").alias("sightings"))
    return per_stop.pivot("axis", ["longitude", "latitude"]).agg(F.max("median"))


def segment_speeds(stop_events: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate travel times and speed readings for each ordered pair of consecutive stops.

    Hops and facts are unioned into a timeline per trip and day, and each fact is assigned to the most recently started
    hop. A timeline has at most one hop and one fact per second of the service day, which bounds the window size.
    """
    departures = hops(sequence_calls(stop_events)).selectExpr(
        *TRIP_DAY_KEYS,
        "arrive_time AS second",
        "struct(from_stop, to_stop, seconds, next.arrive_time AS until) AS hop",
    )
    service_second = times.whole_seconds_between(
        F.col("service_date").cast("timestamp_ntz"), F.col("tstamp")
    )
    readings = facts.filter(speeds.is_plausible()).select(
        *TRIP_DAY_KEYS, service_second.alias("second"), "speed"
    )
    timeline_window = (
        Window.partitionBy(*TRIP_DAY_KEYS)
        .orderBy("second", F.asc_nulls_last("speed"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_hop = F.col("speed").isNull()
    return (
        departures.unionByName(readings, allowMissingColumns=True)
        .withColumn("hop", F.last("hop", ignorenulls=True).over(timeline_window))
        .filter("second <= hop.until")
        .groupBy("hop.from_stop", "hop.to_stop")
        .agg(
            F.count_if(is_hop).alias("hops"),
            F.avg(F.when(is_hop, F.col("hop.seconds"))).alias("mean_seconds"),
            F.max("hop.seconds").alias("max_seconds"),
            F.count("speed").alias("readings"),
            F.avg("speed").alias("mean_speed"),
        )
    )


def dwell_times(
    stop_events: DataFrame, valid_pings: DataFrame, max_delay_seconds: int = 60
) -> DataFrame:
    """Aggregate dwell time at each stop and drive time to the next stop.

    Calls and pings are unioned into a timeline per trip and day, and each ping is assigned to the latest call at or
    before it. A call is measured if its first ping is within ``max_delay_seconds``. Dwell ends at the last ping before
    the odometer first changes; if that is the first ping, there is no evidence of a stop and the dwell time is zero.
    """
    call_expr = (
        "struct(seq, location_id, arrive_time, next.arrive_time AS until) AS own"
    )
    calls = sequence_calls(stop_events).selectExpr(
        *TRIP_DAY_KEYS, "arrive_time AS second", "seq", call_expr
    )
    pings = valid_pings.selectExpr(
        "event_no_trip AS trip_id", "service_date", "act_time AS second", "meters"
    )
    timeline = calls.unionByName(pings, allowMissingColumns=True)
    timeline = checkpoint(
        timeline.filter("trip_id > 0").withColumn("is_ping", F.isnull("seq"))
    )

    def find_dwell_bounds(events: DataFrame, ordering: Ordering) -> DataFrame:
        deduplicated = events.groupBy(*events.drop("meters").columns).agg(
            F.min("meters").alias("meters")
        )
        lagged = ordering.annotate(
            deduplicated,
            latest=max_before(F.col("own")),
            before=lag_struct("second", "meters"),
        )
        return lagged.groupBy(
            *TRIP_DAY_KEYS, F.coalesce("own", "latest").alias("call")
        ).agg(
            F.expr("min(second) FILTER (WHERE is_ping) AS first_heard"),
            F.expr(
                "coalesce(min(before.second) FILTER (WHERE before.meters <> meters), max(second)) AS stood_until"
            ),
        )

    dwell = F.expr(
        f"""CASE WHEN first_heard - call.arrive_time <= {max_delay_seconds}
                            THEN if(stood_until > first_heard, stood_until - call.arrive_time, 0) END"""
    )
    bounds = apply_ordered(
        timeline, TRIP_DAY_KEYS, ["second", "is_ping", "seq"], find_dwell_bounds
    ).filter("call IS NOT NULL")
    return bounds.groupBy("call.location_id").agg(
        F.count("*").alias("calls"),
        F.count(dwell).alias("measured_calls"),
        F.count_if(dwell > 0).alias("standing_calls"),
        F.avg(dwell).alias("mean_dwell_seconds"),
        F.max(dwell).alias("max_dwell_seconds"),
        F.avg(F.expr("call.until - call.arrive_time") - dwell).alias(
            "mean_drive_seconds"
        ),
    )


def headways(
    stop_events: DataFrame, bunching_threshold_seconds: int = 120
) -> DataFrame:
    """Aggregate the time between consecutive buses per route, direction and stop.

    Buses are pre-aggregated by arrival second, which bounds the window size however busy the stop is.
    """
    stop_keys = ["route_id", "direction", "location_id"]
    per_trip_stop = filter_valid_calls(stop_events).groupBy(
        *TRIP_DAY_KEYS, "location_id"
    )
    first_calls = per_trip_stop.agg(F.min("arrive_time").alias("second"))
    enriched_calls = lookup(
        first_calls, trips.trips_from_pages(stop_events), ["trip_id"], "inner"
    )
    stop_day_window = Window.partitionBy(*stop_keys, "service_date").orderBy("second")
    # For simultaneous arrivals, the first bus gets the gap since the previous arrival and the rest get zero.
    weighted_headways = (
        enriched_calls.groupBy(*stop_keys, "service_date", "second")
        .agg(F.count("*").alias("buses"))
        .withColumn("gap", F.col("second") - F.lag("second").over(stop_day_window))
        .selectExpr(*stop_keys, "stack(2, gap, 1L, 0L, buses - 1) AS (seconds, times)")
        .filter("seconds IS NOT NULL AND times > 0")
    )
    return weighted_headways.groupBy(*stop_keys).agg(
        F.sum("times").alias("headways"),
        F.min("seconds").alias("min_seconds"),
        (F.sum("seconds") / F.sum("times")).alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.expr(f"sum(if(seconds < {bunching_threshold_seconds}, times, 0)) AS bunched"),
    )


def reach_times(stop_events: DataFrame, max_seconds: int = 1200) -> DataFrame:
    """Find stops reachable from the busiest stop within ``max_seconds``, weighting edges by median travel time."""
    calls = checkpoint(sequence_calls(stop_events).select(*_CALL_ORDER, "next"))
    busiest_stop = (
        calls.groupBy("location_id")
        .count()
        .orderBy(F.desc("count"), "location_id")
        .limit(1)
    )
    medians = quantiles.lower_median(hops(calls), ["from_stop", "to_stop"], "seconds")
    edges = medians.selectExpr(
        "from_stop AS source", "to_stop AS target", "median AS cost"
    )
    paths = graphs.shortest_paths(
        edges, checkpoint(busiest_stop.selectExpr("location_id AS origin")), max_seconds
    )
    return paths.selectExpr(
        "node AS location_id", "origin AS origin_id", "cost AS travel_seconds", "links"
    )
