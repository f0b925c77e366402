"""Tests of recovered stop calls against held-out stop pages."""

import datetime
from collections import defaultdict

from fleettrail.models.call_recovery import CallRecoveryConfig
from fleettrail.operators import validation
from tests.support import DAY, make_df, ping

CALL_SCHEMA = {
    "trip_id": "bigint",
    "service_date": "date",
    "arrive_time": "bigint",
    "location_id": "bigint",
}


def group_by_trip(table, time_col):
    """Group rows by service date and trip as (seconds since service date midnight, stop ID or None) pairs."""
    trips = defaultdict(list)
    for row in table.to_pylist():
        seconds = (
            row[time_col]
            - datetime.datetime.combine(row["service_date"], datetime.time())
        ).total_seconds()
        trips[row["service_date"], row["trip_id"]].append(
            (seconds, row.get("location_id"))
        )
    return trips


def compute_match_rate(calls_by_trip, candidates):
    matches = [
        any(
            stop == other_stop and abs(time - other_time) <= 20
            for other_time, other_stop in candidates[trip]
        )
        for trip, calls in calls_by_trip.items()
        for time, stop in calls
    ]
    assert len(matches) >= 200
    return sum(matches) / len(matches)


def test_recovers_distinct_calls_between_consecutive_pings(spark):
    def make_trip(trip_id, start, interval, lon=-122.65):
        """Build pings for a northbound trip at 10 m/s with a stop every 40 seconds."""
        overrides = {"event_no_trip": trip_id, "gps_longitude": lon}
        return [
            ping(
                start + n,
                10 * n,
                event_no_stop=1 + n // 40,
                gps_latitude=45.5 + 10 * n / 111_000,
                **overrides,
            )
            for n in range(0, 101, interval)
        ]

    pings = [
        *make_trip(1, 0, interval=2),
        *make_trip(2, 1_000, interval=100) * 2,
        *make_trip(3, 0, 20, lon=-122.1),
        *make_trip(-1, 0, 20),
    ]
    known_calls = make_df(
        spark,
        CALL_SCHEMA,
        [(1, DAY, 40 * i, stop) for i, stop in enumerate([71, 72, 73])] * 2,
    )
    valid_df = validation.valid_pings(make_df(spark, "raw_pings", pings), None)
    sparse_trip, unmatched_trip = (
        CallRecoveryConfig().recover(valid_df, known_calls).orderBy("trip_id").collect()
    )
    assert sparse_trip[1:4] == (2, 4, [71, 72, 73]) and unmatched_trip[1:] == (
        3,
        6,
        [],
        [],
    )
    assert all(
        abs(actual - expected) <= 3
        for actual, expected in zip(sparse_trip.arrive_times, [1_000, 1_040, 1_080])
    )
