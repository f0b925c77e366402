import pytest

from fleettrail.operators import motion, trips, validation
from fleettrail.operators.ordering import MAX_GROUP_ROWS_SETTING
from fleettrail.session import settings
from tests.support import collect_column, make_df, ping, roster

# Each case holds the input pings as (seconds, metres) and their expected speeds.
TRIP_CASES = {
    "ordinary, out of order": ([(10, 107), (0, 0), (5, 50)], [10, 10, 11.4]),
    "one ping": ([(0, 0)], [None]),
    "standing still": ([(0, 9), (5, 9)], [0, 0]),
    "odometer goes back": ([(0, 50), (5, 40)], [-2, -2]),
    "copy in mid-trip": ([(0, 0), (5, 50), (5, 50), (10, 75)], [10, 10, None, 5]),
    "copy at the start": ([(0, 0), (0, 0), (5, 50)], [None, None, 10]),
    "same second, new distance": ([(0, 0), (5, 50), (5, 57)], [10, 10, None]),
    "heap of copies": (
        [(0, 0)] + [(5, 50)] * 25 + [(10, 75)],
        [10, 10] + [None] * 24 + [5],
    ),
}


def valid(spark, pings):
    return validation.valid_pings(make_df(spark, "raw_pings", pings), roster(spark))


@pytest.mark.parametrize("max_group_rows", [2, 1000])
def test_computes_ping_speeds(spark, max_group_rows):
    trip_ids = {name: trip_id for trip_id, name in enumerate(TRIP_CASES, start=1)}
    pings = [
        ping(*reading, event_no_trip=trip_ids[name])
        for name in TRIP_CASES
        for reading in TRIP_CASES[name][0]
    ]
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        rows = motion.ping_speeds(valid(spark, pings)).orderBy("seq").collect()
    for name, (_, expected_speeds) in TRIP_CASES.items():
        actual = [(row.seq, row.speed) for row in rows if row.trip_id == trip_ids[name]]
        assert actual == list(enumerate(expected_speeds, start=1)), name


def test_infinite_speeds_are_kept_only_on_request(spark):
    pings = valid(spark, [ping(0, 0), ping(5, 50), ping(5, 50), ping(5, 57)])
    assert collect_column(motion.facts(pings), "speed") == [10, 10]
    assert collect_column(motion.facts(pings, keep_infinite=True), "speed") == [
        10,
        10,
        float("inf"),
    ]


def test_placeholder_trip_uses_vehicle_from_first_valid_ping(spark):
    pings = make_df(
        spark,
        "raw_pings",
        [ping(9, vehicle_id=1), ping(5, vehicle_id=2), ping(1, -1, vehicle_id=3)],
    )
    assert collect_column(
        trips.build_placeholder_trips(
            validation.valid_pings(pings, roster(spark, 1, 2, 3))
        ),
        "vehicle_id",
    ) == [2]
