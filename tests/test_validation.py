import datetime

from fleettrail.functions.geo import Area
from fleettrail.operators import motion, validation
from fleettrail.operators.validation import PingLimits, Rule
from tests.support import assert_same_rows, collect_column, make_df, ping, roster

VALIDATION_CASES = [
    ({}, None),
    ({"meters": None}, "required"),
    ({"gps_hdop": float("nan")}, "required"),
    ({"vehicle_id": 9999, "meters": -1}, "roster"),
    ({"meters": 0}, None),
    ({"meters": -1}, "odometer"),
    ({"gps_longitude": -124.0, "gps_latitude": 45.0}, None),
    ({"gps_longitude": -122.0, "gps_latitude": 46.0}, None),
    ({"gps_longitude": -124.000001}, "longitude"),
    ({"gps_longitude": -121.999999}, "longitude"),
    ({"gps_latitude": 44.999999}, "latitude"),
    ({"gps_latitude": 46.000001}, "latitude"),
    ({"gps_hdop": 20.0, "gps_satellites": 0.0}, None),
    ({"gps_hdop": 25.0, "gps_satellites": 2.0}, None),
    ({"gps_hdop": 20.1, "gps_satellites": 1.0}, "gps_quality"),
    ({"event_no_trip": -1, "event_no_stop": -1}, None),
    ({"event_no_trip": 0}, "trip_number"),
    ({"event_no_stop": 0}, "stop_number"),
    ({"opd_date": "07may2025:99:99:99"}, None),
    ({"opd_date": "7MAY2025:00:00:00"}, "date"),
    ({"opd_date": "31FEB2025:00:00:00"}, "date"),
    ({"act_time": 0}, None),
    ({"act_time": 172_799}, None),
    ({"act_time": -1}, "time_range"),
    ({"act_time": 172_800}, "time_range"),
]


def cases(spark):
    """Build one ping per validation case, with increasing ingest dates to preserve case order."""
    rows = [
        ping(**overrides, ingest_date=datetime.date(2024, 1, n + 1))
        for n, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    return make_df(spark, "raw_pings", rows)


def test_reject_reason_is_first_failed_rule(spark):
    validated_df = validation.validate_pings(
        cases(spark), roster(spark, 2902, 2902, None)
    )
    assert collect_column(validated_df, "reject_reason", "ingest_date") == [
        reason for _, reason in VALIDATION_CASES
    ]


def test_split_pings_preserves_all_input_rows(spark):
    valid_df, rejected_df = validation.split_pings(cases(spark), roster(spark))
    combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    assert_same_rows(
        combined_df, validation.validate_pings(cases(spark), roster(spark))
    )


def test_supports_custom_limits_and_extra_rules(spark):
    limits = PingLimits(
        area=Area(10, 11, 59, 60),
        extra_rules=(Rule("worn_out", ("meters",), "meters < 1000"),),
    )
    in_area_coords = {"gps_longitude": 10.7, "gps_latitude": 59.9}
    pings = make_df(
        spark,
        "raw_pings",
        [ping(1), ping(2, **in_area_coords), ping(3, 1000, **in_area_coords)],
    )
    validated_df = validation.validate_pings(pings, roster(spark), limits)
    assert collect_column(validated_df, "reject_reason", "act_time") == [
        "longitude",
        None,
        "worn_out",
    ]


def test_timestamps_roll_over_and_ignore_daylight_saving(spark):
    expected = {
        ("07MAY2025:12:34:56", 3661): "2025-05-07 01:01:01",
        ("09MAR2025:00:00:00", 9000): "2025-03-09 02:30:00",
        ("31DEC2024:00:00:00", 90_000): "2025-01-01 01:00:00",
        ("28FEB2024:00:00:00", 172_799): "2024-02-29 23:59:59",
    }
    decoded_df = motion.decode_times(
        make_df(
            spark, "raw_pings", [ping(second, opd_date=day) for day, second in expected]
        )
    )
    assert list(map(str, collect_column(decoded_df, "tstamp", "act_time"))) == list(
        expected.values()
    )
