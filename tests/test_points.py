import datetime

import pytest

from fleettrail.operators.points import PointFilter, select_points
from tests.support import DAY, at, collect_column, make_df

HOUR = 3600


@pytest.mark.parametrize(
    ("selection", "hours"),
    [
        (PointFilter(), [1, 12, 23, 24]),
        (PointFilter(vehicle_id=7, direction="Back"), [12]),
        (PointFilter(dates=(DAY, DAY + datetime.timedelta(days=1))), [1, 12, 23]),
        (PointFilter(hours=(datetime.time(23), datetime.time(1))), [23, 24]),
    ],
)
def test_each_filter_is_optional(spark, selection, hours):
    # Each point's speed encodes its hour. Trip 3 is missing from the trips table.
    trip_by_hour = {1: 1, 12: 2, 13: 3, 23: 1, 24: 1}
    points = [
        (at(hour * HOUR), 45.5, -122.6, float(hour), trip)
        for hour, trip in trip_by_hour.items()
    ]
    trips = make_df(
        spark,
        "stored_trips",
        [(1, 15, None, "Weekday", "Out"), (2, 15, 7, "Weekday", "Back")],
    )
    assert (
        collect_column(
            select_points(
                make_df(spark, "stored_breadcrumbs", points), trips, selection
            ),
            "speed",
        )
        == hours
    )
