"""Test despiking and simplification against sequential reference implementations, with and without track slicing."""

import math
from itertools import groupby

import pytest

from fleettrail.operators.ordering import MAX_GROUP_ROWS_SETTING
from fleettrail.plans import service
from fleettrail.session import settings
from tests.support import run_sql_statement

CASES = pytest.mark.parametrize(
    ("data", "max_group_rows"),
    [("medium_data", 9999), ("awkward_data", 9999), ("awkward_data", 7)],
)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}


def read_tracks(folder):
    points = (
        run_sql_statement(folder, "points")
        .sort_by([("trip_id", "ascending"), ("seq", "ascending")])
        .to_pylist()
    )
    return [
        list(track) for _, track in groupby(points, key=lambda point: point["trip_id"])
    ]


def described(point):
    return tuple(
        point[name] for name in ("trip_id", "seq", "tstamp", "longitude", "latitude")
    )


def distance_meters(a, b):
    def to_unit_vector(point):
        lon = math.radians(point["longitude"])
        lat = math.radians(point["latitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


def flag_spikes(track):
    anchor = track[0]
    yield (*described(anchor), True, None)
    for point in track[1:]:
        accepted = (
            distance_meters(anchor, point)
            <= 50 + 45 * (point["tstamp"] - anchor["tstamp"]).total_seconds()
        )
        yield (*described(point), accepted, anchor["seq"])
        anchor = point if accepted else anchor


def simplify_track(track):
    projected = [
        (point["longitude"] * 78_000, point["latitude"] * 111_000) for point in track
    ]
    (ax, ay), interior_points, (bx, by) = projected[0], projected[1:-1], projected[-1]
    dx, dy = bx - ax, by - ay

    def distance_to_segment(px, py):
        fraction = (
            min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        )
        return math.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)

    distances = [distance_to_segment(x - ax, y - ay) for x, y in interior_points]
    if max(distances, default=0) <= 25:
        return {described(track[0]), described(track[-1])}
    farthest_index = distances.index(max(distances)) + 1
    return simplify_track(track[: farthest_index + 1]) | simplify_track(
        track[farthest_index:]
    )


@CASES
def test_despike(spark, request, data, max_group_rows):
    folder = request.getfixturevalue(data)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows, **SMALL_BATCH_CONF}):
        actual = service.track_despike(spark, folder).collect()
    assert sorted(map(tuple, actual)) == [
        row for track in read_tracks(folder) for row in flag_spikes(track)
    ]


@CASES
def test_simplify(spark, request, data, max_group_rows):
    folder = request.getfixturevalue(data)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows, **SMALL_BATCH_CONF}):
        actual = service.track_simplify(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row for track in read_tracks(folder) for row in simplify_track(track)
    )
