"""Test model accuracy on holdout data and check for data leakage."""

import datetime
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleettrail.models import forecasts, route_recognition, route_shapes, street_kinds
from fleettrail.operators.spreading import lookup
from fleettrail.plans import models
from fleettrail.sources.datasets import Dataset
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    run_sql_statement,
    collect_column,
    make_df,
)


def mean_absolute_error(actual, predicted):
    return np.abs(actual - predicted).mean()


def test_speed_forecast_beats_mean_baseline_without_leakage(spark, medium_data):
    holdout_start = models.FIRST_HELD_OUT_TRACK_DAY
    points = run_sql_statement(medium_data, "points").to_pandas()
    hourly_speeds = (
        points.groupby(["cell_x", "cell_y", points.tstamp.dt.floor("h")])
        .speed.mean()
        .reset_index()
    )
    is_train = hourly_speeds.tstamp.dt.date < holdout_start
    forecast = models.speed_forecast(spark, medium_data)
    holdout = forecast.toPandas()
    assert sorted(holdout.actual_speed) == pytest.approx(
        sorted(hourly_speeds.speed[~is_train])
    )
    assert holdout.predicted_speed.between(0, 45).all()
    baseline = mean_absolute_error(
        holdout.actual_speed, hourly_speeds.speed[is_train].mean()
    )
    assert (
        mean_absolute_error(holdout.actual_speed, holdout.predicted_speed)
        < 0.7 * baseline
    )

    scale = F.when(
        (F.col("tstamp").cast("date") >= holdout_start) & (F.col("speed") <= 45), 0.5
    ).otherwise(1)
    scaled_df = (
        Dataset(spark, medium_data)
        .table("stored_breadcrumbs")
        .withColumn("speed", F.col("speed") * scale)
    )
    assert_same_rows(
        forecasts.forecast_speeds(scaled_df, holdout_start).drop("actual_speed"),
        forecast.drop("actual_speed"),
    )


def test_hop_forecast_beats_median_baseline(spark, medium_data):
    hops = run_sql_statement(medium_data, "hops").to_pandas()
    is_train = hops.service_date < models.FIRST_HELD_OUT_STOP_DAY
    holdout = models.next_stop_forecast(spark, medium_data).toPandas()
    assert (
        len(holdout.merge(hops.rename(columns={"seconds": "actual_seconds"})))
        == len(holdout)
        == (~is_train).sum()
    )
    assert (holdout.predicted_seconds > 0).all()
    baseline = mean_absolute_error(
        holdout.actual_seconds, hops.seconds[is_train].median()
    )
    assert (
        mean_absolute_error(holdout.actual_seconds, holdout.predicted_seconds)
        < 0.7 * baseline
    )


def test_hop_forecast_uses_only_earlier_hops(spark):
    def make_events(day, arrivals):
        return [
            {"page_date": day, "trip_id": "1", "arrive_time": t, "location_id": n}
            for n, t in enumerate(arrivals)
        ]

    events = make_df(
        spark,
        "stop_events",
        make_events(DAY.replace(day=28), [0, 60, 120])
        + make_events(DAY, [0, 60, 660, 670]),
    )
    on_time, delayed, after_delay = collect_column(
        forecasts.forecast_hops(events, DAY), "predicted_seconds", "seq"
    )
    assert [on_time, delayed] == pytest.approx([60, 60]) and after_delay > 70
    assert set(
        collect_column(
            forecasts.forecast_hops(events, datetime.date(2000, 1, 1)),
            "predicted_seconds",
        )
    ) == {None}


def test_route_model_is_accurate_on_holdout_trips(spark, medium_data):
    trips = models.placeholder_route_model(spark, medium_data).toPandas()
    holdout = trips[trips.trip_role == "holdout"]
    assert (
        len(holdout) >= 10
        and (holdout.predicted_route_id == holdout.route_id).mean() >= 0.8
    )
    assert set(trips.route_id[trips.trip_role == "placeholder"]) == {-1}
    assert (trips.predicted_route_id > 0).all()


def test_trip_in_unseen_cells_falls_back_to_most_frequent_route(spark):
    latitudes = {1: 45.1, 2: 45.2, 3: 45.2, 4: 45.1, 5: 45.9}
    points = [
        (at(second), lat, -122.6, 5.0, trip)
        for trip, lat in latitudes.items()
        for second in range(10)
    ]
    trips = [
        (trip, route, 1, "Weekday", "Out")
        for trip, route in zip(latitudes, [10, 20, 20, -1, -1])
    ]
    tables = make_df(spark, "stored_breadcrumbs", points), make_df(
        spark, "stored_trips", trips
    )
    predictions = route_recognition.recognise_routes(*tables, datetime.date(2025, 1, 1))
    assert collect_column(predictions, "predicted_route_id", "trip_id") == [10, 20]
    assert set(
        collect_column(
            route_recognition.recognise_routes(*tables, DAY), "predicted_route_id"
        )
    ) == {None}


def test_cell_clusters_are_compact_and_converged(spark, medium_data):
    cells = models.cell_speed_clusters(spark, medium_data).toPandas()
    shares = np.stack(cells.shares)
    labels = cells.cluster_id.to_numpy()
    counts = (
        run_sql_statement(medium_data, "points")
        .to_pandas()
        .groupby(["cell_x", "cell_y"])
        .size()
    )
    assert sorted(cells.points) == sorted(counts[counts >= 20])
    assert shares.sum(axis=1) == pytest.approx(1)
    distances = np.stack(
        [
            ((shares - shares[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (
        distances[labels, np.arange(len(cells))].sum()
        < 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=0) == labels).mean() > 0.95


def test_single_cell_forms_one_cluster(spark):
    points = [
        (at(second), 45.5, -122.6, [0.0, 4.0, 15.0, 45.0][second % 4], 1)
        for second in range(20)
    ]
    cell = street_kinds.cluster_cells(
        make_df(spark, "stored_breadcrumbs", points)
    ).first()
    assert (cell.shares, cell.cluster_id) == ([0.25, 0.25, 0, 0, 0.5], 0)


@pytest.fixture(scope="module")
def corner_route(spark):
    """Build noisy trips running 1 km east, then 1 km north, with one truncated. Speed encodes metres driven / 100."""
    rng, points = random.Random(4), []
    for trip in range(1, 13):
        for step, meters in enumerate(
            [0, *range(rng.randrange(20, 90), 2000, 90), 2000][
                : 8 if trip == 1 else None
            ]
        ):
            east = min(meters, 1000) + rng.gauss(0, 3)
            north = max(meters - 1000, 0) + rng.gauss(0, 3)
            spike = 5000 if (trip, step) == (2, 5) else 0
            points.append(
                (
                    at(10 * step),
                    45.5 + (north + spike) / 111_000,
                    -122.6 + east / 78_000,
                    meters / 100,
                    trip,
                )
            )
    trips = [(trip, 301, 1, "Weekday", "Out") for trip in range(1, 13)] + [
        (13, 302, 1, "Weekday", "Out")
    ]
    points.append((at(0), 45.5, -122.6, 0.0, 13))
    return make_df(spark, "stored_breadcrumbs", points), make_df(
        spark, "stored_trips", trips
    )


def test_infers_route_line_from_noisy_tracks(corner_route):
    (line,) = route_shapes.to_line_strings(
        route_shapes.infer_route_lines(*corner_route)
    ).collect()
    assert (line.route_id, line.trips, line.line_meters) == (
        301,
        11,
        pytest.approx(2000, abs=40),
    )
    for longitude, latitude in json.loads(line.geojson)["coordinates"]:
        east = (longitude + 122.6) * 78_000
        north = (latitude - 45.5) * 111_000
        assert min(abs(north), abs(east - 1000)) < (
            25 if math.hypot(east - 1000, north) < 60 else 6
        )


def test_projects_readings_onto_route_line(corner_route):
    projected_df = route_shapes.project_readings(
        *corner_route, route_shapes.infer_route_lines(*corner_route)
    )
    readings = projected_df.toPandas()
    on_line = readings[readings.meters_off < 30]
    assert (len(readings), len(on_line)) == (corner_route[0].count(), len(readings) - 2)
    assert readings.meters_along[readings.route_id == 302].isna().all()
    assert np.abs(on_line.meters_along - 100 * on_line.speed).max() < 45
    unmatched, *segments = (
        route_shapes.speeds_by_distance(projected_df, stretch_meters=1010)
        .orderBy("from_meters")
        .collect()
    )
    assert [segment.mean_speed for segment in segments] == pytest.approx(
        [5, 15], abs=0.7
    )
    assert (unmatched.route_id, unmatched.points, unmatched.points_left_out) == (
        302,
        0,
        1,
    )
    assert sum(segment.points_left_out for segment in segments) == 1


@pytest.mark.parametrize(
    ("tolerance", "used_and_left_out"), [(0.15, (11, 1)), (0.9, (12, 0))]
)
def test_counts_trips_excluded_as_length_outliers(
    corner_route, tolerance, used_and_left_out
):
    lines = route_shapes.to_line_strings(
        route_shapes.infer_route_lines(*corner_route, length_tolerance=tolerance)
    )
    assert lines.select("trips", "trips_left_out").collect() == [used_and_left_out]


def test_80_km_line_preserves_vertex_spacing(spark):
    points = [
        (at(20 * step), 45.1 + 400 * step / 111_000, -122.6, 20.0, 1)
        for step in range(201)
    ]
    tables = make_df(spark, "stored_breadcrumbs", points), make_df(
        spark, "stored_trips", [(1, 301, 1, "Weekday", "Out")]
    )
    spacings = np.diff(
        collect_column(route_shapes.infer_route_lines(*tables), "meters_along")
    )
    assert len(spacings) >= 1600 and spacings == pytest.approx(50, abs=0.1)


def test_cell_shared_by_60_routes_predicts_one_of_them(spark):
    route_latitudes = (
        [(route, 45.5) for route in range(1, 61)] + [(99, 45.9)] * 3 + [(-1, 45.5)]
    )
    trips = [
        (trip, route, 1, "Weekday", "Out")
        for trip, (route, _) in enumerate(route_latitudes, 1)
    ]
    latitudes = {trip: lat for trip, (_, lat) in enumerate(route_latitudes, 1)}
    points = [
        (at(second), lat, -122.6, 5.0, trip)
        for trip, lat in latitudes.items()
        for second in range(10)
    ]
    tables = make_df(spark, "stored_breadcrumbs", points), make_df(
        spark, "stored_trips", trips
    )
    (route,) = collect_column(
        route_recognition.recognise_routes(*tables, datetime.date(2025, 1, 1)),
        "predicted_route_id",
    )
    assert 1 <= route <= 60


def make_track_tables(spark, tracks):
    """Build the breadcrumb and trip tables from (route ID, visited cell numbers) pairs, numbering trips from 1."""
    trips = [
        (trip, route, 1, "Weekday", "Out") for trip, (route, _) in enumerate(tracks, 1)
    ]
    points = [
        (at(0), 45.001 + cell % 400 / 500, -122.999 + cell // 400 / 400, 5.0, trip)
        for trip, (_, cells) in enumerate(tracks, 1)
        for cell in cells
    ]
    return make_df(spark, "stored_breadcrumbs", points), make_df(
        spark, "stored_trips", trips
    )


def predict_routes(spark, tracks):
    predictions = route_recognition.recognise_routes(
        *make_track_tables(spark, tracks), datetime.date(2025, 1, 1), 1
    )
    return collect_column(predictions, "predicted_route_id", "trip_id")


def test_cell_shared_by_all_routes_does_not_cause_join_explosion(spark, monkeypatch):
    def lookup_spy(*args):
        join_results.append(lookup(*args))
        return join_results[-1]

    route_ids, join_results = range(1, 401), []
    monkeypatch.setattr(route_recognition, "lookup", lookup_spy)
    tracks = [(route, [0, route]) for route in route_ids] + [
        (-1, [0, route]) for route in route_ids
    ]
    assert predict_routes(spark, tracks) == list(route_ids)
    assert max(joined_df.count() for joined_df in join_results) < len(route_ids) ** 2


@pytest.mark.parametrize("block_rows", [1_000_000, 40])
def test_predicts_nearest_route_regardless_of_block_size(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(route_recognition, "_BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    # Each set of cells is shared by two routes, so their scores tie.
    route_cells = dict(
        enumerate(
            [set(rng.sample(range(40), rng.randint(3, 9))) for _ in range(15)] * 2, 1
        )
    )
    query_tracks = [
        set(rng.sample(sorted(set().union(*route_cells.values())), 6))
        for _ in range(80)
    ]

    def score(cells, route):
        route_counts = (
            sum(cell in visited for visited in route_cells.values())
            for cell in cells & route_cells[route]
        )
        return round(
            sum(
                1 / math.sqrt(len(route_cells[route]) * count) for count in route_counts
            ),
            12,
        )

    expected = [
        min(route_cells, key=lambda route: (-score(cells, route), route))
        for cells in query_tracks
    ]
    assert (
        predict_routes(
            spark, [*route_cells.items(), *((-1, cells) for cells in query_tracks)]
        )
        == expected
    )


def test_long_trip_score_does_not_overflow(spark):
    assert predict_routes(
        spark, [(1, [10_000]), (2, range(10_000)), (-1, range(10_001))]
    ) == [2]
