import json
from itertools import groupby
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fleettrail.functions import geojson
from fleettrail.jobs import exports
from fleettrail.operators.ordering import MAX_GROUP_ROWS_SETTING
from fleettrail.plans import maps
from fleettrail.session import settings
from tests.support import at, run_sql_statement, collect_column, make_df

DATASETS = pytest.mark.parametrize("data", ["awkward_data", "medium_data"])


def make_feature_collection(points):
    features = [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [lon, lat]},
            "properties": {"speed": speed},
        }
        for lon, lat, speed in points
    ]
    return {"type": "FeatureCollection", "features": features}


@DATASETS
@pytest.mark.parametrize("whole_only", [False, True])
def test_exports_one_document_per_dump(spark, request, tmp_path, data, whole_only):
    data_dir = request.getfixturevalue(data)
    lines = (
        run_sql_statement(data_dir, "result_dump_scan").sort_by("line_no").to_pylist()
    )
    exported = maps.speed_map_export(
        spark, data_dir, str(tmp_path), whole_only
    ).collect()
    files = {
        unquote(file.parent.name).removeprefix("map_path="): file
        for file in tmp_path.glob("maps/*/part-*")
    }
    assert (
        len(exported)
        == len(files)
        == len(pq.read_table(f"{data_dir}/result_dumps.parquet"))
    )
    for row in exported:
        dump_lines = [
            line
            for line in lines
            if line["file_path"] == row.file_path
            and (line["whole_speed"] or not whole_only)
        ]
        points = [
            (line["longitude"], line["latitude"], line["speed"]) for line in dump_lines
        ]
        speeds = [speed for _, _, speed in points]
        assert row.map_path == row.file_path.removesuffix(".tsv") + ".geojson"
        assert (
            json.loads(row.geojson)
            == json.loads(files[row.map_path].read_text())
            == make_feature_collection(points)
        )
        assert (row.feature_count, row.whole_count) == (
            len(dump_lines),
            sum(line["whole_speed"] for line in dump_lines),
        )
        assert row[5:] == (
            (min(speeds), max(speeds), list(points[0][:2]))
            if dump_lines
            else (None, None, None)
        )


@DATASETS
def test_exports_one_document_per_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    finite_rows = (
        run_sql_statement(data_dir, "finite_rows")
        .select(["trip_id", "tstamp", "longitude", "latitude", "speed"])
        .to_pylist()
    )
    rows = sorted({tuple(row.values()) for row in finite_rows if row["trip_id"] > 0})
    expected = {
        trip_id: [row[2:] for row in track]
        for trip_id, track in groupby(rows, key=lambda row: row[0])
    }
    for row in maps.geojson_trip_collections(spark, data_dir).collect():
        points = expected.pop(row.trip_id)
        lons, lats, speeds = zip(*points)
        assert json.loads(row.geojson) == make_feature_collection(points)
        assert row[2:] == (
            len(points),
            list(speeds),
            [min(lons), min(lats), max(lons), max(lats)],
        )
    assert not expected


@DATASETS
@pytest.mark.parametrize("whole_only", [False, True])
def test_exports_one_document_per_route_direction_and_day(
    spark, request, data, whole_only
):
    data_dir = request.getfixturevalue(data)
    trips = {
        trip["trip_id"]: trip
        for trip in pq.read_table(f"{data_dir}/stored_trips.parquet").to_pylist()
    }
    finite_rows = (
        run_sql_statement(data_dir, "finite_rows")
        .select(["tstamp", "trip_id", "longitude", "latitude", "speed"])
        .to_pylist()
    )
    expected = {}
    for tstamp, trip_id, *point in sorted(tuple(row.values()) for row in finite_rows):
        trip = trips.get(trip_id, {})
        if trip.get("route_id") not in (None, -1) and (
            point[2].is_integer() or not whole_only
        ):
            expected.setdefault(
                (trip["route_id"], trip["direction"], tstamp.date()), []
            ).append(point)
    exported = maps.sql_map_export(spark, data_dir, whole_only=whole_only).collect()
    for row in exported:
        points = expected.pop(row[:3])
        lons, lats, speeds = zip(*points)
        assert json.loads(row.geojson) == make_feature_collection(points)
        assert row[4:] == (
            len(points),
            list(speeds),
            [min(lons), min(lats), max(lons), max(lats)],
        )
    assert exported and not expected


@pytest.fixture
def two_trips(spark):
    rows = [
        (at(second), 45.5, -122.6, float(second), trip_id)
        for trip_id in (1, 2)
        for second in range(5)
    ]
    return make_df(spark, "stored_breadcrumbs", rows)


def test_trip_over_group_row_limit_exports_one_document_keyed_by_id(
    spark, two_trips, tmp_path
):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 2}):
        exports.export_trips(two_trips, str(tmp_path / "trips"))
    assert collect_column(
        spark.read.parquet(str(tmp_path / "trips")).filter("trip_id = 2"), "speeds"
    ) == [[0, 1, 2, 3, 4]]


def test_rejects_oversized_documents_and_empty_keys(two_trips, tmp_path, monkeypatch):
    monkeypatch.setattr(geojson, "MAX_DOCUMENT_BYTES", 600)
    exports.export_trips(two_trips, str(tmp_path / "fitting"))
    monkeypatch.setattr(geojson, "MAX_DOCUMENT_BYTES", 400)
    with pytest.raises(PySparkException, match="use geojson_features"):
        exports.export_trips(two_trips, str(tmp_path / "oversized"))
    with pytest.raises(ValueError, match="at least one key"):
        exports.export_collections(two_trips, str(tmp_path / "keyless"), keys=[])


def test_export_features_can_filter_to_integer_speeds(spark, tmp_path):
    df = make_df(
        spark,
        "stored_breadcrumbs",
        [(at(0), 45.5, -122.6, speed, 1) for speed in (9.0, 11.4, float("inf"))],
    )
    exports.export_features(df, str(tmp_path / "features"), whole_only=True)
    lines = [
        line
        for file in tmp_path.glob("features/part-*")
        for line in file.read_text().splitlines()
    ]
    assert (
        list(map(json.loads, lines))
        == make_feature_collection([(-122.6, 45.5, 9)])["features"]
    )


def test_export_query_result_evaluates_query_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    points = spark.range(12).selectExpr(
        "id % 3 AS key", "-122.6D AS longitude", "45.5D AS latitude", "id / 2 AS speed"
    )
    query_df = points.mapInArrow(count_rows, points.schema)
    maps = exports.export_query_result(
        query_df, str(tmp_path / "maps"), ["key"], whole_only=True
    )
    assert sorted(maps.select("key", "speeds").collect()) == [
        (0, [0, 3]),
        (1, [2, 5]),
        (2, [1, 4]),
    ]
    assert row_counter.value == 12
