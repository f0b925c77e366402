"""Tests of publishing maps as named static files for a web server."""

import json
import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from fleettrail.jobs import map_site
from fleettrail.plans import maps
from tests.support import run_sql_statement, make_df


def read_files(root):
    return {
        str(file.relative_to(root)): file.read_text()
        for file in root.rglob("*")
        if file.is_file()
    }


def parse_geojson_points(text):
    document = json.loads(text)
    assert (
        document.keys() == {"type", "features"}
        and document["type"] == "FeatureCollection"
    )
    return [
        (*feature["geometry"]["coordinates"], feature["properties"]["speed"])
        for feature in document["features"]
    ]


def lon_lat_to_tile(lon, lat, zoom):
    mercator_y = math.asinh(math.tan(math.radians(lat)))
    return math.floor((lon + 180) / 360 * 2**zoom), math.floor(
        (1 - mercator_y / math.pi) / 2 * 2**zoom
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_publishes_one_file_per_tile_with_subtile_means(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    tiles = defaultdict(lambda: defaultdict(list))
    for row in (
        run_sql_statement(data_dir, "points")
        .select(["longitude", "latitude", "speed"])
        .to_pylist()
    ):
        point = tuple(row.values())
        for zoom in range(10, 17):
            tile_path = "{}/{}/{}.geojson".format(
                zoom, *lon_lat_to_tile(*point[:2], zoom)
            )
            tiles[tile_path][lon_lat_to_tile(*point[:2], zoom + 4)].append(point)

    published = maps.map_site_publish(spark, data_dir, str(tmp_path)).collect()
    assert read_files(tmp_path) == {
        row.map_path: row.geojson for row in published
    } and len(published) == len(tiles)
    for row in published:
        expected = [
            tuple(map(fmean, zip(*points)))
            for _, points in sorted(tiles[row.map_path].items())
        ]
        assert parse_geojson_points(row.geojson) == [
            approx(point, abs=1e-9) for point in expected
        ]
        lons, lats, speeds = zip(*parse_geojson_points(row.geojson))
        assert row[2:] == (
            len(speeds),
            list(speeds),
            [min(lons), min(lats), max(lons), max(lats)],
        )
    with pytest.raises(FileExistsError):
        maps.map_site_publish(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize("first", [0, 500, 1_000])
def test_publish_map_merges_partitions_into_one_file_preserving_order(
    spark, tmp_path, first
):
    columns = (
        "-122.6D AS longitude",
        "45.5D AS latitude",
        "if(id = 999, double('inf'), id / 2) AS speed",
    )
    points = (
        spark.range(0, 1_000, 1, 12)
        .filter(f"id + 0 * hash(id) >= {first}")
        .selectExpr(*columns)
    )
    map_site.publish_map(
        points, str(tmp_path / "new folder" / "route 15.geojson"), whole_only=True
    )
    ((name, text),) = read_files(tmp_path).items()
    assert name == "new folder/route 15.geojson"
    assert parse_geojson_points(text) == [
        (-122.6, 45.5, speed) for speed in range(first // 2, 500)
    ]
    with pytest.raises(FileExistsError):
        map_site.publish_map(points, str(tmp_path / name))


def test_publish_dumps_preserves_names_and_rejects_path_traversal(spark, tmp_path):
    dumps = [
        (
            "maps/west é.tsv",
            " longitude | latitude | speed\n -122.61 | 45.51 | 9.5\n(1 row)",
        ),
        ("_empty", None),
    ]
    assert (
        map_site.publish_dumps(
            make_df(spark, "result_dumps", dumps), str(tmp_path / "site")
        )
        == 2
    )
    with pytest.raises(PySparkException, match="no name of a file inside"):
        map_site.publish_dumps(
            make_df(spark, "result_dumps", [("../out.tsv", "")]),
            str(tmp_path / "other"),
        )
    published = {
        name: parse_geojson_points(text) for name, text in read_files(tmp_path).items()
    }
    assert published == {
        "site/maps/west é.geojson": [(-122.61, 45.51, 9.5)],
        "site/_empty.geojson": [],
    }
