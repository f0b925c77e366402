"""Test fetching and publishing with synthetic feed responses and errors."""

import io
import json
import urllib.error
import urllib.request
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from fleettrail.jobs.publishing import Publisher
from fleettrail.plans import streams
from fleettrail.sources.feeds import RESPONSE_SCHEMA, FetchPolicy
from fleettrail.sources.topics import FolderTopic
from tests.awkward import write_dataset
from tests.support import (
    VEHICLE_ID,
    DAY,
    run_sql_statement,
    collect_column,
    make_df,
    make_ping_file,
    make_ping_json,
    roster,
    make_stop_page,
    make_stop_table,
)

DATASETS = pytest.mark.parametrize("data", ["awkward_data", "medium_data"])


def query_roster_rows(folder, statement, suffix):
    """Run a SQL statement and return only rows from the daily files of vehicles in the roster."""
    vehicles = pq.read_table(f"{folder}/vehicle_roster.parquet")[
        "vehicle_id"
    ].to_pylist()
    file_names = {f"{vehicle}{suffix}" for vehicle in vehicles}
    return [
        row
        for row in run_sql_statement(folder, statement).to_pylist()
        if row["file_path"][11:] in file_names
    ]


def parse(text):
    return json.loads(text, parse_constant=lambda name: [name])


def test_fetches_feeds_once_and_reports_failed_vehicles(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        make_ping_file(make_ping_json(1), make_ping_json(2))
    )
    (tmp_path / "2.json").write_text("<html>busy</html>")
    publisher = Publisher(spark, str(tmp_path / "kept"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    collect_args = (
        roster(spark, 1, 1, 2, 3, None),
        {"pings": f"{tmp_path.as_uri()}/{{vehicle}}.json"},
        DAY,
    )
    publisher.collect(*collect_args)
    (tmp_path / "1.json").write_text("[]")

    counts = publisher.publish_pings(publisher.collect(*collect_args), topic)
    assert counts == {"messages_published": 2, "vehicles_skipped": 2}
    failures = publisher.failures.read().select("vehicle_id", "error")
    assert dict(failures.collect()) == {2: "unreadable", 3: "FileNotFoundError"}
    assert topic.published().select("message_id").distinct().count() == 2


def test_republishing_is_idempotent_and_ids_are_unique_across_days(
    spark, warehouse, tmp_path
):
    page = make_stop_page(make_stop_table(1001, (VEHICLE_ID, 15, 1, "W", 3600, 1)))
    bodies = {
        DAY: make_ping_file(make_ping_json(0, 0), make_ping_json(10, 100)),
        DAY.replace(month=3): make_ping_json(20, 150),
    }
    for days, speeds in (
        ([DAY], [10, 10]),
        ([DAY], [10, 10]),
        (list(bodies), [10, 10, 5]),
    ):
        tables = {
            "vehicle_roster": [(VEHICLE_ID,), (1,)],
            "stop_pages": [(f"{day}/{VEHICLE_ID}.html", day, page) for day in days],
        }
        tables["ping_files"] = [
            (f"{day}/{VEHICLE_ID}.json", day, bodies[day]) for day in days
        ]
        folder = write_dataset(tmp_path, tables)
        streams.feed_to_warehouse(spark, folder, warehouse.root)
        assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == speeds
        for archive, expected in (
            (warehouse.ping_archive, len(speeds)),
            (warehouse.stop_archive, len(days)),
        ):
            ids = collect_column(archive.read(), "message_id")
            assert len(ids) == len(set(ids)) == expected
        assert Publisher(spark, warehouse.root).failures.read().count() == 2 * len(days)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def publish(spark, tmp_path, topic):
    """Publish one vehicle's response or fetch error with a fresh Publisher and return the number of new messages."""

    def publish(feed, body):
        publisher = Publisher(spark, str(tmp_path / "kept"))
        response = make_df(
            spark,
            RESPONSE_SCHEMA,
            [(feed, DAY, VEHICLE_ID, body, None if body else "HTTP 503")],
        )
        return getattr(publisher, f"publish_{feed}")(response, topic)[
            "messages_published"
        ]

    return publish


def test_updated_response_publishes_only_new_record_occurrences(publish, topic):
    a = '{"A": 1.50, "B": [NaN, "é"]}'
    reformatted_a = '{"B":[NaN,"\\u00e9"],\n"A":1.5}'
    b = '{"A": 1.5, "B": [null, "é"]}'
    bodies = [
        make_ping_file(a, a),
        None,
        make_ping_file(b, reformatted_a, a, reformatted_a),
        a,
        make_ping_file(a, a, a, b),
    ]
    assert [publish("pings", body) for body in bodies] == [2, 0, 2, 0, 0]
    messages = topic.published().orderBy("message_id").collect()
    assert len({message.message_id for message in messages}) == 4
    assert [parse(message.payload) for message in messages] == list(
        map(parse, [a, a, b, a])
    )


def test_republishes_page_only_when_records_differ_from_previous_version(
    spark, publish, topic
):
    original, changed = (
        make_stop_page(make_stop_table(1001, (VEHICLE_ID, route, 1, "W", 3600, 1)))
        for route in (15, 16)
    )
    bodies = [
        original,
        original.replace("3600", "3660"),
        changed,
        None,
        changed,
        original,
    ]
    assert [publish("stops", body) for body in bodies] == [1, 0, 1, 0, 0, 1]
    messages = spark.read.parquet(topic.path).orderBy("message_id").collect()
    routes = [
        json.loads(json.loads(message.payload))[0]["route_number"]
        for message in messages
    ]
    assert ([message.version for message in messages], routes) == (
        [1, 2, 3],
        [15, 16, 15],
    )


def test_retries_unsent_messages_with_original_ids_after_failure(
    spark, tmp_path, publish, topic, monkeypatch
):
    original_publish = FolderTopic.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FolderTopic,
            "publish",
            lambda self, messages: (original_publish(self, messages.limit(1)), 1 / 0),
        )
        publish("pings", make_ping_file(make_ping_json(1), make_ping_json(2)))
    assert (
        publish(
            "pings",
            make_ping_file(make_ping_json(1), make_ping_json(2), make_ping_json(3)),
        )
        == 1
    )
    delivered = topic.published().collect()
    assert (len(delivered), len(set(delivered))) == (4, 3)

    replacement_topic = FolderTopic(spark, str(tmp_path / "replacement"))
    Publisher(spark, str(tmp_path / "kept")).resend("pings", replacement_topic, [DAY])
    assert sorted(replacement_topic.published().collect()) == sorted(set(delivered))


def test_rerun_fetches_only_failed_and_new_vehicles_unless_forced(
    spark, tmp_path, topic
):
    publisher = Publisher(spark, str(tmp_path / "kept"))
    urls = {"pings": f"{tmp_path.as_uri()}/{{vehicle}}.json"}

    def fetch_and_publish(bodies, vehicles, **options):
        for vehicle, body in bodies.items():
            (tmp_path / f"{vehicle}.json").write_text(body)
        responses = publisher.collect(
            roster(spark, *vehicles), urls, DAY, FetchPolicy(tasks=1), **options
        )
        return publisher.publish_pings(responses, topic)

    assert fetch_and_publish(
        {1: make_ping_json(1), 2: "<html>busy</html>"}, [1, 2, 3]
    ) == {"messages_published": 1, "vehicles_skipped": 2}
    new_bodies = dict.fromkeys(
        [1, 2, 3, 4], make_ping_file(make_ping_json(1), make_ping_json(2))
    )
    assert fetch_and_publish(new_bodies, new_bodies) == {
        "messages_published": 6,
        "vehicles_skipped": 0,
    }
    assert publisher.failures.read().filter("error IS NOT NULL").isEmpty()
    assert fetch_and_publish(new_bodies, new_bodies, ask_all=True) == {
        "messages_published": 1,
        "vehicles_skipped": 0,
    }


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([503, TimeoutError(), b"[]"], ("[]", None)),
        ([404], (None, "HTTP 404")),
        ([429, 500, 503], (None, "HTTP 503")),
    ],
)
def test_retries_only_transient_errors(monkeypatch, answers, outcome):
    pending = list(answers)

    def fake_urlopen(url, timeout):
        response = pending.pop(0)
        if isinstance(response, bytes):
            return io.BytesIO(response)
        raise (
            urllib.error.HTTPError(url, response, "refused", None, None)
            if isinstance(response, int)
            else response
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert FetchPolicy(pause_seconds=0).get("https://feed.example/1") == outcome
    assert not pending
