"""Test that streaming results match batch results regardless of message order, batch boundaries and failures."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleettrail import plans
from fleettrail.sinks.tables import Table
from fleettrail.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from fleettrail.streaming import runner
from fleettrail.streaming.monitors import MonitorRunner
from fleettrail.streaming.slowdowns import SlowdownAlerts
from fleettrail.streaming.speed_map import LiveSpeedMap
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    make_ping_json,
    roster,
)

STREAM_PLANS = [
    "dual_stream_trips",
    "ping_stream_archive",
    "ping_stream_load",
    "stop_stream_archive",
    "stop_stream_load",
    "stream_dead_letters",
    "stream_message_counts",
    "stream_redundant_pings",
    "stream_reject_rates",
    "stream_slowdown_alerts",
    "stream_speed_map",
    "stream_vehicle_positions",
    "stream_vehicle_sessions",
]


@pytest.fixture(scope="module")
def after_restarts(spark, awkward_data, tmp_path_factory):
    """Yield a future for each plan's result after processing its messages in random order across three runs."""

    def run_plan(name, folder):
        for table in ("vehicle_roster", "stored_trips", "stored_breadcrumbs"):
            pq.write_table(
                pq.read_table(f"{awkward_data}/{table}.parquet"),
                folder / f"{table}.parquet",
            )
        for run_index in range(3):
            for topic in ("ping_messages.parquet", "stop_messages.parquet"):
                messages = pq.read_table(f"{awkward_data}/{topic}")
                shuffled_indices = random.Random(2).sample(
                    range(len(messages)), len(messages)
                )
                (folder / topic).mkdir(exist_ok=True)
                pq.write_table(
                    messages.take(shuffled_indices[run_index::3]),
                    folder / topic / f"{run_index}.parquet",
                )
            result = plans.catalogue()[name](spark, str(folder), str(folder / "output"))
        return result.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_plan, name, tmp_path_factory.mktemp(name))
        for name in STREAM_PLANS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def topic(spark, tmp_path):
    """Return a topic that delivers each file as a separate micro-batch."""
    return FolderTopic(spark, str(tmp_path / "topic"), max_batch_bytes=1)


def send(topic, payloads):
    messages = [
        (message_id, at(message_id), payload)
        for message_id, payload in payloads.items()
    ]
    topic.publish(make_df(topic.spark, "ping_messages", messages).coalesce(1))


def test_monitor_preserves_state_after_post_write_failure(
    spark, warehouse, topic, monkeypatch
):
    send(topic, {1: make_ping_json(20), 2: make_ping_json(10)})
    with monkeypatch.context() as patch:
        patch.setattr(Table, "compact", lambda *_, **__: 1 / 0)
        with pytest.raises(StreamingQueryException):
            MonitorRunner(warehouse).vehicle_positions(
                topic.subscribe(), roster(spark)
            ).result()

    send(topic, {2: make_ping_json(10), 3: make_ping_json(15)})
    positions = (
        MonitorRunner(warehouse)
        .vehicle_positions(topic.subscribe(), roster(spark))
        .result()
    )
    assert positions.select("tstamp", "pings").collect() == [(at(20), 3)]


def test_speed_map_retracts_speeds_across_compactions(
    spark, warehouse, topic, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_BETWEEN_COMPACTIONS", 2)
    speed_map = LiveSpeedMap(warehouse)
    send(topic, {1: make_ping_json(0, 0, gps_latitude=45.9), 2: make_ping_json(10, 30)})
    send(topic, {3: make_ping_json(meters=-1)})
    send(topic, {4: make_ping_json(0, 0, gps_latitude=45.9)})
    send(topic, {5: make_ping_json(5, 5)})
    speed_map.follow(topic.subscribe(), roster(spark)).awaitTermination()
    assert speed_map.read().select(
        "cell_y", "points", "slow_points", "mean_speed"
    ).collect() == [(22755, 2, 1, 3.0)]
    assert speed_map.table.labels()[-1].startswith("compact")


@pytest.mark.parametrize(
    "name", ["message_counts", "reject_rates", "vehicle_activity", "vehicle_positions"]
)
def test_monitors_use_no_stateful_operators(spark, warehouse, topic, name):
    send(topic, {message_id: make_ping_json(message_id) for message_id in range(50)})
    second_input = topic.subscribe() if name == "message_counts" else roster(spark)
    monitor = getattr(MonitorRunner(warehouse), name)(topic.subscribe(), second_input)
    assert not monitor.result().isEmpty()
    assert [progress.stateOperators for progress in monitor.query.recentProgress] == [
        []
    ]


def test_late_ping_retracts_alert(spark, warehouse, topic):
    history = make_df(
        spark,
        "stored_breadcrumbs",
        [(at(second), 45.51, -122.65, 10.0, 1) for second in range(10)],
    )
    alerts = SlowdownAlerts(warehouse, history)
    for pings, expected in (
        ({n: make_ping_json(10 * n, 10 * n) for n in range(5)}, [1]),
        ({9: make_ping_json(41, 80)}, []),
    ):
        send(topic, pings)
        alerts.follow(topic.subscribe(), roster(spark)).awaitTermination()
        assert collect_column(alerts.read(), "mean_speed") == expected


def test_kafka_serialization_round_trip(spark):
    messages = make_df(
        spark, "ping_messages", [(2**62, at(0.000001), "迂回"), (2, at(5), None)]
    )
    kafka_records = to_kafka_records(messages).selectExpr(
        "binary(key) AS key", "binary(value) AS value"
    )
    assert_same_rows(from_kafka_records(kafka_records), messages)
