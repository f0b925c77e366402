"""Streaming jobs that consume saved topics until caught up. Each job returns the table it maintains."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.jobs.publishing import Publisher
from fleettrail.jobs.warehouse import report
from fleettrail.operators.trips import FROM_STOPS
from fleettrail.plans.workspace import open_database, open_warehouse
from fleettrail.session import checkpoint
from fleettrail.sources import feeds
from fleettrail.sources.datasets import Dataset
from fleettrail.sources.messages import PINGS, STOPS
from fleettrail.sources.topics import FolderTopic
from fleettrail.streaming import subscribers
from fleettrail.streaming.monitors import MonitorRunner, sessionize_activity
from fleettrail.streaming.slowdowns import SlowdownAlerts
from fleettrail.streaming.speed_map import LiveSpeedMap

RESTART_TIMES = ("2024-02-26 16:20:00", "2024-03-04 08:00:00")


def ping_stream_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive each ping message once, without validation, partitioned by ingest date."""
    warehouse = open_warehouse(spark, output)
    stream = Dataset(spark, folder).stream("ping_messages")
    subscribers.archive_only(warehouse, PINGS, stream).awaitTermination()
    return warehouse.ping_archive.read().select(
        "message_id", "ingest_date", *schemas.PING_SCHEMA
    )


def stop_stream_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive every record in the stop messages, partitioned by ingest date."""
    warehouse = open_warehouse(spark, output)
    stream = Dataset(spark, folder).stream("stop_messages")
    subscribers.archive_only(warehouse, STOPS, stream).awaitTermination()
    return warehouse.stop_archive.read().select(
        "message_id", "record_no", "ingest_date", *schemas.STOP_RECORD_SCHEMA
    )


def ping_stream_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the ping subscriber and return the breadcrumb table."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    warehouse.adopt_trips(dataset.table("stored_trips"))
    query = subscribers.subscribe_to_pings(
        warehouse, dataset.stream("ping_messages"), dataset.table("vehicle_roster")
    )
    query.awaitTermination()
    return warehouse.breadcrumbs()


def stop_stream_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the stop subscriber and return the trip table, with inserted rows flagged by ``is_new``."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    warehouse.adopt_trips(dataset.table("stored_trips"))
    subscribers.subscribe_to_stops(
        warehouse, dataset.stream("stop_messages")
    ).awaitTermination()
    return warehouse.trip.read().selectExpr(
        *schemas.TRIP_SCHEMA, f"origin = '{FROM_STOPS}' AS is_new"
    )


def dual_stream_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a single trip table from both topics and return it with each row's origin."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    warehouse.adopt_trips(dataset.table("stored_trips"))
    subscribers.subscribe_to_trips(
        warehouse, *_read_message_streams(dataset), dataset.table("vehicle_roster")
    ).awaitTermination()
    return warehouse.trip.read().select(*schemas.TRIP_SCHEMA, "origin")


def ping_stream_resume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    restarts: Sequence[str] = RESTART_TIMES,
) -> DataFrame:
    """Run the ping subscriber, restarting it at the given times, and summarize the fact table after each run."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    warehouse.adopt_trips(dataset.table("stored_trips"))
    topic = FolderTopic(spark, f"{warehouse.root}/topics/pings")
    summaries = []
    for run_no, (start, end) in enumerate(pairwise([None, *restarts, None]), start=1):
        topic.publish(
            _filter_by_publish_time(dataset.table("ping_messages"), start, end)
        )
        subscribers.subscribe_to_pings(
            warehouse, topic.subscribe(), dataset.table("vehicle_roster")
        ).awaitTermination()
        summaries.append(
            warehouse.fact_totals("service_date", "trip_id").select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)


def stream_database_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    url: str | None = None,
    restarts: Sequence[str] = RESTART_TIMES,
) -> DataFrame:
    """Sync both topics to a database, restarting at the given times, and return a database snapshot per run."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    database = open_database(spark, url)
    warehouse.adopt_trips(dataset.table("stored_trips"))
    report("database seeded", database.insert_trips(warehouse.trips()))
    topic_names = ("ping_messages", "stop_messages")
    topics = {
        name: FolderTopic(spark, f"{warehouse.root}/topics/{name}")
        for name in topic_names
    }
    snapshots = []
    for run_no, (start, end) in enumerate(pairwise([None, *restarts, None]), start=1):
        for name, topic in topics.items():
            topic.publish(_filter_by_publish_time(dataset.table(name), start, end))
        streams = (topic.subscribe() for topic in topics.values())
        query = subscribers.subscribe_to_both(
            warehouse, *streams, dataset.table("vehicle_roster"), database=database
        )
        query.awaitTermination()
        joined_df = database.trips().join(database.breadcrumbs(), "trip_id", "left")
        snapshots.append(
            checkpoint(joined_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


def feed_to_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay saved responses end to end through both topics and return each trip with its fact aggregates."""
    dataset = Dataset(spark, folder)
    warehouse = open_warehouse(spark, output)
    roster = dataset.table("vehicle_roster")
    publisher = Publisher(spark, warehouse.root)
    ping_topic, stop_topic = (
        FolderTopic(spark, f"{warehouse.root}/topics/{name}") for name in (PINGS, STOPS)
    )
    publisher.publish_stops(
        feeds.get_saved_responses(dataset.table("stop_pages"), roster, ".html"),
        stop_topic,
    )
    publisher.publish_pings(
        feeds.get_saved_responses(dataset.table("ping_files"), roster, ".json"),
        ping_topic,
    )
    subscribers.subscribe_to_stops(warehouse, stop_topic.subscribe()).awaitTermination()
    subscribers.subscribe_to_pings(
        warehouse, ping_topic.subscribe(), roster
    ).awaitTermination()
    trip_exprs = (
        "trip_id",
        "route_id",
        "service_key",
        "direction",
        f"origin = '{FROM_STOPS}' AS from_stops",
    )
    return warehouse.trip_facts().selectExpr(
        *trip_exprs, "facts", "first_tstamp", "last_tstamp", "max_speed"
    )


def stream_speed_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain an hourly speed map from the ping topic, updating it when late-arriving pings change speeds."""
    speed_map = LiveSpeedMap(open_warehouse(spark, output))
    speed_map.follow(*_read_ping_stream_and_roster(spark, folder)).awaitTermination()
    return speed_map.read()


def stream_slowdown_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect trips that ran below half the historical speed for their location for ten minutes."""
    alerts = SlowdownAlerts(
        open_warehouse(spark, output),
        Dataset(spark, folder).table("stored_breadcrumbs"),
    )
    alerts.follow(*_read_ping_stream_and_roster(spark, folder)).awaitTermination()
    return alerts.read()


def stream_dead_letters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write undecodable messages from both topics to a single dead-letter table."""
    return (
        _create_monitors(spark, output)
        .dead_letters(*_read_message_streams(Dataset(spark, folder)))
        .result()
    )


def stream_message_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the messages each subscriber receives per cycle, with and without redeliveries."""
    return (
        _create_monitors(spark, output)
        .message_counts(*_read_message_streams(Dataset(spark, folder)))
        .result()
    )


def stream_redundant_pings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate pings, keeping the first valid one per vehicle and second."""
    return (
        _create_monitors(spark, output)
        .first_pings(*_read_ping_stream_and_roster(spark, folder))
        .result()
        .drop("published_at")
    )


def stream_vehicle_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each vehicle's last known position and trip."""
    return (
        _create_monitors(spark, output)
        .vehicle_positions(*_read_ping_stream_and_roster(spark, folder))
        .result()
        .drop("message_id")
    )


def stream_reject_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each vehicle's ping rejection rate over one-hour sliding windows to detect failing GPS units."""
    return (
        _create_monitors(spark, output)
        .reject_rates(*_read_ping_stream_and_roster(spark, folder))
        .result()
    )


def stream_vehicle_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's activity using a ten-minute inactivity gap."""
    return sessionize_activity(
        _create_monitors(spark, output)
        .vehicle_activity(*_read_ping_stream_and_roster(spark, folder))
        .result()
    )


def _filter_by_publish_time(
    messages: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    if start:
        messages = messages.filter(
            F.col("published_at") >= F.lit(start).cast("timestamp_ntz")
        )
    return (
        messages.filter(F.col("published_at") < F.lit(end).cast("timestamp_ntz"))
        if end
        else messages
    )


def _create_monitors(spark: SparkSession, output: str | None) -> MonitorRunner:
    return MonitorRunner(open_warehouse(spark, output))


def _read_message_streams(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.stream("ping_messages"), dataset.stream("stop_messages")


def _read_ping_stream_and_roster(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return dataset.stream("ping_messages"), dataset.table("vehicle_roster")
