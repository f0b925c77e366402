"""Streaming monitors for the topics and the fleet.

Each monitor is a streaming query that maintains its own table, which can be read at any time. No watermark is used,
because devices upload days late and every message must be counted exactly once. Streaming state is also avoided, as it
would grow unbounded without a watermark. Instead, redeliveries are deduplicated against a date-partitioned table of
message IDs, and each batch rewrites only the affected rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions import times
from fleettrail.jobs.warehouse import Warehouse
from fleettrail.operators import motion, validation
from fleettrail.operators.footprints import Footprint
from fleettrail.operators.spreading import earliest, flag_present, lookup
from fleettrail.schemas import MESSAGE_KEY, NO_TRIP, PUBLISH_MINUTE_EXPR
from fleettrail.session import cached
from fleettrail.sinks.tables import Table
from fleettrail.sources import messages
from fleettrail.sources.messages import PINGS, STOPS
from fleettrail.streaming import runner
from fleettrail.streaming.rollups import merge_into

CYCLE_SECONDS = {PINGS: 100, STOPS: 60}
"""Normal trigger interval of each topic's subscriber."""

SESSION_GAP_SECONDS = 600

_MESSAGE_KEY_SCHEMA = {
    "topic": "string",
    "published_at": "timestamp_ntz",
    "message_id": "bigint",
}


@dataclass(frozen=True)
class Monitor:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read().drop("day")


@dataclass(frozen=True)
class MonitorRunner:
    """Starts monitors in a warehouse. They run until stopped if ``every`` is set, otherwise until caught up."""

    warehouse: Warehouse
    every: str | None = None
    limits: validation.PingLimits = validation.DEFAULT_LIMITS

    def dead_letters(self, ping_stream: DataFrame, stop_stream: DataFrame) -> Monitor:
        """Track deduplicated dead letters from both topics."""

        def extract_new_dead_letters(incoming: DataFrame) -> DataFrame:
            pings, stops = (
                messages.filter_by_topic(incoming.filter("NOT is_known"), topic)
                for topic in (PINGS, STOPS)
            )
            ping_dead_letters = messages.extract_dead_letters(
                messages.decode_pings(pings), PINGS
            )
            return ping_dead_letters.union(
                messages.extract_dead_letters(messages.decode_stops(stops), STOPS)
            )

        return self._keep(
            "undecodable",
            messages.union_topics(ping_stream, stop_stream),
            extract_new_dead_letters,
            "published_at",
        )

    def message_counts(self, ping_stream: DataFrame, stop_stream: DataFrame) -> Monitor:
        """Count deliveries and distinct messages per topic and cycle."""

        def add_count_columns(incoming: DataFrame) -> DataFrame:
            starts = {
                topic: _truncate_to_period("published_at", seconds)
                for topic, seconds in CYCLE_SECONDS.items()
            }
            cycle_start = F.when(F.col("topic") == PINGS, starts[PINGS]).otherwise(
                starts[STOPS]
            )
            return incoming.withColumns(
                {
                    "cycle_start": cycle_start,
                    "messages": (~F.col("is_known")).cast("int"),
                }
            )

        stream = messages.union_topics(ping_stream, stop_stream).drop("payload")
        aggregates = ["sum(deliveries) AS deliveries", "sum(messages) AS messages"]
        return self._keep(
            "message_counts",
            stream,
            add_count_columns,
            "cycle_start",
            ("topic", "cycle_start"),
            aggregates,
        )

    def vehicle_positions(self, ping_stream: DataFrame, roster: DataFrame) -> Monitor:
        """Track each vehicle's latest valid position, its source message ID, and the vehicle's valid ping count."""

        def extract_positions(incoming: DataFrame) -> DataFrame:
            renames = {
                "event_no_trip": "trip_id",
                "gps_longitude": "longitude",
                "gps_latitude": "latitude",
            }
            return self._new_valid_pings(incoming, roster).withColumnsRenamed(renames)

        position_cols = ("tstamp", "trip_id", "longitude", "latitude", "message_id")
        latest_exprs = [
            f"max_by({name}, struct(tstamp, message_id)) AS {name}"
            for name in position_cols
        ]
        aggregates = [*latest_exprs, "sum(pings) AS pings"]
        return self._keep(
            "vehicle_positions",
            _with_ping_topic(ping_stream),
            extract_positions,
            None,
            ("vehicle_id",),
            aggregates,
        )

    def reject_rates(
        self,
        ping_stream: DataFrame,
        roster: DataFrame,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> Monitor:
        """Track each vehicle's ping rejection rate over sliding windows of publish time."""

        def flag_rejected_pings(incoming: DataFrame) -> DataFrame:
            validated = validation.validate_pings(
                _parse_new_pings(incoming).filter("vehicle_id IS NOT NULL"),
                roster,
                self.limits,
            )
            return validated.withColumn(
                "window", F.window("published_at", length, slide)
            ).selectExpr(
                "vehicle_id",
                "window.start AS window_start",
                "1 AS pings",
                "int(reject_reason IS NOT NULL) AS rejected",
            )

        key = ("vehicle_id", "window_start")
        aggregates = [
            "sum(pings) AS pings",
            "sum(rejected) AS rejected",
            "sum(rejected) / sum(pings) AS reject_rate",
        ]
        return self._keep(
            "reject_rates",
            _with_ping_topic(ping_stream),
            flag_rejected_pings,
            "window_start",
            key,
            aggregates,
        )

    def vehicle_activity(self, ping_stream: DataFrame, roster: DataFrame) -> Monitor:
        """Track activity per vehicle and trip in slots as long as the session gap. See :func:`sessionize_activity`."""

        def assign_time_slots(incoming: DataFrame) -> DataFrame:
            time_bounds = {
                "first_heard": F.col("tstamp"),
                "last_heard": F.col("tstamp"),
            }
            slot = _truncate_to_period("tstamp", SESSION_GAP_SECONDS)
            return self._new_valid_pings(incoming, roster).withColumns(
                {"slot": slot, **time_bounds}
            )

        key = ("vehicle_id", "slot", "event_no_trip")
        aggregates = [
            "min(first_heard) AS first_heard",
            "max(last_heard) AS last_heard",
            "sum(pings) AS pings",
        ]
        return self._keep(
            "vehicle_activity",
            _with_ping_topic(ping_stream),
            assign_time_slots,
            "slot",
            key,
            aggregates,
        )

    def first_pings(self, ping_stream: DataFrame, roster: DataFrame) -> Monitor:
        """Keep the earliest published valid ping per vehicle and second, deduplicating against the output table."""
        key = ("vehicle_id", "service_date", "act_time")

        def select_valid_pings(pings: DataFrame) -> DataFrame:
            valid = validation.valid_pings(pings, roster, self.limits)
            return valid.select(
                *key,
                *MESSAGE_KEY,
                "event_no_trip",
                "meters",
                "gps_longitude",
                "gps_latitude",
            )

        stream = _parse_pings(ping_stream)
        schema = dict(select_valid_pings(stream).dtypes)
        table = self.warehouse.table(
            "first_pings", schema, "service_date", key, bucket_by="act_time DIV 60"
        )

        def write_batch(batch: DataFrame, label: str) -> None:
            with cached(
                earliest(select_valid_pings(batch), key, MESSAGE_KEY)
            ) as candidates:
                if (
                    existing := _read_overlapping_batches(table, candidates, label)
                ) is not None:
                    sort_key = F.struct(*MESSAGE_KEY)
                    joined = lookup(
                        candidates, existing.select(*key, sort_key.alias("passed")), key
                    )
                    candidates = joined.filter(
                        F.col("passed").isNull() | (sort_key < F.col("passed"))
                    )
                table.upsert(candidates, label)

        return Monitor(
            runner.start(
                self.warehouse, "first_pings", stream, write_batch, [table], self.every
            ),
            table,
        )

    def _keep(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        timestamp_col: str | None,
        key: tuple[str, ...] = (),
        aggregates: Sequence[str] = (),
    ) -> Monitor:
        """Start a monitor that appends transformed messages to a table, or upserts ``aggregates`` if ``key`` is set.

        ``transform`` receives each distinct message in a batch, with its ``deliveries`` count in that batch and an
        ``is_known`` flag for messages seen in earlier batches. The table is partitioned by the date of
        ``timestamp_col``, if given.
        """

        def aggregate(df: DataFrame) -> DataFrame:
            aggregated = df.groupBy(*key).agg(*map(F.expr, aggregates)) if key else df
            return (
                aggregated.withColumn("day", F.col(timestamp_col).cast("date"))
                if timestamp_col
                else aggregated
            )

        schema_df = aggregate(
            transform(stream.selectExpr("*", "1L AS deliveries", "false AS is_known"))
        )
        table = self.warehouse.table(
            name, dict(schema_df.dtypes), timestamp_col and "day", key
        )
        seen_schema = {**_MESSAGE_KEY_SCHEMA, "ingest_date": "date"}
        seen_table = self.warehouse.table(
            f"{name}_seen", seen_schema, "ingest_date", bucket_by=PUBLISH_MINUTE_EXPR
        )

        def write_batch(batch: DataFrame, label: str) -> None:
            delivery_counts = batch.groupBy(*batch.columns, messages.ingest_date()).agg(
                F.count("*").alias("deliveries")
            )
            with cached(delivery_counts) as deduplicated:
                seen_ids = _read_overlapping_batches(seen_table, deduplicated, label)
                incoming = flag_present(
                    deduplicated,
                    seen_table.read([]) if seen_ids is None else seen_ids,
                    _MESSAGE_KEY_SCHEMA,
                    "is_known",
                )
                seen_table.append(incoming.filter("NOT is_known"), label)
                if key:
                    merge_into(table, transform(incoming), aggregate, label)
                else:
                    table.append(aggregate(transform(incoming)), label)

        return Monitor(
            runner.start(
                self.warehouse,
                name,
                stream,
                write_batch,
                [table, seen_table],
                self.every,
            ),
            table,
        )

    def _new_valid_pings(self, incoming: DataFrame, roster: DataFrame) -> DataFrame:
        valid = validation.valid_pings(_parse_new_pings(incoming), roster, self.limits)
        return valid.withColumns({"tstamp": motion.ping_time(), "pings": F.lit(1)})


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Group the time slots from :meth:`MonitorRunner.vehicle_activity` into sessions per vehicle.

    A slot is too short to contain a session gap, so sessions are sequences of whole slots, and a late ping that
    bridges two sessions merges them by updating one slot. The window processes one row per slot, regardless of how
    many pings the vehicle sent.
    """
    slot_key = ["vehicle_id", "slot"]
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    gap = times.whole_seconds_between(
        F.lag("last_heard").over(vehicle_window), F.col("first_heard")
    )
    slot_sessions = (
        activity.groupBy(*slot_key)
        .agg(
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
        )
        .withColumn("opens", F.when(gap <= SESSION_GAP_SECONDS, 0).otherwise(1))
        .select(*slot_key, F.sum("opens").over(vehicle_window).alias("session_no"))
    )
    return (
        lookup(activity, slot_sessions, slot_key, "inner")
        .groupBy("vehicle_id", "session_no")
        .agg(
            F.min("first_heard").alias("session_start"),
            F.max("last_heard").alias("session_end"),
            F.sum("pings").alias("pings"),
            F.count_distinct(F.nullif("event_no_trip", F.lit(NO_TRIP))).alias("trips"),
        )
        .drop("session_no")
    )


def _read_overlapping_batches(
    table: Table, df: DataFrame, label: str
) -> DataFrame | None:
    """Read the batches before ``label`` that overlap ``df`` by day and minute, or return None if there are none."""
    return (
        table.rows_near(Footprint.of(df, table.partition_by, table.bucket_by), label)
        if table.labels()
        else None
    )


def _parse_pings(stream: DataFrame) -> DataFrame:
    return messages.extract_pings(messages.decode_pings(stream)).drop("payload")


def _parse_new_pings(incoming: DataFrame) -> DataFrame:
    return _parse_pings(incoming.filter("NOT is_known"))


def _with_ping_topic(ping_stream: DataFrame) -> DataFrame:
    return ping_stream.withColumn("topic", F.lit(PINGS))


def _truncate_to_period(timestamp_col: str, seconds: int) -> Column:
    return times.period_start(
        times.period_index(F.col(timestamp_col), seconds), seconds
    )
