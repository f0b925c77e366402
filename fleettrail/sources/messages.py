"""Decode messages from the ping and stop topics. Supports both batch and streaming DataFrames.

A ping message is a single JSON object. A stop message is a JSON string that encodes a record or an array of records.
Decoding adds a ``content`` column, which is null for dead letters.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import json_text
from fleettrail.operators.spreading import prevent_inlining
from fleettrail.sources.ping_json import ping_columns, parse_ping

PINGS, STOPS = "pings", "stops"


def union_topics(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Union ping and stop messages, tagging each with its ``topic``."""
    return pings.withColumn("topic", F.lit(PINGS)).unionByName(
        stops.withColumn("topic", F.lit(STOPS))
    )


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Filter the output of :func:`union_topics` to one topic and drop the ``topic`` column."""
    return messages.filter(F.col("topic") == topic).drop("topic")


def decode_pings(messages: DataFrame) -> DataFrame:
    """Decode ping payloads into a ``content`` column."""
    return messages.withColumn("content", _build_ping_content_column())


def decode_stops(messages: DataFrame) -> DataFrame:
    """Decode stop payloads into a ``content`` column."""
    unquoted = messages.withColumn(
        "text", prevent_inlining(json_text.parse_string(F.col("payload")))
    )
    fields = {
        name: dtype if dtype == "string" else "variant"
        for name, dtype in schemas.STOP_RECORD_SCHEMA.items()
    }
    records = json_text.parse_objects(F.col("text"), fields)
    return unquoted.withColumn("content", prevent_inlining(records)).drop("text")


def extract_pings(decoded: DataFrame) -> DataFrame:
    """Return each decoded ping message with its ``ingest_date`` and the ten ping fields, without validation."""
    return decoded.filter("content IS NOT NULL").select(
        *schemas.MESSAGE_SCHEMA, ingest_date(), *ping_columns("content")
    )


def extract_stop_records(decoded: DataFrame) -> DataFrame:
    """Explode decoded stop messages into one row per record, numbered by ``record_no``, leaving codes unmapped."""

    def extract_field(name: str, dtype: str) -> Column:
        value = F.col(f"record.{name}")
        return (
            value if dtype == "string" else json_text.variant_to_integer(value, dtype)
        ).alias(name)

    return decoded.select(
        "message_id", "published_at", F.posexplode("content").alias("index", "record")
    ).select(
        "message_id",
        "published_at",
        (F.col("index") + 1).alias("record_no"),
        ingest_date(),
        *(
            extract_field(name, dtype)
            for name, dtype in schemas.STOP_RECORD_SCHEMA.items()
        ),
    )


def extract_dead_letters(decoded: DataFrame, topic: str) -> DataFrame:
    """Return the messages that failed to decode, with their ``topic`` and a failure ``reason``."""
    reason = F.expr("if(length(payload) > 0, 'undecodable', 'empty') AS reason")
    return decoded.filter("content IS NULL").select(
        F.lit(topic).alias("topic"), *schemas.MESSAGE_SCHEMA, reason
    )


def ingest_date() -> Column:
    """Derive the archive date from the broker's publish time, so replayed messages land in the same partition."""
    return F.col("published_at").cast("date").alias("ingest_date")


@cache
def _build_ping_content_column() -> Column:
    """Build the ping parsing expression. Cached to avoid repeating hundreds of JVM calls in every micro-batch."""
    return parse_ping(F.col("payload"))
