"""Message topics backed by a Parquet folder or by Kafka.

Both provide at-least-once delivery of :data:`fleettrail.schemas.MESSAGE_SCHEMA` rows. Redeliveries are exact
duplicates, so ``published_at`` and ``message_id`` together identify a message and define the topic order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import schemas

_MESSAGE_KEY_SCHEMA = "message_id bigint, published_at timestamp_ntz"
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Requires no broker."""

    spark: SparkSession
    path: str
    max_batch_bytes: int = 64 * 2**30
    """Approximate micro-batch size when processing a backlog. Limits reprocessing after a failure."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic. Columns outside the message schema are retained for inspection."""
        messages.write.mode("append").parquet(self.path)

    def subscribe(self) -> DataFrame:
        """Return a stream of all existing and future messages."""
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.MESSAGE_SCHEMA))
        # By default Spark would ignore files that are a week older than the newest.
        return reader.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge="36500d"
        ).parquet(self.path)

    def published(
        self, columns: Mapping[str, str] = schemas.MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    max_batch_messages: int = 100_000_000

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to the topic."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def subscribe(self) -> DataFrame:
        """Return a stream of messages starting from the earliest retained offset."""
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(
            startingOffsets="earliest", maxOffsetsPerTrigger=self.max_batch_messages
        )
        return from_kafka_records(reader.option("subscribe", self.name).load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by ID and publish time so that task retries send exact duplicates."""
    key = F.to_json(
        F.struct("message_id", "published_at"), MICROSECOND_TIMESTAMP_OPTIONS
    )
    return messages.select(key.alias("key"), F.col("payload").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records produced by :func:`to_kafka_records` back to messages."""
    message_key = F.from_json(
        F.col("key").cast("string"), _MESSAGE_KEY_SCHEMA, MICROSECOND_TIMESTAMP_OPTIONS
    )
    parsed = records.select(
        message_key.alias("identity"), F.col("value").cast("string").alias("payload")
    )
    return parsed.select("identity.*", "payload")
