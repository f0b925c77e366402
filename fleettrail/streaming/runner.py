"""Start streaming queries that write their micro-batches to warehouse tables."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleettrail.jobs.warehouse import Warehouse
from fleettrail.session import is_local, settings
from fleettrail.sinks.tables import Table

BATCHES_BETWEEN_COMPACTIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    tables: Sequence[Table],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch, label)`` for each micro-batch, checkpointing in the warehouse under ``name``.

    A batch replayed after a failure gets the same label, which makes table writes idempotent. Every date partition
    of ``tables`` is compacted periodically, so a completed day ends up as a few files.

    If ``every`` is a trigger interval, such as "100 seconds", the query runs until stopped. Otherwise it terminates
    after processing all available data.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. Including it stops a fresh checkpoint from reusing old labels.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, f"{name}-{query_id[:8]}-{batch_id}")
        for table in tables:
            table.compact(min_batches=BATCHES_BETWEEN_COMPACTIONS)

    writer = stream.writeStream.foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with settings(
        stream.sparkSession,
        {_SHUFFLE_PARTITIONS_KEY: _get_batch_partition_count(stream.sparkSession)},
    ):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        ).start()


def get_stream_names(labels: Sequence[str]) -> set[str]:
    """Return the names of the streams that generated any of the given batch labels."""
    return {
        match[1]
        for label in labels
        if (match := re.fullmatch(r"(.+)-[0-9a-f]{8}-[0-9]+", label))
    }


def _get_batch_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for micro-batches.

    Micro-batches are small, so the count is capped at one per core unless explicitly configured on a cluster.
    """
    configured = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    has_cluster_override = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is not None and not is_local(spark)
    return (
        configured
        if has_cluster_override
        else min(configured, spark.sparkContext.defaultParallelism)
    )
