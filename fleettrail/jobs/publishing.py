"""Fetch the feeds and publish new data from their responses as messages."""

import datetime
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import codes, json_text
from fleettrail.jobs.warehouse import report
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import cached, glob, write_text
from fleettrail.sinks.tables import Counts, Table, new_batch_label
from fleettrail.sources import feeds, stop_pages
from fleettrail.sources.messages import PINGS, STOPS
from fleettrail.sources.topics import FolderTopic, KafkaTopic

_REQUEST_FIELDS = {"folder_date": "date", "vehicle_id": "bigint"}
_FEED_REQUEST_KEYS = ("feed", *_REQUEST_FIELDS)
PING_MESSAGE_FIELDS = {**_REQUEST_FIELDS, "item_no": "int", "payload": "string"}
STOP_MESSAGE_FIELDS = {
    **_REQUEST_FIELDS,
    "payload": "string",
    "record_count": "bigint",
    "trip_ids": "array<string>",
}

Topic = FolderTopic | KafkaTopic


class Publisher:
    """Publishes feed responses as messages, persisting responses, messages and failures in a folder.

    The feeds may be fetched any number of times a day. Each response is compared with the messages already published
    for its vehicle and day, and only the delta is sent. A message is assigned its ID and timestamp once, written to an
    outbox, and sent from there. A resend is therefore an exact redelivery, which subscribers ignore.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.responses = Table(
            spark,
            f"{folder}/responses",
            feeds.RESPONSE_SCHEMA,
            "folder_date",
            _FEED_REQUEST_KEYS,
        )
        failure_schema = {"feed": "string", **_REQUEST_FIELDS, "error": "string"}
        self.failures = Table(
            spark, f"{folder}/failures", failure_schema, key=_FEED_REQUEST_KEYS
        )
        """Every request that has ever failed, with its latest ``error``, which is reset to null on success."""
        self.outboxes = {
            feed: Table(
                spark,
                f"{folder}/outbox_{feed}",
                {**columns, **schemas.MESSAGE_SCHEMA},
                "folder_date",
            )
            for feed, columns in (
                (PINGS, PING_MESSAGE_FIELDS),
                (STOPS, {**STOP_MESSAGE_FIELDS, "version": "int"}),
            )
        }

    def collect(
        self,
        roster: DataFrame,
        urls: Mapping[str, str],
        day: datetime.date,
        policy: feeds.FetchPolicy = feeds.FetchPolicy(),
        ask_all: bool = False,
    ) -> DataFrame:
        """Fetch and store a day's responses, and return the latest ones for each vehicle in the roster.

        Unless ``ask_all`` is set, reruns are incremental: they fetch only vehicles that are new to the roster, whose
        request failed, or whose response could not be parsed at publish time.
        """
        requests = feeds.build_requests(roster, urls, day)
        join_keys = list(_FEED_REQUEST_KEYS)
        successful_responses = self.responses.read([str(day)]).filter("error IS NULL")
        usable_responses = successful_responses.join(
            self.failures.read().filter("error IS NOT NULL"), join_keys, "left_anti"
        )
        new_responses = feeds.fetch(
            (
                requests
                if ask_all
                else requests.join(usable_responses, join_keys, "left_anti")
            ),
            policy,
        )
        counts = self.responses.upsert(
            new_responses,
            new_batch_label("fetch"),
            requests=F.count("*"),
            failed=F.count("error"),
        )
        report("feeds fetched", counts)
        return self.responses.read([str(day)]).join(requests, join_keys, "left_semi")

    def publish_pings(self, responses: DataFrame, topic: Topic) -> Counts:
        """Publish one message per new JSON object in each parseable response, unvalidated. See :func:`new_pings`."""
        parsed_responses = (
            repartition_small_input(responses)
            .withColumn("items", json_text.extract_raw_objects(F.col("body")))
            .drop("body")
        )
        with cached(parsed_responses) as cached_responses:
            items = cached_responses.selectExpr(
                *_REQUEST_FIELDS, "posexplode(items) AS (index, payload)"
            )
            messages = items.selectExpr(
                *_REQUEST_FIELDS, "index + 1 AS item_no", "payload"
            )
            outcomes = cached_responses.withColumn(
                "error",
                F.expr("coalesce(error, if(items IS NULL, 'unreadable', NULL))"),
            )
            return self._publish(PINGS, messages, new_pings, outcomes, topic)

    def publish_stops(self, responses: DataFrame, topic: Topic) -> Counts:
        """Publish each valid page's records with a positive trip ID as one message: a double-encoded JSON array.

        A trip is defined by its earliest message, so messages are ordered by day, then by vehicle. A refetched page
        is republished only if its records have changed; see :func:`new_stop_messages`.
        """
        pages = stop_pages.audit_pages(responses)
        rows = stop_pages.extract_page_rows(pages, *_REQUEST_FIELDS)
        sortable_record = F.struct(
            "table_no", "row_no", F.struct(*schemas.STOP_RECORD_SCHEMA).alias("record")
        )
        records = F.col("records")
        # collect_list aggregates the rows of a single page, so its size is bounded by the page size.
        messages = (
            rows.filter(codes.trip_number(F.col("trip_id")) > 0)
            .groupBy(*_REQUEST_FIELDS)
            .agg(
                F.sort_array(F.collect_list(sortable_record))["record"].alias("records")
            )
            .select(
                *_REQUEST_FIELDS,
                json_text.quoted(
                    F.to_json(records, {"ignoreNullFields": "false"})
                ).alias("payload"),
                F.size(records).cast("bigint").alias("record_count"),
                F.array_distinct(records["trip_id"]).alias("trip_ids"),
                F.lit(1).alias("version"),
            )
        )
        outcomes = pages.withColumn(
            "error", F.coalesce("error", F.nullif("status", F.lit(stop_pages.OK)))
        )
        with cached(pages):
            return self._publish(STOPS, messages, new_stop_messages, outcomes, topic)

    def resend(
        self, feed: str, topic: Topic, days: Collection[datetime.date] | None = None
    ) -> None:
        """Replay a feed's messages for ``days`` (default: all) with their original IDs, e.g. to restore a lost topic."""
        topic.publish(
            self.outboxes[feed].read(None if days is None else set(map(str, days)))
        )

    def _publish(
        self,
        feed: str,
        messages: DataFrame,
        filter_new: Callable[[DataFrame, DataFrame], DataFrame],
        outcomes: DataFrame,
        topic: Topic,
    ) -> Counts:
        """Record failed requests, append new messages to the outbox, and send its pending batches."""
        outbox = self.outboxes[feed]
        label = new_batch_label(feed)
        request_keys = list(_REQUEST_FIELDS)
        counts = self._record_failures(outcomes.withColumn("feed", F.lit(feed)), label)
        days = (
            outcomes.selectExpr("collect_set(string(folder_date))").first()[0]
            if outbox.labels()
            else []
        )
        if outbox.versions().keys() & days:
            messages = filter_new(messages, outbox.read(days))
        # Sort so that message IDs are deterministic across task retries. Stop messages also need a global order.
        sorted_messages = (
            messages.orderBy(*request_keys)
            if feed == STOPS
            else messages.sortWithinPartitions(*request_keys, "item_no")
        )
        metadata_columns = {
            "published_at": F.localtimestamp(),
            "message_id": _get_next_message_id(outbox)
            + F.monotonically_increasing_id(),
        }
        counts |= outbox.append(
            sorted_messages.withColumns(metadata_columns),
            label,
            messages_published=F.count("*"),
        )
        _send_pending_batches(outbox, topic)
        return report(f"{feed} published", counts)

    def _record_failures(self, outcomes: DataFrame, label: str) -> Counts:
        outcomes = outcomes.select(*_FEED_REQUEST_KEYS, "error")
        changes = outcomes.filter("error IS NOT NULL")
        if self.failures.labels():
            unresolved_failures = self.failures.read().filter("error IS NOT NULL")
            changes = changes.union(
                outcomes.filter("error IS NULL").join(
                    unresolved_failures, list(_FEED_REQUEST_KEYS), "left_semi"
                )
            )
        return self.failures.upsert(
            changes.hint("rebalance"), label, vehicles_skipped=F.count("error")
        )


def new_pings(messages: DataFrame, published: DataFrame) -> DataFrame:
    """Return the occurrences of each ping in excess of the count already published for its vehicle and day.

    Pings are compared as canonical JSON, ignoring key order and formatting. Only the digests of published pings are
    shuffled, and each window partition holds just the duplicates of one ping within one response.
    """
    digest = F.sha2(json_text.canonicalize(F.col("payload")), 256)
    dedup_keys = [*_REQUEST_FIELDS, "digest"]
    published_counts = (
        published.withColumn("digest", digest)
        .groupBy(*dedup_keys)
        .agg(F.count("*").alias("copies_sent"))
    )
    copy_no = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("item_no"))
    joined = (
        messages.withColumn("digest", digest)
        .withColumn("copy_no", copy_no)
        .join(published_counts, dedup_keys, "left")
    )
    return joined.filter("copy_no > coalesce(copies_sent, 0)").select(*messages.columns)


def new_stop_messages(messages: DataFrame, published: DataFrame) -> DataFrame:
    """Return messages that differ from the latest published for their vehicle and day, incrementing ``version``."""
    digest = F.sha2("payload", 256)
    latest_published = published.groupBy(*_REQUEST_FIELDS).agg(
        F.max(F.struct("version", digest.alias("digest"))).alias("last")
    )
    changed_messages = messages.join(
        latest_published, list(_REQUEST_FIELDS), "left"
    ).filter(~digest.eqNullSafe(F.col("last.digest")))
    return changed_messages.withColumn(
        "version", F.expr("coalesce(last.version, 0) + 1")
    ).drop("last")


def _send_pending_batches(outbox: Table, topic: Topic) -> None:
    """Send every batch without a sent marker: the latest batch and any left over from a failed run."""
    marker_dir = f"{outbox.path}/_sent"
    sent_labels = {
        marker_path.rpartition("/")[2]
        for marker_path in glob(outbox.spark, f"{marker_dir}/*")
    }
    for label in (label for label in outbox.labels() if label not in sent_labels):
        topic.publish(outbox.read_batch(label))
        write_text(outbox.spark, f"{marker_dir}/{label}", "")


def _get_next_message_id(outbox: Table) -> int:
    """Return the next message ID. IDs increase across batches, so the last non-empty batch holds the maximum."""
    last_label = next(filter(outbox.partitions_of, reversed(outbox.labels())), None)
    return (
        outbox.read_batch(last_label).agg(F.max("message_id")).first()[0] + 1
        if last_label
        else 0
    )
