"""Warehouse table definitions, from raw ingested data to analytics tables."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.operators.file_identity import IDENTITY_SCHEMA
from fleettrail.operators.motion import TRIP_DAY_KEYS
from fleettrail.operators.trips import FROM_STORE
from fleettrail.schemas import NO_TRIP, PUBLISH_MINUTE_EXPR
from fleettrail.sinks.tables import Counts, Table
from fleettrail.sources.ping_json import FEED_KEYS

WITHDRAWN = "withdrawn"
"""Tombstone marker, not a validation result: a file with pings for this trip and date was replaced by a new version."""

_FILE_FIELDS = {"file_path": "string", "folder_date": "date", "status": "string"}
_FACT_TRIP_ID_EXPR = f"CASE WHEN coalesce(reject_reason = '{WITHDRAWN}', true) THEN nullif(event_no_trip, {NO_TRIP}) END"
_MESSAGE_KEY_FIELDS = {
    name: schemas.MESSAGE_SCHEMA[name] for name in schemas.MESSAGE_KEY
}


class Warehouse:
    """A set of tables under one root folder. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        # Raw, unvalidated input.
        parsed_file_fields = {
            "location": "string",
            "digest": "bigint",
            "items": f"array<struct<{schemas.to_ddl(FEED_KEYS)}>>",
        }
        self.ping_files = self.table(
            "ping_files",
            {**_FILE_FIELDS, **parsed_file_fields, **IDENTITY_SCHEMA},
            key=("location",),
        )
        ping_archive_schema = {
            **schemas.MESSAGE_SCHEMA,
            **schemas.PING_SCHEMA,
            "ingest_date": "date",
        }
        self.ping_archive = self.table(
            "ping_archive",
            ping_archive_schema,
            "ingest_date",
            bucket_by=PUBLISH_MINUTE_EXPR,
        )
        stop_archive_schema = {
            **_MESSAGE_KEY_FIELDS,
            "record_no": "int",
            **schemas.STOP_RECORD_SCHEMA,
            "ingest_date": "date",
        }
        self.stop_archive = self.table(
            "stop_archive",
            stop_archive_schema,
            "ingest_date",
            bucket_by=PUBLISH_MINUTE_EXPR,
        )

        # Input that could not be parsed.
        dead_letter_schema = {
            "topic": "string",
            **schemas.MESSAGE_SCHEMA,
            "reason": "string",
        }
        self.dead_letters = self.table(
            "dead_letters", dead_letter_schema, bucket_by=PUBLISH_MINUTE_EXPR
        )
        self.bad_pages = self.table(
            "bad_pages", {**_FILE_FIELDS, "html": "string"}, key=("file_path",)
        )
        self.file_statuses = self.table(
            "file_statuses", _FILE_FIELDS, key=("file_path",)
        )

        # All pings with their validation results. Partitioned by service date and bucketed by trip, so the pings
        # adjacent to a late-arriving one can be looked up.
        audit_fields = dict.fromkeys(
            ["file_id", "file_path", "reject_reason"], "string"
        )
        validated_ping_schema = {
            **schemas.PING_SCHEMA,
            **audit_fields,
            "service_date": "date",
        }
        self.pings = self.table(
            "pings",
            validated_ping_schema,
            "service_date",
            ("file_id", "service_date"),
            _FACT_TRIP_ID_EXPR,
        )

        # Analytics tables.
        provenance_fields = {
            "origin": "string",
            "change": "string",
            **_MESSAGE_KEY_FIELDS,
        }
        self.trip = self.table(
            "trip", {**schemas.TRIP_SCHEMA, **provenance_fields}, key=("trip_id",)
        )
        fact_schema = {
            **schemas.BREADCRUMB_SCHEMA,
            "origin": "string",
            "service_date": "date",
        }
        self.breadcrumb = self.table(
            "breadcrumb",
            fact_schema,
            "service_date",
            (*TRIP_DAY_KEYS, "origin"),
            "trip_id",
        )

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        partition_by: str | None = None,
        key: tuple[str, ...] = (),
        bucket_by: str | None = None,
    ) -> Table:
        """Return a table located under the warehouse root."""
        return Table(
            self.spark, f"{self.root}/{name}", columns, partition_by, key, bucket_by
        )

    def adopt_trips(self, trips: DataFrame) -> None:
        """Bootstrap the trip table from an existing one. Subsequent calls are no-ops."""
        provenance_exprs = (
            f"'{FROM_STORE}' AS origin",
            "'kept' AS change",
            *(f"NULL AS {name}" for name in _MESSAGE_KEY_FIELDS),
        )
        self.trip.upsert(trips.selectExpr("*", *provenance_exprs), "adopted")

    def adopt_breadcrumbs(self, breadcrumbs: DataFrame) -> None:
        """Bootstrap the breadcrumb table from existing rows. Their source pings are unknown, so loads never update them."""
        facts = breadcrumbs.selectExpr(
            "*", f"'{FROM_STORE}' AS origin", "date(tstamp) AS service_date"
        )
        self.breadcrumb.append(facts, "adopted")

    def trips(self) -> DataFrame:
        """Return the current trips."""
        return self.trip.read().select(*schemas.TRIP_SCHEMA)

    def breadcrumbs(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the current facts with their ``service_date``, excluding tombstones for trips with no facts left."""
        return self.breadcrumb.read(dates).filter("tstamp IS NOT NULL").drop("origin")

    def fact_totals(self, *keys: str) -> DataFrame:
        """Return the current fact count and the minimum and maximum timestamp and speed per key."""
        return (
            self.breadcrumbs()
            .groupBy(*keys)
            .agg(
                F.count("*").alias("facts"),
                F.min("tstamp").alias("first_tstamp"),
                F.max("tstamp").alias("last_tstamp"),
                F.min("speed").alias("min_speed"),
                F.max("speed").alias("max_speed"),
            )
        )

    def trip_facts(self) -> DataFrame:
        """Return every trip with its provenance and fact aggregates."""
        return (
            self.trip.read()
            .join(self.fact_totals("trip_id"), "trip_id", "left")
            .fillna({"facts": 0})
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the current snapshots of ``breadcrumb`` and ``trip``."""
        return run_sql(query, self.breadcrumbs(), self.trips())


def run_sql(query: str, breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Register the DataFrames as the temporary views ``breadcrumb`` and ``trip``, then run a Spark SQL query."""
    breadcrumbs.createOrReplaceTempView("breadcrumb")
    trips.createOrReplaceTempView("trip")
    return trips.sparkSession.sql(query)


def report(step: str, counts: Counts) -> Counts:
    """Log a step's counts and return them unchanged."""
    logging.getLogger("fleettrail").info(
        "%s: %s", step, ", ".join(f"{name}={n}" for name, n in counts.items())
    )
    return counts
