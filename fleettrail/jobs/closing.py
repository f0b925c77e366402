"""Nightly close job that compacts the archives and facts into one current snapshot per day.

An open day is spread across hundreds of micro-batches, and reading its revised facts requires a join. Closing
compacts the day in the warehouse tables so it can be read with a single scan, and publishes a snapshot for consumers
that do not use this library. Closed days can still change: after a late message or a file change, they are closed again.
"""

import datetime
import json
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import json_text, times
from fleettrail.jobs.compaction import DailyArchives
from fleettrail.jobs.warehouse import Warehouse, report
from fleettrail.operators.footprints import NULL_DAY_PARTITION
from fleettrail.session import in_background
from fleettrail.sinks.closed_days import NO_RECORDS, ClosedDayArchive, CatalogEntry
from fleettrail.sinks.tables import Table
from fleettrail.sources.messages import PINGS, STOPS
from fleettrail.sources.topics import MICROSECOND_TIMESTAMP_OPTIONS

FILES, FACTS = "files", "facts"
DATASETS = (FILES, PINGS, STOPS, FACTS)
"""Published datasets: the saved ping files and both topic archives as JSON Lines, and the facts as Parquet."""


class DayCloser:
    """Writes daily warehouse snapshots to ``folder``, which defaults to ``closed`` under the warehouse root.

    It also writes to the warehouse tables, so it must run in the subscribers' application or while they are stopped.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        spark, folder = warehouse.spark, folder or f"{warehouse.root}/closed"
        self._warehouse = warehouse
        self._archives = DailyArchives(spark, f"{folder}/{FILES}")
        self.datasets = {
            FILES: self._archives.records,
            **{
                topic: ClosedDayArchive(spark, f"{folder}/{topic}", topic)
                for topic in (PINGS, STOPS)
            },
            FACTS: ClosedDayArchive(
                spark,
                f"{folder}/{FACTS}",
                FACTS,
                {**schemas.BREADCRUMB_SCHEMA, "service_date": "date"},
            ),
        }

    def current_path(self, dataset: str, day: datetime.date) -> str:
        """Return the directory containing exactly the day's records as of its latest close."""
        return self.datasets[dataset].path(day)

    def close(
        self,
        files_df: DataFrame | None = None,
        through: datetime.date = datetime.date.max,
    ) -> DataFrame:
        """Close warehouse days up to and including ``through``, and all days of the ping files in ``files_df``.

        If given, ``files_df`` must cover the full directory tree, because missing files are treated as deleted. Only
        warehouse days written to since the last close are read. Closing is idempotent and safe to retry on failure.

        Returns one row per ``dataset`` and ``archive_date`` that has or had records, with its ``current_path``, the
        ``record_count`` and ``trip_count`` read from that path, and whether this run ``changed`` it.
        """
        warehouse = self._warehouse
        old_catalogs = {
            dataset: archive.catalog() for dataset, archive in self.datasets.items()
        }
        tables = {
            PINGS: warehouse.ping_archive,
            STOPS: warehouse.stop_archive,
            FACTS: warehouse.breadcrumb,
        }
        tasks = [
            partial(self._close_table, dataset, table, through)
            for dataset, table in tables.items()
        ]
        with in_background(
            warehouse.spark, partial(settle, warehouse.pings, through), *tasks
        ):
            if files_df is not None:
                self._archives.compact(files_df, all_days=True)
        return reduce(
            DataFrame.union,
            (self._account(dataset, old_catalogs[dataset]) for dataset in DATASETS),
        )

    def _close_table(self, dataset: str, table: Table, through: datetime.date) -> None:
        archive = self.datasets[dataset]
        partition_col = table.partition_by
        closed_versions = {
            name: entry["source_version"] for name, entry in archive.catalog().items()
        }
        with table.lock:
            pending = {
                day: version
                for day, version in settle(table, through).items()
                if closed_versions.get(f"{dataset}_{day}") != version
            }
            source_df = (
                self._warehouse.breadcrumbs(pending)
                if dataset == FACTS
                else table.read(pending)
            )
        json_record = F.to_json(
            F.struct("*"),
            {"ignoreNullFields": "false", **MICROSECOND_TIMESTAMP_OPTIONS},
        ).alias("record")
        records_df = source_df.select(
            "*" if dataset == FACTS else json_record, archive.name(F.col(partition_col))
        )
        written = archive.close(
            records_df,
            {f"{dataset}_{day}": version for day, version in pending.items()},
        )
        report(
            f"{dataset} closed",
            {"days_read": len(pending), "days_written": len(written)},
        )

    def _account(self, dataset: str, old_catalog: dict[str, CatalogEntry]) -> DataFrame:
        archive, snapshots = self.datasets[dataset], []
        paths = archive.paths()
        for name, entry in archive.catalog().items():
            fingerprints = {
                entry["fingerprint"],
                old_catalog[name]["fingerprint"] if name in old_catalog else NO_RECORDS,
            }
            if fingerprints != {NO_RECORDS}:
                snapshots.append(
                    {
                        "archive_name": name,
                        "current_path": paths[name],
                        "changed": len(fingerprints) > 1,
                    }
                )
        schema = "array<struct<archive_name: string, current_path: string, changed: boolean>>"
        snapshots_df = archive.spark.range(1).select(
            F.inline(F.from_json(F.lit(json.dumps(snapshots)), schema))
        )

        record = F.col("record")
        trip_id = {
            FILES: json_text.parse_object(record, {"EVENT_NO_TRIP": "bigint"})[
                "EVENT_NO_TRIP"
            ],
            PINGS: F.from_json(record, "event_no_trip bigint")["event_no_trip"],
            STOPS: F.from_json(record, "trip_id string")["trip_id"],
            FACTS: F.col("trip_id"),
        }[dataset]
        counts = F.count("*").alias("record_count"), F.count_distinct(trip_id).alias(
            "trip_count"
        )
        summary_df = snapshots_df.join(
            archive.read().groupBy("archive_name").agg(*counts), "archive_name", "left"
        ).fillna(0)
        key_cols = F.lit(dataset).alias("dataset"), times.extract_iso_date(
            F.col("archive_name")
        ).alias("archive_date")
        return summary_df.select(
            *key_cols, "current_path", "record_count", "trip_count", "changed"
        )


def settle(table: Table, through: datetime.date) -> dict[str, int]:
    """Compact a table's daily partitions up to and including ``through``, and return their versions."""

    def get_versions() -> dict[str, int]:
        return {
            day: version
            for day, version in table.versions().items()
            if day != NULL_DAY_PARTITION and day <= str(through)
        }

    table.compact(partitions=get_versions())
    return get_versions()
