"""An archive with one current snapshot per day of a dataset, readable by any JSON Lines or Parquet reader::

    close=00000002-5f3a9c1e/archive_name=pings_2024-02-29/part-00000.json
    _catalog/00000002.json

Snapshots are immutable. When a day's records change, a new snapshot is written and the latest catalog version points
to it. Updates are therefore atomic: readers see either the old snapshot or the new one, never a mix.
"""

import datetime
import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.schemas import to_ddl
from fleettrail.session import change_suffix, glob, read_text, write_text

JSON_LINES_SCHEMA = {"record": "string"}
"""Schema of a dataset whose records are JSON strings. All other datasets are stored as Parquet."""

NO_RECORDS = "0"


class CatalogEntry(TypedDict):
    """Catalog metadata for one day's snapshot."""

    folder: str
    fingerprint: str
    """Record count and sum of record hashes. Independent of order but sensitive to duplicates."""
    source_version: int | None


@dataclass(frozen=True)
class ClosedDayArchive:
    """Snapshots of a dataset's closed days, named ``<stem>_<date>``. Only one application may write at a time."""

    spark: SparkSession
    folder: str
    stem: str
    columns: Mapping[str, str] = field(default_factory=JSON_LINES_SCHEMA.copy)

    def name(self, day: Column) -> Column:
        """Build the ``archive_name`` column from a date column."""
        return F.concat(
            F.lit(f"{self.stem}_"), F.coalesce(day.cast("string"), F.lit("undated"))
        ).alias("archive_name")

    def path(self, day: datetime.date | str) -> str:
        """Return the folder of a day's latest snapshot."""
        if (path := self.paths().get(f"{self.stem}_{day}")) is None:
            raise LookupError(f"The {self.stem} of {day} have not been closed.")
        return path

    def paths(self) -> dict[str, str]:
        """Return the current snapshot folder of each closed day, keyed by archive name."""
        return {
            name: f"{self.folder}/{entry['folder']}"
            for name, entry in self.catalog().items()
        }

    def catalog(self) -> dict[str, CatalogEntry]:
        """Return the current catalog entry of each closed day, keyed by archive name."""
        catalog_files = self._editions()
        return (
            json.loads(read_text(self.spark, catalog_files[-1]))
            if catalog_files
            else {}
        )

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshots of the named days (all by default), with an ``archive_name`` column."""
        schema = f"{to_ddl(self.columns)}, close string, archive_name string"
        if not (
            paths := [
                path
                for name, path in self.paths().items()
                if names is None or name in names
            ]
        ):
            return self.spark.createDataFrame([], schema).drop("close").limit(0)
        return self.spark.read.load(
            paths, self._format, schema, basePath=self.folder
        ).drop("close")

    def close(
        self, records: DataFrame, versions: Mapping[str, int | None]
    ) -> list[str]:
        """Replace the days listed in ``versions`` with ``records``, which must have an ``archive_name`` column.

        Days whose records are unchanged, ignoring order, are skipped. Days with no records get an empty snapshot.
        Returns the archive names that were written. The versions are only stored for the caller's next run.
        """
        catalog = self.catalog()
        fingerprint_expr = f"concat(count(*), ':', sum(CAST(xxhash64({', '.join(self.columns)}) AS decimal(20, 0))))"
        input_fingerprints = (
            dict(
                records.groupBy("archive_name").agg(F.expr(fingerprint_expr)).collect()
            )
            if versions
            else {}
        )
        fingerprints = {
            name: input_fingerprints.get(name, NO_RECORDS) for name in versions
        }
        stale_names = [
            name
            for name, fingerprint in fingerprints.items()
            if catalog.get(name, {}).get("fingerprint") != fingerprint
        ]

        catalog_version = len(self._editions()) + 1
        close_folder = f"close={catalog_version:08d}-{uuid.uuid4().hex[:8]}"
        if nonempty_names := [
            name for name in stale_names if name in input_fingerprints
        ]:
            # Rebalance to avoid small files while still splitting large days across tasks.
            rebalanced_df = records.filter(
                F.col("archive_name").isin(nonempty_names)
            ).hint("rebalance", "archive_name")
            writer = rebalanced_df.select(
                *self.columns, "archive_name"
            ).write.partitionBy("archive_name")
            writer.save(f"{self.folder}/{close_folder}", self._format)
        folders = {name: entry["folder"] for name, entry in catalog.items()}
        for name in stale_names:
            folders[name] = f"{close_folder}/archive_name={name}"
            if name not in input_fingerprints:
                records.select(*self.columns).limit(0).write.save(
                    f"{self.folder}/{folders[name]}", self._format
                )
            change_suffix(self.spark, f"{self.folder}/{folders[name]}", ".txt", ".json")

        new_entries = {
            name: CatalogEntry(
                folder=folders[name],
                fingerprint=fingerprints[name],
                source_version=version,
            )
            for name, version in versions.items()
        }
        if catalog | new_entries != catalog:
            catalog_json = json.dumps(catalog | new_entries, indent=1, sort_keys=True)
            write_text(
                self.spark,
                f"{self.folder}/_catalog/{catalog_version:08d}.json",
                catalog_json,
            )
        return stale_names

    def superseded(self) -> list[str]:
        """Return the folders of superseded snapshots, which a storage administrator may expire."""
        current_folders = {entry["folder"] for entry in self.catalog().values()}
        snapshot_paths = glob(self.spark, f"{self.folder}/close=*/archive_name=*")
        return [
            path
            for path in snapshot_paths
            if "/".join(path.split("/")[-2:]) not in current_folders
        ]

    @property
    def _format(self) -> str:
        return "text" if self.columns == JSON_LINES_SCHEMA else "parquet"

    def _editions(self) -> list[str]:
        return glob(self.spark, f"{self.folder}/_catalog/*.json")
