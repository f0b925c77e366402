"""File-based tables with idempotent writes, so jobs can retry after a crash without losing or duplicating rows.

A table is a regular partitioned folder. Each write goes to its own subfolder and then adds a commit file (receipt)::

    breadcrumb/batch=00000002/write=upsert_late-pings/service_date=2024-02-29/part-00000.parquet
    breadcrumb/_receipts/00000002_upsert_late-pings.json

A batch is committed once its receipt exists, so readers never see a partial write. The receipt records the write's
metrics and the live folders, so opening a table takes one listing however long its history. Each label is committed
only once, so retries are safe. Files are never modified or deleted: newer batches mask the rows they supersede.
"""

import json
import re
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleettrail.operators.footprints import Footprint
from fleettrail.operators.spreading import lookup
from fleettrail.schemas import to_ddl
from fleettrail.session import exists, glob, read_text, write_text

Counts = dict[str, int]


def new_batch_label(prefix: str) -> str:
    """Generate a unique batch label."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass(eq=False)
class Table:
    """A table written by one application at a time. Each write returns the ``counts`` aggregates for its batch."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    """Key columns for :meth:`upsert`. Rows may share a key, but must then be in the same partition."""
    bucket_by: str | None = None
    """Integer expression, such as a trip ID or a minute, that :meth:`near` uses for data skipping."""

    def __post_init__(self) -> None:
        self.lock = threading.RLock()
        """Write lock. Callers can also hold it across a read-modify-write sequence."""
        self._numbers: dict[str, int] = {}
        self._writes: dict[int, str] = {}
        self._receipt = lru_cache(maxsize=512)(
            lambda batch_no: json.loads(read_text(self.spark, self._file(batch_no)))
        )

    def append(self, df: DataFrame, label: str, **counts: Column) -> Counts:
        """Append rows to the table."""
        return self._write(df, "append", label, counts)

    def upsert(self, df: DataFrame, label: str, **counts: Column) -> Counts:
        """Upsert rows, superseding all existing rows with matching keys. Only the new rows are written."""
        return self._write(df, "upsert", label, counts)

    def replace(self, df: DataFrame, label: str, **counts: Column) -> Counts:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        return self._write(df, "replace", label, counts)

    def compact(
        self, min_batches: int = 2, partitions: Collection[str] | None = None
    ) -> None:
        """Compact partitions that have been fragmented for at least ``min_batches`` batches, so reads need no merge."""
        with self.lock:
            fragmented_since = {
                value: batch_nos[1]
                for value, batch_nos in self._live(partitions).items()
                if len(batch_nos) > 1
            }
            if to_compact := [
                value
                for value, batch_no in fragmented_since.items()
                if len(self._writes) - batch_no + 2 >= min_batches
            ]:
                self.replace(self.read(to_compact), new_batch_label("compact"))

    def read(
        self,
        partitions: Collection[str] | None = None,
        before: str | None = None,
        labels: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, or those prior to label ``before``. Only the given partitions and labels are scanned."""
        scan_folders = []
        merge_folders = []
        upsert_folders = []
        live_batches = self._live(partitions, before)
        selected_batches = (
            None if labels is None else set(map(self._numbers.get, labels))
        )
        for value, batch_nos in live_batches.items():
            batch_nos = [
                batch_no
                for batch_no in batch_nos
                if selected_batches is None or batch_no in selected_batches
            ]
            upserts = [
                self._folder(n, value)
                for n in batch_nos[1:]
                if self._writes[n].startswith("upsert")
            ]
            (merge_folders if upserts else scan_folders).extend(
                self._folder(batch_no, value) for batch_no in batch_nos
            )
            upsert_folders += upserts
        if not merge_folders:
            return self._scan(scan_folders).drop("_batch_no")
        latest_df = (
            self._scan(upsert_folders)
            .groupBy(*self.key)
            .agg(F.max("_batch_no").alias("_latest"))
        )
        merged_df = (
            lookup(self._scan(merge_folders), latest_df, self.key)
            .filter("_batch_no >= coalesce(_latest, 0)")
            .drop("_latest")
        )
        return (
            merged_df.union(self._scan(scan_folders)) if scan_folders else merged_df
        ).drop("_batch_no")

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows written by the batch with the given label."""
        folders = [
            self._folder(self._numbers[label], value)
            for value in self.partitions_of(label)
        ]
        return self._scan(folders).drop("_batch_no")

    def near(self, footprint: Footprint, before: str) -> list[str]:
        """Return the labels of batches prior to ``before`` that may contain the footprint's days and keys."""
        live_batches = self._live(footprint.days if self.partition_by else None, before)
        receipts = map(
            self._receipt,
            {batch_no for batch_nos in live_batches.values() for batch_no in batch_nos},
        )
        return [
            receipt["label"]
            for receipt in receipts
            if footprint.meets(Footprint(*receipt["footprint"]))
        ]

    def rows_near(self, footprint: Footprint, before: str) -> DataFrame | None:
        """Read the batches found by :meth:`near`, if any, else return None. Rows outside the footprint may be stale."""
        labels = self.near(footprint, before)
        return (
            self.read(footprint.days if self.partition_by else None, before, labels)
            if labels
            else None
        )

    def labels(self) -> list[str]:
        """Return committed batch labels, oldest first. Receipts are relisted only if a new batch folder exists."""
        if exists(self.spark, f"{self.path}/batch={len(self._numbers) + 1:08d}"):
            for file in glob(self.spark, f"{self.path}/_receipts/*.json"):
                batch_no, write_id, label = re.search(
                    r"/(\d+)_([a-z]+_([^/~]+)(?:~\w+)?)\.json$", file
                ).groups()
                self._writes[int(batch_no)], self._numbers[label] = write_id, int(
                    batch_no
                )
        return list(self._numbers)

    def footprint(self, label: str) -> Footprint:
        """Return the partition and key statistics collected when a batch was written."""
        if label not in self._numbers and label not in self.labels():
            raise KeyError(f"{self.path} has no batch {label!r}.")
        return Footprint(*self._receipt(self._numbers[label])["footprint"])

    def partitions_of(self, label: str) -> list[str]:
        """Return the partition values written by a batch."""
        return self.footprint(label).days

    def versions(self) -> dict[str, int]:
        """Map each partition value to the number of the latest batch that wrote to it."""
        return {value: batch_nos[-1] for value, batch_nos in self._live().items()}

    def replaced_files(self) -> list[str]:
        """Return glob patterns for data files that new readers no longer use. A storage administrator may expire them."""
        live_batches = self._live()
        batch_partitions = (
            (batch_no, value)
            for label, batch_no in self._numbers.items()
            for value in self.partitions_of(label)
        )
        return [
            f"{self._folder(n, value)}/part-*"
            for n, value in batch_partitions
            if n not in live_batches.get(value, ())
        ]

    def _write(
        self, df: DataFrame, mode: str, label: str, counts: Mapping[str, Column]
    ) -> Counts:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(f"The label {label!r} cannot be part of a folder name.")
        with self.lock:
            if label in self.labels():
                return dict(self._receipt(self._numbers[label])["counts"])
            batch_no, write_id = len(self._numbers) + 1, f"{mode}_{label}"
            if exists(self.spark, f"{self.path}/batch={batch_no:08d}/write={write_id}"):
                write_id += f"~{uuid.uuid4().hex[:8]}"
            footprint, metrics = self._save(
                df, f"{self.path}/batch={batch_no:08d}/write={write_id}", counts
            )

            replaced_partitions = (footprint.days or [""]) if mode == "replace" else []
            live_batches = {
                value: batch_nos
                for value, batch_nos in self._live().items()
                if value not in replaced_partitions
            }
            live_batches |= {
                value: [*live_batches.get(value, []), batch_no]
                for value in footprint.days
            }
            receipt = {
                "label": label,
                "counts": metrics,
                "footprint": footprint,
                "live": live_batches,
            }
            write_text(self.spark, self._file(batch_no, write_id), json.dumps(receipt))
            self._writes[batch_no], self._numbers[label] = write_id, batch_no
        return metrics

    def _save(
        self, df: DataFrame, folder: str, counts: Mapping[str, Column]
    ) -> tuple[Footprint, Counts]:
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = df.hint("rebalance", self.partition_by) if self.partition_by else df
        keyed_df, footprint_agg = Footprint.measure(
            df, self.partition_by, self.bucket_by
        )
        observation = Observation()
        observed_df = keyed_df.observe(
            observation,
            footprint_agg,
            *(count.alias(name) for name, count in counts.items()),
        )
        observed_df.selectExpr(*self.columns).write.parquet(
            folder, partitionBy=self.partition_by
        )
        metrics = observation.get
        return Footprint.of_row(metrics.pop("footprint")), metrics

    def _live(
        self, partitions: Collection[str] | None = None, before: str | None = None
    ) -> dict[str, list[int]]:
        """Map each requested partition to its live (not overwritten) batch numbers, oldest first."""
        next_batch_no = len(self.labels()) + 1
        last_batch_no = self._numbers.get(before, next_batch_no) - 1
        live_batches = self._receipt(last_batch_no)["live"] if last_batch_no else {}
        return {
            value: batch_nos
            for value, batch_nos in live_batches.items()
            if partitions is None or value in partitions
        }

    def _file(self, batch_no: int, write_id: str | None = None) -> str:
        return f"{self.path}/_receipts/{batch_no:08d}_{write_id or self._writes[batch_no]}.json"

    def _folder(self, batch_no: int, value: str) -> str:
        folder = f"{self.path}/batch={batch_no:08d}/write={self._writes[batch_no]}"
        return f"{folder}/{self.partition_by}={value}" if self.partition_by else folder

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read the given folders, adding each row's batch number as ``_batch_no``."""
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
            return (
                self.spark.range(1).selectExpr(*null_exprs, "0 AS _batch_no").limit(0)
            )
        reader = self.spark.read.schema(
            f"{to_ddl(self.columns)}, batch int, write string"
        ).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.columns, "batch AS _batch_no")
