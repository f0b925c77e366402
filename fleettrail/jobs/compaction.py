"""Compaction of small ping files into one archive per day."""

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import times
from fleettrail.jobs.warehouse import report
from fleettrail.session import cached, in_background
from fleettrail.sinks.closed_days import ClosedDayArchive
from fleettrail.sinks.tables import Table, new_batch_label
from fleettrail.sources import ping_json


class DailyArchives:
    """Daily ping archives, named ``breadcrumbs_<date>``. ``records.path(day)`` returns an archive's current path.

    Archives use JSON Lines, which can be written and read in parallel, unlike a single JSON array.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.records = ClosedDayArchive(spark, f"{folder}/archives", "breadcrumbs")
        self.files = Table(
            spark,
            f"{folder}/files",
            {"file_path": "string", "folder_date": "date", "status": "string"},
        )
        """Processing status of each input file, per run."""

    def compact(self, files_df: DataFrame, all_days: bool = False) -> DataFrame:
        """Write or replace the archive for each day in ``files_df``, and return its counts and ``current_path``.

        Records are not validated or deduplicated, and unchanged days are not rewritten. With ``all_days``, the input
        is treated as the full set of files, so the archive of any day without files is emptied.
        """
        label = new_batch_label("run")
        name_col = self.records.name(F.col("folder_date"))
        with cached(ping_json.parse_files(files_df, as_text=True)) as parsed_df:
            archive_names = [
                row.archive_name
                for row in parsed_df.select(name_col).distinct().collect()
            ]
            archives_to_close = dict.fromkeys(
                [*archive_names, *(self.records.catalog() if all_days else ())]
            )
            with in_background(
                files_df.sparkSession, lambda: self._note_statuses(parsed_df, label)
            ):
                self.records.close(
                    parsed_df.select(F.explode("items").alias("record"), name_col),
                    archives_to_close,
                )

        statuses_df = self.files.read_batch(label).select("folder_date", "status")
        archived_df = _parse_pings(self.records.read(archive_names), ["event_no_trip"])
        by_day = statuses_df.unionByName(archived_df, allowMissingColumns=True).groupBy(
            "folder_date", name_col
        )
        paths = F.from_json(
            F.lit(json.dumps(self.records.paths())), "map<string, string>"
        )
        return by_day.agg(
            F.count_if(F.col("status") != ping_json.NOT_JSON).alias("json_files"),
            F.count_if(F.col("status") == ping_json.NOT_JSON).alias("other_files"),
            F.count_if(F.col("status") == ping_json.UNREADABLE).alias(
                "unreadable_files"
            ),
            F.count_if(F.col("status").isNull()).alias("record_count"),
            F.count_distinct("event_no_trip").alias("trip_count"),
        ).withColumn("current_path", paths[F.col("archive_name")])

    def pings(self, day: datetime.date | None = None) -> DataFrame:
        """Read one day's archive, or all archives by default, as typed pings with their ``folder_date``."""
        return _parse_pings(
            self.records.read([f"{self.records.stem}_{day}"] if day else None),
            list(schemas.PING_SCHEMA),
        )

    def _note_statuses(self, parsed_df: DataFrame, label: str) -> None:
        report(
            "days compacted",
            self.files.append(parsed_df, label, **ping_json.build_status_counts()),
        )


def _parse_pings(records_df: DataFrame, fields: list[str]) -> DataFrame:
    parsed_df = records_df.withColumn(
        "ping", ping_json.parse_ping(F.col("record"), fields)
    )
    folder_date = times.extract_iso_date(F.col("archive_name")).alias("folder_date")
    return parsed_df.select(folder_date, *ping_json.ping_columns("ping", fields))
