"""Reader for a folder of Parquet tables, each a file or a directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleettrail import schemas
from fleettrail.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "vehicle_roster": {"vehicle_id": "bigint"},
    "raw_pings": {**schemas.PING_SCHEMA, "ingest_date": "date"},
    "ping_files": {"file_path": "string", "folder_date": "date", "body": "string"},
    "ping_messages": schemas.MESSAGE_SCHEMA,
    "stop_events": {
        "page_path": "string",
        "folder_date": "date",
        "page_date": "date",
        "trip_id": "string",
        **schemas.STOP_FIELDS,
    },
    "stop_pages": {"file_path": "string", "folder_date": "date", "html": "string"},
    "stop_messages": schemas.MESSAGE_SCHEMA,
    "stored_trips": schemas.TRIP_SCHEMA,
    "stored_breadcrumbs": schemas.BREADCRUMB_SCHEMA,
    "result_dumps": {"file_path": "string", "body": "string"},
}


@dataclass(frozen=True)
class Dataset:
    """The tables in a folder. Explicit schemas avoid schema inference, so opening a table reads no files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table in :data:`TABLE_SCHEMAS`. For stop pages, rename ``html`` to ``body`` to match other saved files."""
        df = self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return df.withColumnRenamed("html", "body") if name == "stop_pages" else df

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables in the given order."""
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Read a message table as a stream. The braces turn the path into a glob so it can match a single file."""
        return FolderTopic(self.spark, f"{self.folder}/{{{name}.parquet}}").subscribe()
