"""Helpers that resolve the output folder, warehouse and database for a plan."""

import os

from pyspark.sql import SparkSession

from fleettrail.jobs.warehouse import Warehouse
from fleettrail.session import make_scratch_folder
from fleettrail.sinks.database import Database, embedded_url


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch folder if it is not set."""
    return output or make_scratch_folder(spark, "plan")


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at ``output``, defaulting to an empty one in a scratch folder."""
    return Warehouse(spark, resolve_output_folder(spark, output))


def open_database(spark: SparkSession, url: str | None) -> Database:
    """Open the database at ``url``, falling back to ``FLEETTRAIL_DB_URL`` and then to an embedded database."""
    return Database(
        spark, url or os.environ.get("FLEETTRAIL_DB_URL") or embedded_url(spark)
    )
