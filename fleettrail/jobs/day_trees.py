"""Load directory trees of daily folders and report load metrics per folder."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.jobs import loading
from fleettrail.jobs.warehouse import Warehouse
from fleettrail.operators import motion, trips, validation
from fleettrail.operators.spreading import earliest, lookup
from fleettrail.session import checkpoint
from fleettrail.sources import ping_json, stop_pages
from fleettrail.sources.folders import parent_folder
from fleettrail.sources.messages import PINGS, STOPS

_COUNT_COLUMNS = (
    "files",
    "unused_files",
    "records",
    "trips_offered",
    "trips_new",
    "facts",
)


def load_directory_trees(
    warehouse: Warehouse, pages: DataFrame, ping_files: DataFrame, roster: DataFrame
) -> DataFrame:
    """Load stop pages, then ping files, both as ``(file_path, body)`` rows, and return counts per tree and folder.

    Each folder is treated as one day regardless of its name or depth, and days are sorted by path in byte order.
    ``trips_offered`` counts the trips that loading the folder alone would insert, ``trips_new`` counts those not
    offered by an earlier folder, and ``facts`` counts all fact rows in the warehouse for those new trips.
    """
    null_date = F.lit(None).cast("date")
    with loading.parsed_pages(pages.withColumn("folder_date", null_date)) as (
        audited_pages,
        records,
    ):
        loading.load_parsed_pages(warehouse, audited_pages, records)
        page_counts = audited_pages.select(
            *_location_columns(STOPS),
            *_file_count_columns(F.col("status") != stop_pages.OK),
        )
        row_counts = records.select(
            *_location_columns(STOPS, "page_path"), F.col("reports").alias("records")
        )
        stop_counts = checkpoint(_add_up(page_counts, row_counts))
        unambiguous_records = trips.get_unambiguous_records(records)
        stop_candidates = checkpoint(
            unambiguous_records.selectExpr(
                f"'{STOPS}' AS tree", "folder_date AS folder", "trip_id"
            )
        )

    loading.load_ping_files(
        warehouse, ping_files.withColumn("folder_date", null_date), roster
    )
    parsed_files = loading.get_stored_versions(warehouse, ping_files)
    record_count = F.array_size("items").alias("records")
    ping_counts = parsed_files.select(
        *_location_columns(PINGS),
        *_file_count_columns(F.col("status") != ping_json.READ),
        record_count,
    )
    valid_pings = motion.filter_in_service(
        validation.valid_pings(ping_json.pings_in(parsed_files), roster)
    )
    candidates = checkpoint(
        stop_candidates.union(
            valid_pings.select(*_location_columns(PINGS), "event_no_trip").distinct()
        )
    )

    first_candidates = earliest(
        candidates, ["trip_id"], [F.col("tree") == PINGS, "folder"]
    ).withColumn("trips_new", F.lit(1))
    new_trips = lookup(
        first_candidates,
        warehouse.fact_totals("trip_id").select("trip_id", "facts"),
        ["trip_id"],
    )
    return _add_up(
        stop_counts,
        ping_counts,
        candidates.withColumn("trips_offered", F.lit(1)),
        new_trips,
    )


def _location_columns(tree: str, path_column: str = "file_path") -> list[Column]:
    return [
        F.lit(tree).alias("tree"),
        parent_folder(F.col(path_column)).alias("folder"),
    ]


def _file_count_columns(is_unused: Column) -> list[Column]:
    return [F.lit(1).alias("files"), is_unused.cast("int").alias("unused_files")]


def _add_up(*dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in _COUNT_COLUMNS
        if name in combined.columns
    )
    return combined.groupBy("tree", "folder").agg(*sums)
