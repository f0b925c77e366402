"""Remove duplicate and invalid rows left in a breadcrumb table by faulty loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions.numbers import all_finite
from fleettrail.jobs.warehouse import report
from fleettrail.operators.spreading import flag_present
from fleettrail.sinks.tables import Counts, Table, new_batch_label


def repair_breadcrumbs(
    breadcrumbs: DataFrame, trips: DataFrame, path: str
) -> tuple[DataFrame, Counts]:
    """Write a deduplicated copy without non-finite speeds or ``NO_TRIP`` rows, and return it with removal counts.

    ``copies`` is the number of times a row occurred, and ``orphan`` flags rows whose trip is missing from ``trips``.
    """
    is_in_service = F.col("trip_id") != schemas.NO_TRIP
    has_finite_speed = all_finite("speed")
    removed_counts = breadcrumbs.agg(
        F.count_if(~is_in_service).alias("removed_no_trip"),
        F.count_if(is_in_service & ~has_finite_speed).alias("removed_not_finite"),
    )
    deduplicated = (
        breadcrumbs.filter(is_in_service & has_finite_speed)
        .groupBy(*schemas.BREADCRUMB_SCHEMA)
        .agg(F.count("*").alias("copies"))
    )
    repaired = flag_present(deduplicated, trips, ["trip_id"], "has_trip").withColumn(
        "orphan", ~F.col("has_trip")
    )

    table = Table(
        breadcrumbs.sparkSession,
        path,
        {**schemas.BREADCRUMB_SCHEMA, "copies": "bigint", "orphan": "boolean"},
    )
    duplicate_count = F.expr("coalesce(sum(copies - 1), 0)")
    counts = table.replace(
        repaired,
        new_batch_label("repair"),
        rows_kept=F.count("*"),
        removed_repeats=duplicate_count,
    )
    return table.read(), report(
        "breadcrumbs repaired", counts | removed_counts.first().asDict()
    )
