"""Stop page parsing, trip extraction and stop-level service metrics."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail import schemas
from fleettrail.jobs import loading
from fleettrail.operators import calls, motion, network, trips, validation
from fleettrail.plans.workspace import open_warehouse
from fleettrail.session import cached, checkpoint
from fleettrail.sources import stop_pages
from fleettrail.sources.datasets import Dataset


def stop_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid HTML pages into one typed row per stop event."""
    pages = stop_pages.audit_pages(Dataset(spark, folder).table("stop_pages"))
    rows = stop_pages.extract_page_rows(pages, "file_path", "folder_date")
    lineage_columns = ("file_path", "table_no", "row_no", "folder_date", "page_date")
    return rows.select(*lineage_columns, "trip_id", *schemas.STOP_FIELDS, "extra_cells")


def stop_page_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each page can be parsed safely, and quarantine those that cannot."""
    with cached(
        stop_pages.audit_pages(Dataset(spark, folder).table("stop_pages"))
    ) as pages:
        loading.quarantine_pages(open_warehouse(spark, output), pages)
        return checkpoint(pages.drop("body"))


def trips_from_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return one decoded row per trip that has a complete, unambiguous record in the stop events."""
    return trips.trips_from_pages(_read_stop_events(spark, folder)).select(
        *schemas.TRIP_SCHEMA, "folder_date"
    )


def ambiguous_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that a daily load discards as ambiguous, with their conflicting fields."""
    return trips.find_ambiguous_trips(_read_stop_events(spark, folder))


def trip_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the trips in pings with those in stop events, to find missing trips and vehicle mismatches."""
    valid_pings = validation.valid_pings(
        *Dataset(spark, folder).tables("raw_pings", "vehicle_roster")
    )
    return trips.reconcile_sources(valid_pings, _read_stop_events(spark, folder))


def stop_arrival_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stop arrival with its timestamp and its sequence number within the trip."""
    return calls.arrivals(_read_stop_events(spark, folder))


def stop_arrival_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stop arrival to the latest position and speed that the bus reported in the preceding minute."""
    return calls.arrival_positions(
        _read_stop_events(spark, folder), _build_facts(spark, folder)
    )


def stop_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stop's coordinates from bus positions at arrival, since no feed provides them."""
    return calls.estimate_stop_locations(
        _read_stop_events(spark, folder), _build_facts(spark, folder)
    )


def stop_segment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the travel time and speed between each pair of consecutive stops."""
    return calls.segment_speeds(
        _read_stop_events(spark, folder), _build_facts(spark, folder)
    )


def stop_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dwell time at each stop and the running time after it, to separate boarding delay from traffic delay."""
    valid_pings = validation.valid_pings(
        *Dataset(spark, folder).tables("raw_pings", "vehicle_roster")
    )
    return calls.dwell_times(_read_stop_events(spark, folder), valid_pings)


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time between consecutive buses of the same route and direction at each stop."""
    return calls.headways(_read_stop_events(spark, folder))


def stop_reach_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stops within a 20-minute ride of the busiest stop, using observed travel times."""
    return calls.reach_times(_read_stop_events(spark, folder))


def route_stop_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's stop sequence, and how often trips skip stops or deviate from the usual pattern."""
    return network.stop_patterns(_read_stop_events(spark, folder))


def stop_transfer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transfer availability and wait times between routes at each shared stop."""
    return network.transfer_waits(_read_stop_events(spark, folder))


def _read_stop_events(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("stop_events")


def _build_facts(spark: SparkSession, folder: str) -> DataFrame:
    raw_pings, roster = Dataset(spark, folder).tables("raw_pings", "vehicle_roster")
    return motion.facts(validation.valid_pings(raw_pings, roster), raw_pings)
