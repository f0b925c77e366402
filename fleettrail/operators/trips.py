"""Build trip table rows from stop data or as placeholders from pings, and classify them for merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import codes
from fleettrail.operators import motion
from fleettrail.operators.spreading import earliest, flag_present, lookup
from fleettrail.schemas import MESSAGE_KEY

# Values of the trip table's origin column, which records the source of each row.
FROM_STORE = "stored"
FROM_STOPS = "stops"
FROM_PINGS = "pings"

_ATTRIBUTES = ("route_number", "vehicle_number", "service_key", "direction")


def build_placeholder_trips(
    valid_pings: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Build one placeholder row per trip, with the vehicle of its first ping and its ``valid_pings`` count.

    Pings are ordered by the ``order_by`` columns, which are also returned, then by time, odometer and vehicle.
    """
    sort_key = F.struct(
        *order_by, motion.ping_time().alias("tstamp"), "meters", "vehicle_id"
    )
    pings_by_trip = motion.filter_in_service(valid_pings).groupBy(
        F.col("event_no_trip").alias("trip_id")
    )
    return pings_by_trip.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("valid_pings")
    ).select(
        "trip_id",
        F.lit(schemas.UNKNOWN_ROUTE).cast("bigint").alias("route_id"),
        "first.vehicle_id",
        F.lit(codes.PLACEHOLDER_SERVICE).alias("service_key"),
        F.lit(codes.PLACEHOLDER_DIRECTION).alias("direction"),
        F.lit(FROM_PINGS).alias("origin"),
        "valid_pings",
        *(f"first.{name}" for name in order_by),
    )


def extract_page_records(stop_events: DataFrame) -> DataFrame:
    """Return each page's distinct, complete trip records with a numeric ``trip_id``, without decoding them."""
    records = stop_events.select(
        "folder_date", "page_path", *schemas.STOP_RECORD_SCHEMA
    )
    return (
        _filter_complete_records(records)
        .filter(f"trip_id <> {schemas.NO_TRIP}")
        .distinct()
    )


def get_unambiguous_records(stop_events: DataFrame) -> DataFrame:
    """Return the page records whose (``trip_id``, ``folder_date``) key occurs exactly once."""
    per_day = extract_page_records(stop_events).groupBy("trip_id", "folder_date")
    record_counts = per_day.agg(
        F.count("*").alias("records"),
        *(F.min(name).alias(name) for name in _ATTRIBUTES),
    )
    return record_counts.filter("records = 1").drop("records")


def trips_from_records(records: DataFrame) -> DataFrame:
    """Deduplicate unambiguous records by trip, keeping the earliest ``folder_date``, and decode them."""
    return _decode_records(
        earliest(records, ["trip_id"], ["folder_date"]), "folder_date"
    )


def trips_from_pages(stop_events: DataFrame) -> DataFrame:
    """Return one decoded row per trip that has a complete, unambiguous page record on at least one day."""
    return trips_from_records(get_unambiguous_records(stop_events))


def trips_from_messages(records: DataFrame) -> DataFrame:
    """Return one decoded row per trip, from the earliest message with a complete, unambiguous record for it."""
    candidates = _decode_records(
        _filter_complete_records(records).filter("trip_id > 0"), *MESSAGE_KEY
    ).distinct()
    trip_attributes = F.struct(
        "route_id", "vehicle_id", "service_key", "direction", "origin"
    )
    per_message = candidates.groupBy("trip_id", *MESSAGE_KEY).agg(
        F.count("*").alias("versions"), F.min(trip_attributes).alias("trip")
    )
    unambiguous = per_message.filter("versions = 1").select(
        "trip_id", "trip.*", *MESSAGE_KEY
    )
    return earliest(unambiguous, ["trip_id"], MESSAGE_KEY)


def find_ambiguous_trips(stop_events: DataFrame) -> DataFrame:
    """Find trips with multiple records per folder date, the conflicting fields, and whether any date is unambiguous."""
    conflicting_fields = F.array_compact(
        F.array(*(F.when(F.min(name) != F.max(name), name) for name in _ATTRIBUTES))
    )
    per_day = (
        extract_page_records(stop_events)
        .groupBy("folder_date", "trip_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("page_path").alias("page_count"),
            conflicting_fields.alias("differing"),
        )
    )
    # Each window partition holds only one row per day.
    recovered = F.expr("min(record_count) OVER (PARTITION BY trip_id) = 1")
    return per_day.withColumn("recovered", recovered).filter("record_count > 1")


def flag_new(offers: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Add an ``is_new`` column that is true for trips missing from ``stored_trips``."""
    return flag_present(offers, stored_trips, ["trip_id"], "is_new").withColumn(
        "is_new", ~F.col("is_new")
    )


def classify_offers(
    offers: DataFrame, current: DataFrame, upgrade_placeholders: bool
) -> DataFrame:
    """Add ``change``: each candidate trip's merge action against the ``current`` trip table, or null for a no-op.

    * ``inserted``: the trip is not in the table.
    * ``upgraded``: stop data replaces a placeholder, if ``upgrade_placeholders`` is set.
    * ``corrected``: the existing row came from a later message on the same topic that was processed out of order.
    """
    existing = F.struct("origin", "route_id", *MESSAGE_KEY).alias("held")
    is_upgrade = F.expr(
        f"origin = '{FROM_STOPS}' AND held.origin <> origin AND held.route_id = {schemas.UNKNOWN_ROUTE}"
    )
    is_earlier = F.expr(
        "origin = held.origin AND "
        "(published_at < held.published_at OR (published_at = held.published_at AND message_id < held.message_id))"
    )
    change = (
        F.when(F.col("held").isNull(), "inserted")
        .when(is_upgrade & F.lit(upgrade_placeholders), "upgraded")
        .when(is_earlier, "corrected")
    )
    return (
        lookup(offers, current.select("trip_id", existing), ["trip_id"])
        .withColumn("change", change)
        .drop("held")
    )


def reconcile_sources(valid_pings: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Full outer join the trips from pings and stop pages, and report whether their vehicles match."""
    ping_trips = build_placeholder_trips(valid_pings).selectExpr(
        "trip_id", "vehicle_id AS ping_vehicle_id", "valid_pings"
    )
    stop_trips = trips_from_pages(stop_events).selectExpr(
        "trip_id", "vehicle_id AS stop_vehicle_id", "route_id"
    )
    return ping_trips.join(stop_trips, "trip_id", "full").selectExpr(
        "trip_id",
        "ping_vehicle_id",
        "coalesce(valid_pings, 0) AS valid_pings",
        "stop_vehicle_id",
        "route_id",
        """CASE WHEN stop_vehicle_id IS NULL THEN 'pings_only'
                WHEN ping_vehicle_id IS NULL THEN 'stops_only'
                WHEN ping_vehicle_id <> stop_vehicle_id THEN 'vehicle_differs'
                ELSE 'matched' END AS status""",
    )


def _filter_complete_records(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("trip_id", codes.trip_number(F.col("trip_id")))
    return parsed.filter(" AND ".join(f"{name} IS NOT NULL" for name in _ATTRIBUTES))


def _decode_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(
        "trip_id",
        F.col("route_number").alias("route_id"),
        F.col("vehicle_number").alias("vehicle_id"),
        codes.decode_service(F.col("service_key")).alias("service_key"),
        codes.decode_direction(F.col("direction")).alias("direction"),
        F.lit(FROM_STOPS).alias("origin"),
        *extra_columns,
    )
