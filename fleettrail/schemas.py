"""Schemas for the feeds and the warehouse. Timestamps are in local time, without a time zone."""

from collections.abc import Mapping

NO_TRIP = -1
"""Sentinel trip ID reported by a bus that is not on a trip."""

UNKNOWN_ROUTE = -1
"""Sentinel route ID for a placeholder trip, which is inferred from pings only."""

PING_SCHEMA = {
    "event_no_trip": "bigint",
    "event_no_stop": "bigint",
    "opd_date": "string",
    "vehicle_id": "bigint",
    "meters": "bigint",
    "act_time": "bigint",
    "gps_longitude": "double",
    "gps_latitude": "double",
    "gps_satellites": "double",
    "gps_hdop": "double",
}

STOP_FIELDS = {
    "vehicle_number": "bigint",
    "route_number": "bigint",
    "direction": "int",
    "service_key": "string",
    "arrive_time": "bigint",
    "location_id": "bigint",
}

STOP_RECORD_SCHEMA = {
    "trip_id": "string",
    "route_number": "bigint",
    "vehicle_number": "bigint",
    "service_key": "string",
    "direction": "int",
}

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "published_at": "timestamp_ntz",
    "payload": "string",
}
MESSAGE_KEY = ("published_at", "message_id")
PUBLISH_MINUTE_EXPR = "1440L * unix_date(date(published_at)) + 60 * hour(published_at) + minute(published_at)"

TRIP_SCHEMA = {
    "trip_id": "bigint",
    "route_id": "bigint",
    "vehicle_id": "bigint",
    "service_key": "string",
    "direction": "string",
}

BREADCRUMB_SCHEMA = {
    "tstamp": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
    "trip_id": "bigint",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
