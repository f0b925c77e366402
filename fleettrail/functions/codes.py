"""Mappings from stop feed codes to the names stored in the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service and direction codes, mapped to the names stored in the trip table.
SERVICE_NAMES = {"W": "Weekday", "M": "Weekday", "S": "Saturday", "U": "Sunday"}
DIRECTION_NAMES = {0: "Out", 1: "Back"}

# Defaults for placeholder trips, which have no stop data.
PLACEHOLDER_SERVICE = "Weekday"
PLACEHOLDER_DIRECTION = "Out"


def decode_service(code: Column) -> Column:
    """Map a service code to its name. Unknown codes are returned unchanged."""
    return _map_code_to_name(code, SERVICE_NAMES)


def decode_direction(code: Column) -> Column:
    """Map a direction code to its name. Unknown codes are cast to string."""
    return _map_code_to_name(code, DIRECTION_NAMES)


def trip_number(text: Column) -> Column:
    """Parse a trip id of up to 18 digits with an optional minus sign. Return null for any other heading text."""
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def _map_code_to_name(code: Column, mapping: Mapping) -> Column:
    return F.coalesce(
        *(F.when(code == key, name) for key, name in mapping.items()),
        code.cast("string")
    )
