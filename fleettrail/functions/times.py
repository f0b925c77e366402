"""Service dates and timezone-naive timestamps.

All calculations use interval arithmetic on ``timestamp_ntz``. Spark's ``timestampdiff``, ``date_trunc`` and
``date_format`` convert through the session time zone, so daylight saving time could shift their results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
LAST_SERVICE_SECOND = 2 * SECONDS_PER_DAY - 1
"""A service day can extend to the end of the next calendar day."""

# The feed's date format, e.g. 29FEB2024:00:00:00. The time component carries no information.
_FEED_DATE_PATTERN = r"\A\d\d\p{Alpha}{3}(?!0000)\d{4}:\d\d:\d\d:\d\d\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def service_date(opd_date: Column) -> Column:
    """Parse the feed's date string. Return null if it is malformed or not a valid calendar date."""
    # Casting is several times faster than parsing with a date pattern, and is independent of the session time zone.
    month = F.find_in_set(F.upper(F.substring(opd_date, 3, 3)), F.lit(_MONTHS)).cast(
        "string"
    )
    iso_date = F.concat_ws(
        "-", F.substring(opd_date, 6, 4), month, F.substring(opd_date, 1, 2)
    )
    return F.when(opd_date.rlike(_FEED_DATE_PATTERN), iso_date.try_cast("date"))


def date_token(opd_date: Column) -> Column:
    """Strip the ``:NN`` time components from the feed's date string."""
    return F.regexp_replace(opd_date, ":[0-9]{2}", "")


def extract_iso_date(text: Column, after: str = "") -> Column:
    """Extract the first yyyy-MM-dd date preceded by the regex ``after``. Return null if it is missing or invalid."""
    date_text = F.regexp_extract(
        text, after + "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])", 1
    )
    return date_text.try_cast("date")


def timestamp_at(day: Column, seconds: Column) -> Column:
    """Return midnight of ``day`` plus ``seconds``, rolling over days, months and years."""
    return F.try_add(day.cast("timestamp_ntz"), seconds.try_cast("interval second"))


def clock(seconds: Column) -> Column:
    """Format seconds since the service day's midnight as wall-clock HHMMSS. Return null outside the service day."""
    hhmmss = (
        F.floor(seconds % SECONDS_PER_DAY / 3600) * 10_000
        + F.floor(seconds % 3600 / 60) * 100
        + seconds % 60
    )
    return F.when(
        seconds.between(0, LAST_SERVICE_SECOND), F.lpad(hhmmss.cast("string"), 6, "0")
    )


def is_next_day(seconds: Column) -> Column:
    """Return whether the offset falls on the next calendar day, or null if it is outside the service day."""
    return F.when(seconds.between(0, LAST_SERVICE_SECOND), seconds >= SECONDS_PER_DAY)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``period_seconds`` that contains the timestamp."""
    return F.floor(epoch_seconds(timestamp) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the window with the given :func:`period_index`."""
    return timestamp_at(F.expr(_EPOCH), index * period_seconds)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
