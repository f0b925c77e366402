"""Parse query results saved from a SQL console as padded ``longitude | latitude | speed`` lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import numbers

_FIELDS = ("longitude", "latitude", "speed")


def parse_points(body: Column) -> Column:
    """Parse a dump into an array of speed points, each with its ``line_no`` and a flag for integer-formatted speeds.

    The first and last lines (header and footer) are skipped, as are lines that do not start with three finite numbers.
    """

    def split_fields(line: Column) -> Column:
        return F.transform(
            F.split(line, r"\|", len(_FIELDS) + 1), lambda text: numbers.trimmed(text)
        )

    def parse_point(fields: Column, index: Column) -> Column:
        values = (
            numbers.parse_double(F.get(fields, position)).alias(name)
            for position, name in enumerate(_FIELDS)
        )
        is_integer = numbers.is_integer_text(F.get(fields, _FIELDS.index("speed")))
        return F.struct(
            (index + 1).alias("line_no"), *values, is_integer.alias("whole_speed")
        )

    def filter_valid_points(points: Column) -> Column:
        def is_valid_point(candidate: Column) -> Column:
            is_finite = numbers.all_finite(*(candidate[name] for name in _FIELDS))
            return candidate["line_no"].between(2, F.size(points) - 1) & is_finite

        return F.filter(points, is_valid_point)

    lines = F.split(F.regexp_replace(F.coalesce(body, F.lit("")), r"\n\z", ""), "\n")
    return F.transform(
        F.array(F.transform(F.transform(lines, split_fields), parse_point)),
        filter_valid_points,
    )[0]


def extract_dump_points(dumps: DataFrame) -> DataFrame:
    """Parse each dump's ``body`` with :func:`parse_points` and return one row per point."""
    return dumps.select("file_path", F.inline(parse_points(F.col("body"))))
