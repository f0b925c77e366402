"""Strict numeric parsing. Spark's casts are too permissive for validating feed data."""

import sys
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def all_finite(*columns: str | Column) -> Column:
    """Return whether all columns are finite. Spark orders NaN above every number, so a range check excludes it too."""
    values = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return reduce(
        and_,
        (value.between(-sys.float_info.max, sys.float_info.max) for value in values),
    )


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def parse_double(text: Column) -> Column:
    """Parse a decimal literal as a double. Return null for tokens such as NaN and for decimal commas."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_integer_text(text: Column) -> Column:
    """Return whether the text consists of digits with an optional sign."""
    return text.rlike(r"\A[+-]?[0-9]+\z")
