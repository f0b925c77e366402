"""Column expressions that several text operators share. All are made of built-in functions."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.spreading import prevent_inlining


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body or a lambda inside it uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For an array of integers from 0 up, the sum or maximum up to and including each, as ``combine`` has it.

    Appending to an array copies it, so a plain fold would take quadratic time. Doubling strides takes n log n.
    """

    def take_in_earlier(values: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        earlier = F.concat(F.array_repeat(F.lit(0), stride), values)
        return F.slice(
            F.zip_with(values, earlier, lambda own, other: combine(own, other)),
            1,
            F.size(values),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1),
            values,
            take_in_earlier,
        )

    return let(numbers, scan)


def typed_literal(value: object, kind: str) -> Column:
    """Nested lists and dicts as a single constant of a given type, however many values they hold."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A column name that the rows do not have, in any letter case."""
    taken = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, computing it once. They replace columns of the same names."""
    holder = unique_column_name(rows, "fields")
    held = rows.withColumn(holder, prevent_inlining(record))
    return held.withColumns(
        {name: F.col(holder)[name] for name in held.schema[holder].dataType.names}
    ).drop(holder)
