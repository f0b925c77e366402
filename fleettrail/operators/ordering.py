"""Exact window functions that stay parallel on skewed keys.

A window sends all rows of a key to one task. That is fine for a trip of a hundred pings, but not for the default
trip id that a whole depot reports. :func:`apply_ordered` therefore counts rows per key first and handles two cases:

* Keys that fit in a task use a regular window, and all per-key operations share one shuffle. The number of
  partitions scales with the row count.
* Skewed keys are split into roughly equal slices, at boundaries sampled from the sort keys. The window runs within
  each slice, and a small table carries counts, sums and adjacent rows across slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleettrail.operators.spreading import prevent_inlining

MAX_GROUP_ROWS_SETTING = "spark.fleettrail.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
TASK_ROWS_SETTING = "spark.fleettrail.rowsPerTask"
DEFAULT_TASK_ROWS = 200_000

_MAX_COLLECTED_KEYS = 1000
_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768
_SLICE_COLUMN = "_slice"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is treated as skewed."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into the four steps needed to compute it per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within a slice, ignoring the key's other slices."""
    summary: Callable[[Column], Column]
    """Builds the per-slice aggregate that other slices need, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the summaries of its key's slices."""
    merge: Callable[[Column, Column], Column]
    """Combines ``within`` and ``across`` into the final result. ``across`` is null for a key that is not split."""


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key."""
    return WindowFunction(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        _sum_before,
        _add_carry,
    )


def lag_struct(*columns: str) -> WindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return WindowFunction(
        lambda window: F.lag(row).over(window),
        lambda sort_key: F.max_by(row, sort_key),
        lambda last_row, window: F.lag(last_row).over(window),
        F.coalesce,
    )


def following(*columns: str) -> WindowFunction:
    """Return the next row's ``columns`` as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return WindowFunction(
        lambda window: F.lead(row).over(window),
        lambda sort_key: F.min_by(row, sort_key),
        lambda first_row, window: F.lead(first_row).over(window),
        F.coalesce,
    )


def running_sum(value: Column) -> WindowFunction:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return WindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda _: F.sum(value),
        _sum_before,
        _add_carry,
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the sum of ``value`` over all preceding rows, or 0 if there are none."""
    return WindowFunction(
        lambda window: F.coalesce(_sum_before(value, window), F.lit(0)),
        lambda _: F.sum(value),
        _sum_before,
        _add_carry,
    )


def total(value: Column) -> WindowFunction:
    """Return the sum of ``value`` over all rows of the key."""
    return WindowFunction(
        lambda window: _partition_total(value, window),
        lambda _: F.sum(value),
        _partition_total,
        lambda own, carried: F.coalesce(carried, own),
    )


def max_before(value: Column) -> WindowFunction:
    """Return the maximum non-null ``value`` over all preceding rows."""
    return WindowFunction(
        lambda window: _max_before(value, window),
        lambda _: F.max(value),
        _max_before,
        F.greatest,
    )


@dataclass(frozen=True, eq=False)
class Ordering:
    """Evaluates window functions over each key's rows in ascending order. Created by :func:`apply_ordered`."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    """A constant, sorted array of the sort keys where slices start. The choice of boundaries never affects results."""
    cut_count: int = 0

    @property
    def is_sliced(self) -> bool:
        """Whether keys are split into slices because they may be too large for one task."""
        return self.cuts is not None

    def sliced_for(self, df: DataFrame, row_count: int) -> "Ordering":
        """Return a copy with slice boundaries that split ``df`` evenly, given its approximate row count."""
        num_slices = min(
            _SLICES_PER_TASK
            * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICES,
        )
        sort_keys = df.select(self._sort_key().alias("cut"))
        sample = (
            sort_keys.filter(F.xxhash64("cut") % (row_count // num_slices + 1) == 0)
            .distinct()
            .limit(2 * _MAX_SLICES)
        )
        # Serialize the boundaries as JSON so downstream plans hold one literal instead of thousands of expressions.
        boundaries_json, boundary_count = sample.agg(
            F.to_json(F.collect_list("cut")), F.count("*")
        ).first()
        boundaries = F.from_json(
            F.lit(boundaries_json),
            f"array<{sort_keys.schema['cut'].dataType.simpleString()}>",
        )
        return Ordering(self.keys, self.order, F.sort_array(boundaries), boundary_count)

    def annotate(self, df: DataFrame, **values: WindowFunction) -> DataFrame:
        """Add a column for each named window function.

        Rows with the same key and sort values land in the same slice, so deduplicate heavily repeated rows first.
        """
        if not self.is_sliced:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: func.within(window) for name, func in values.items()}
            )

        slice_keys = [*self.keys, _SLICE_COLUMN]
        sliced = df.withColumn(_SLICE_COLUMN, prevent_inlining(self._slice_no()))
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        partial_results = sliced.withColumns(
            {name: func.within(slice_window) for name, func in values.items()}
        )
        # Only a slice's first and last keys can span other slices, which bounds the broadcast size.
        joined = partial_results.join(
            F.broadcast(self._carried(sliced, values)), slice_keys, "left"
        )
        merged_cols = {
            name: func.merge(F.col(name), F.col("_carried")[name])
            for name, func in values.items()
        }
        return joined.withColumns(merged_cols).select(*df.columns, *values)

    def _carried(
        self, sliced: DataFrame, values: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute the carry values that each slice of a split key needs from the key's other slices."""
        bounds = F.transform(
            F.array(F.col(_SLICE_COLUMN) - 1, F.col(_SLICE_COLUMN)),
            lambda index: F.get(self.cuts, index),
        )
        is_split = F.exists(
            bounds,
            lambda bound: reduce(and_, (bound[key] == F.col(key) for key in self.keys)),
        )
        summaries = (
            sliced.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    func.summary(self._sort_key()).alias(name)
                    for name, func in values.items()
                )
            )
            .withColumn("_is_cut", prevent_inlining(is_split))
            .filter("_is_cut")
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carried = F.struct(
            *(
                func.across(F.col(name), window).alias(name)
                for name, func in values.items()
            )
        )
        return summaries.select(*self.keys, _SLICE_COLUMN, carried.alias("_carried"))

    def _slice_no(self) -> Column:
        """Find a row's slice index, the number of boundaries at or before it, by binary search."""
        strides = F.array(
            *(F.lit(2**bit) for bit in range(self.cut_count.bit_length(), -1, -1))
        )

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.cuts, index + stride - 1) <= self._sort_key(), index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), search_step)

    def _sort_key(self) -> Column:
        return F.struct(*self.keys, *self.order)


Analysis = Callable[[DataFrame, Ordering], DataFrame]
"""A transform that processes each key independently, given all rows for a subset of keys and their ordering."""


def apply_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Analysis,
    sizes_from: DataFrame | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to skewed and non-skewed keys separately and union the results. Keys must not be null.

    Skew detection eagerly runs a small Spark job. ``sizes_from`` can supply a DataFrame that is cheaper to count;
    it must have at least the first key column and at least as many rows for every key. Detection is skipped if
    ``max_rows``, a known upper bound on the row count, is low enough that no key can be skewed.
    """
    ordering = Ordering(keys, order_by)
    sizing_df = df if sizes_from is None else sizes_from
    if max_rows is not None and max_rows <= max_group_rows(df.sparkSession):
        return transform(df.repartition(*keys), ordering)
    skewed_keys, regular_count = _find_skewed_keys(
        sizing_df, [keys[0], *(key for key in keys[1:] if key in sizing_df.columns)]
    )
    if not skewed_keys:
        return transform(_repartition_by_row_count(df, keys, regular_count), ordering)
    if len(skewed_keys) > _MAX_COLLECTED_KEYS:
        return transform(df, ordering.sliced_for(df, sizing_df.count()))

    is_skewed = F.col(keys[0]).isin({row.key[0] for row in skewed_keys})
    skewed_df = df.filter(is_skewed)
    regular_df = _repartition_by_row_count(df.filter(~is_skewed), keys, regular_count)
    sliced_ordering = ordering.sliced_for(
        skewed_df, sum(row.rows for row in skewed_keys)
    )
    return transform(regular_df, ordering).unionByName(
        transform(skewed_df, sliced_ordering)
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[Row], int]:
    """Return a capped list of skewed keys (``key``) with row counts (``rows``), and the non-skewed row count."""
    skewed_key = F.when(
        F.col("count") > max_group_rows(df.sparkSession), F.struct(*keys)
    )
    key_counts = (
        df.groupBy(*keys)
        .count()
        .groupBy(skewed_key.alias("key"))
        .agg(F.sum("count").alias("rows"))
    )
    collected = key_counts.orderBy(F.asc_nulls_first("key")).take(
        _MAX_COLLECTED_KEYS + 2
    )
    return [row for row in collected if row.key is not None], sum(
        row.rows for row in collected if row.key is None
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key into enough partitions to bound the average number of rows per task.

    Spark would size partitions by shuffle bytes. Readings compress so well that a task would get millions of rows
    and need over ten times their shuffle size to group and sort them.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _partition_total(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))
