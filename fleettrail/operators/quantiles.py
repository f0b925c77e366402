"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts the values and
then ranks them with :func:`apply_ordered`, so a large group is distributed across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.ordering import Ordering, apply_ordered, running_sum, total


def percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, one column per fraction. ``count`` is each row's frequency."""

    def interpolate(fraction: float) -> Column:
        rank = (F.col("size") - 1) * fraction
        lower = _value_at_rank(F.floor(rank), value_col)
        upper = _value_at_rank(F.ceil(rank), value_col)
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    aggs = [interpolate(fraction).alias(name) for name, fraction in fractions.items()]
    return _aggregate_by_rank(counts, keys, value_col, aggs, None)


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Return each key's ``median`` and row count (``size``), using the lower middle value for even counts."""
    median = _value_at_rank(F.floor((F.col("size") - 1) / 2), value_col)
    aggs = [median.alias("median"), F.max("size").alias("size")]
    return _aggregate_by_rank(
        df.withColumn("count", F.lit(1)), keys, value_col, aggs, sizes_from
    )


def _aggregate_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggs: Sequence[Column],
    sizes_from: DataFrame | None,
) -> DataFrame:
    """Aggregate each key's distinct values after adding cumulative (``reach``) and total (``size``) row counts."""

    def rank_and_aggregate(subset: DataFrame, ordering: Ordering) -> DataFrame:
        value_counts = subset.groupBy(*keys, value_col).agg(
            F.sum("count").alias("count")
        )
        ranked = ordering.annotate(
            value_counts, reach=running_sum(F.col("count")), size=total(F.col("count"))
        )
        return ranked.groupBy(*keys).agg(*aggs)

    return apply_ordered(df, keys, [value_col], rank_and_aggregate, sizes_from)


def _value_at_rank(rank: Column, value_col: str) -> Column:
    """Build an aggregate expression that returns the value at a 0-based rank in sorted order."""
    return F.min(F.when(F.col("reach") > rank, F.col(value_col)))
