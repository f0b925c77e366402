"""Helpers for handling skew and preserving parallelism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.session import estimate_input_bytes, input_file_count

# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size, using null-safe equality on the join keys.

    There is no broadcast hint, because rosters and trip tables grow with the fleet. Spark broadcasts the lookup table
    while it is under the session's threshold, and otherwise splits the join's skewed partitions. That optimization
    only applies if the join does not reuse an upstream partitioning and its own is not reused downstream. Null-safe
    equality prevents both kinds of reuse, because it partitions by expressions derived from the keys.
    """
    aliases = {key: f"_{key}_looked_up" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_present(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup_df``, whose keys must be unique."""
    joined = lookup(df, lookup_df.select(*keys, F.lit(True).alias(flag_col)), keys)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, key: str, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Return the rows of a large stored table whose ``key`` appears in ``ids_df``. Null keys never match.

    The id range is pushed down to the Parquet scan, which skips nearly all data if ids increase over time.
    The table is not shuffled either, as long as the ids are few enough for Spark to broadcast.
    If ``bounds`` is not given, ``ids_df`` is evaluated eagerly to find the minimum and maximum id.
    """
    min_id, max_id = bounds or ids_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_id, max_id)).join(
        ids_df.select(key), key, "left_semi"
    )


def earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces skewed keys before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(payload, F.struct(*order_by)).alias("first"))
        .select(*keys, "first.*")
    )


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition documents before an expensive parse if their files are too few and too small to use all cores.

    Large files are split by the scan itself, however few there are, so they are never shuffled here.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small_input = (
        input_file_count(documents) < cores
        and estimate_input_bytes(documents) < cores * _ROW_GROUP_BYTES
    )
    return documents.repartition(cores) if is_small_input else documents


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it. Add the result as its own column.

    Spark would otherwise copy the expression into every downstream filter that references the column. It does not
    push such filters through a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(expr))
