"""Douglas-Peucker simplification of tracks.

Typical trips are simplified within a task, in batches of thousands. For a trip too large for one task, the top
levels of the recursion run as Spark aggregations until every remaining span fits in a task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import geo
from fleettrail.operators.kernels import map_groups
from fleettrail.operators.ordering import Ordering, max_group_rows, row_number
from fleettrail.operators.points import apply_along_tracks
from fleettrail.schemas import to_ddl
from fleettrail.session import checkpoint

_VERTEX_SCHEMA = {
    "trip_id": "bigint",
    "seq": "bigint",
    "tstamp": "timestamp_ntz",
    "longitude": "double",
    "latitude": "double",
}
_SPAN_KEYS = ["trip_id", "first_seq", "last_seq"]


def simplify(breadcrumbs: DataFrame, tolerance_meters: float = 25.0) -> DataFrame:
    """Simplify each track to within the tolerance, returning the retained points with their original ``seq``."""
    return apply_along_tracks(
        breadcrumbs, partial(_simplify_trips, tolerance=tolerance_meters)
    )


def _simplify_trips(
    points: DataFrame, ordering: Ordering, tolerance: float
) -> DataFrame:
    kernel = partial(_simplify_kernel, tolerance=tolerance)
    numbered = ordering.annotate(points, seq=row_number()).withColumns(
        geo.plane_columns()
    )
    columns = [*_VERTEX_SCHEMA, "x", "y"]
    if not ordering.is_sliced:
        return map_groups(
            numbered.select(*columns),
            ["trip_id"],
            "seq",
            kernel,
            to_ddl(_VERTEX_SCHEMA),
        )

    max_rows = max_group_rows(points.sparkSession)
    numbered = checkpoint(numbered)
    joined = _join_span_points(
        _split_spans(numbered, max_rows, tolerance), numbered, max_rows
    )
    span_points = joined.selectExpr(*columns, "a.seq AS first_seq", "b.seq AS last_seq")
    return map_groups(
        span_points.repartition(*_SPAN_KEYS),
        _SPAN_KEYS,
        "seq",
        kernel,
        to_ddl(_VERTEX_SCHEMA),
    ).distinct()


def _split_spans(points: DataFrame, max_rows: int, tolerance: float) -> DataFrame:
    """Split tracks into spans for the kernel, no longer than ``max_rows``, between retained points ``a`` and ``b``."""
    vertex = F.struct("seq", "x", "y")
    is_too_long = F.expr(f"b.seq - a.seq > {max_rows}")
    # A span that is already within tolerance is reduced to its two endpoints.
    subspans = F.expr(f"""if(farthest.offset > {tolerance},
               array(struct(a, farthest.corner AS b), struct(farthest.corner AS a, b)),
               array(struct(a, a AS b), struct(b AS a, b)))""")
    candidate = F.struct(
        _distance_to_segment().alias("offset"), -F.col("seq"), vertex.alias("corner")
    )
    spans = checkpoint(
        points.groupBy("trip_id").agg(
            F.min(vertex).alias("a"), F.max(vertex).alias("b")
        )
    )
    while not spans.filter(is_too_long).isEmpty():
        interior = _join_span_points(
            spans.filter(is_too_long), points, max_rows
        ).filter("seq > a.seq AND seq < b.seq")
        splits = interior.groupBy("trip_id", "a", "b").agg(
            F.max(candidate).alias("farthest")
        )
        spans = checkpoint(
            spans.filter(~is_too_long)
            .union(splits.select("trip_id", F.inline(subspans)))
            .hint("rebalance")
        )
    return spans


def _join_span_points(spans: DataFrame, points: DataFrame, bin_size: int) -> DataFrame:
    """Range join spans to their points, using bins of ``bin_size`` points to avoid skewed join keys."""
    binned_spans = spans.withColumn(
        "block",
        F.expr(f"explode(sequence(a.seq DIV {bin_size}, b.seq DIV {bin_size}))"),
    )
    binned_points = points.withColumn("block", F.expr(f"seq DIV {bin_size}"))
    return binned_points.join(binned_spans, ["trip_id", "block"]).filter(
        "seq BETWEEN a.seq AND b.seq"
    )


def _distance_to_segment() -> Column:
    """Compute a point's distance to the segment from ``a`` to ``b``, using the same arithmetic as the kernel."""
    dx, dy, px, py = (
        F.expr(sql) for sql in ("b.x - a.x", "b.y - a.y", "x - a.x", "y - a.y")
    )
    projection = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    offset_x = px - projection * dx
    offset_y = py - projection * dy
    return F.sqrt(offset_x * offset_x + offset_y * offset_y)


def _simplify_kernel(
    points: pa.Table, starts: np.ndarray, tolerance: float
) -> pa.Table:
    """Run Douglas-Peucker vectorized across all groups, one recursion level per iteration."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    a = starts
    b = np.append(starts[1:], len(points)) - 1
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[a] = keep_mask[b] = True
    while (has_interior := b - a > 1).any():
        a, b = a[has_interior], b[has_interior]
        sizes = b - a - 1
        offsets = np.cumsum(sizes) - sizes
        span = np.repeat(np.arange(len(a)), sizes)
        interior = np.arange(len(span)) + (a + 1 - offsets)[span]

        dx = (x[b] - x[a])[span]
        dy = (y[b] - y[a])[span]
        px = x[interior] - x[a][span]
        py = y[interior] - y[a][span]
        length_sq = dx * dx + dy * dy
        projection = np.divide(
            px * dx + py * dy, length_sq, out=np.zeros_like(px), where=length_sq > 0
        ).clip(0, 1)
        distance = np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)

        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span], interior, len(points)), offsets
        )
        needs_split = max_distance > tolerance
        keep_mask[farthest[needs_split]] = True
        a = np.append(a[needs_split], farthest[needs_split])
        b = np.append(farthest[needs_split], b[needs_split])
    return points.select(list(_VERTEX_SCHEMA)).filter(keep_mask)
