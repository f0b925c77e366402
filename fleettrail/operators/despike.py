"""Detect GPS spikes by checking each point against its anchor, the last accepted point.

The check is sequential, so a trip is normally processed in one task. Oversized trips are split into blocks that are
processed in parallel, each speculatively anchored on the last point of the previous block. Blocks whose anchor turns
out to be wrong are reprocessed until no anchor changes. Different anchors converge quickly, so few passes are needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.geo import EARTH_RADIUS_METERS
from fleettrail.functions.speeds import MAX_PLAUSIBLE_SPEED
from fleettrail.operators.kernels import Kernel, map_groups
from fleettrail.operators.ordering import Ordering, max_group_rows, row_number, total
from fleettrail.operators.points import apply_along_tracks
from fleettrail.operators.spreading import earliest
from fleettrail.session import checkpoint

_BLOCK_KEYS = ["trip_id", "block"]
_POINT_COLUMNS = [*_BLOCK_KEYS, "seq", "tstamp", "longitude", "latitude", "speed"]
_DESPIKED_SCHEMA = (
    "trip_id bigint, block bigint, seq bigint, tstamp timestamp_ntz, longitude double, latitude double, "
    "speed double, accepted boolean, anchor_seq bigint"
)


def despike(
    breadcrumbs: DataFrame,
    slack_meters: float = 50.0,
    top_speed: float = MAX_PLAUSIBLE_SPEED,
) -> DataFrame:
    """Return all clean points, flagged as ``accepted`` if plausibly reachable from the point at ``anchor_seq``."""
    kernel = partial(_despike_kernel, slack_meters=slack_meters, top_speed=top_speed)
    return apply_along_tracks(breadcrumbs, partial(_despike_trips, kernel=kernel))


def _despike_trips(points: DataFrame, ordering: Ordering, kernel: Kernel) -> DataFrame:
    block_size = max_group_rows(points.sparkSession)
    numbered = ordering.annotate(points, seq=row_number(), size=total(F.lit(1)))
    numbered = numbered.withColumn("block", F.expr(f"(seq - 1) DIV {block_size}"))
    if not ordering.is_sliced:
        return map_groups(
            numbered.select(*_POINT_COLUMNS),
            _BLOCK_KEYS,
            "seq",
            kernel,
            _DESPIKED_SCHEMA,
        ).drop("block")

    numbered = checkpoint(numbered)
    non_final_blocks = numbered.filter(f"(block + 1) * {block_size} < size").select(
        *_POINT_COLUMNS
    )
    anchors = _resolve_block_anchors(non_final_blocks, block_size, kernel)
    flagged = _despike_blocks(numbered.select(*_POINT_COLUMNS).union(anchors), kernel)
    return flagged.filter(f"seq > block * {block_size}").drop("block")


def _resolve_block_anchors(
    non_final_blocks: DataFrame, block_size: int, kernel: Kernel
) -> DataFrame:
    """Return the last accepted point before each block except the first, keyed by the block it anchors."""
    next_block = F.col("block") + 1
    last_points = checkpoint(non_final_blocks.filter(f"seq % {block_size} = 0"))
    anchors = last_points.withColumn("block", next_block)
    pending = last_points
    while True:
        flagged = _despike_blocks(
            non_final_blocks.union(anchors).join(pending, _BLOCK_KEYS, "left_semi"),
            kernel,
        )
        last_accepted = earliest(
            flagged.filter("accepted").select(*_POINT_COLUMNS),
            _BLOCK_KEYS,
            [-F.col("seq")],
        )
        updates = checkpoint(
            last_accepted.withColumn("block", next_block).join(
                anchors, [*_BLOCK_KEYS, "seq"], "left_anti"
            )
        )
        if updates.isEmpty():
            return anchors
        anchors = checkpoint(
            anchors.join(updates, _BLOCK_KEYS, "left_anti")
            .union(updates)
            .hint("rebalance")
        )
        pending = last_points.join(updates, _BLOCK_KEYS, "left_semi")


def _despike_blocks(points: DataFrame, kernel: Kernel) -> DataFrame:
    return map_groups(
        points.repartition(*_BLOCK_KEYS), _BLOCK_KEYS, "seq", kernel, _DESPIKED_SCHEMA
    )


def _despike_kernel(
    points: pa.Table, starts: np.ndarray, slack_meters: float, top_speed: float
) -> pa.Table:
    """Accept the first point of each group and check each later point against the last accepted one."""
    micros = points["tstamp"].cast(pa.int64()).to_numpy()
    lon, lat = (
        np.radians(points[name].to_numpy()) for name in ("longitude", "latitude")
    )

    def is_reachable(anchor: np.ndarray | int, point: np.ndarray) -> np.ndarray:
        lon_term = (
            np.cos(lat[anchor])
            * np.cos(lat[point])
            * np.sin((lon[point] - lon[anchor]) / 2) ** 2
        )
        haversine = np.minimum(
            np.sin((lat[point] - lat[anchor]) / 2) ** 2 + lon_term, 1.0
        )
        meters = 2 * EARTH_RADIUS_METERS * np.arcsin(np.sqrt(haversine))
        return (
            meters <= slack_meters + top_speed * (micros[point] - micros[anchor]) / 1e6
        )

    # The anchor is almost always the previous point, so only points after a spike need to be rechecked.
    indices = np.arange(len(points))
    anchors = indices - 1
    anchors[starts] = starts
    accepted = is_reachable(anchors, indices)
    group_ends = np.append(starts[1:], len(points))
    cursor = 0
    for spike in np.flatnonzero(~accepted):
        if spike < cursor:
            continue
        end = group_ends[np.searchsorted(group_ends, spike, side="right")]
        cursor = spike + 1
        while cursor < end and not accepted[cursor - 1]:
            lookahead = indices[cursor : min(2 * cursor - spike + 16, end)]
            reachable = is_reachable(spike - 1, lookahead)
            num_resolved = reachable.argmax() + 1 if reachable.any() else len(lookahead)
            anchors[lookahead[:num_resolved]], accepted[lookahead[:num_resolved]] = (
                spike - 1,
                reachable[:num_resolved],
            )
            cursor += num_resolved

    anchor_seq = pa.array(points["seq"].to_numpy()[anchors], mask=anchors == indices)
    return points.append_column("accepted", pa.array(accepted)).append_column(
        "anchor_seq", anchor_seq
    )
