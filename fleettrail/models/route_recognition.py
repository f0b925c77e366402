"""Predict a trip's route from the map cells it passed through."""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.geo import CELL_KEYS
from fleettrail.operators.cells import assign_cells
from fleettrail.operators.spreading import earliest, lookup
from fleettrail.schemas import UNKNOWN_ROUTE, to_ddl
from fleettrail.session import checkpoint

_BLOCK_ROWS = 1_000_000
_BLOCKS_PER_CORE = 4
_BLOCK_KEYS = ("trip_block", "route_block")
_BEST_ROUTE_COLUMNS = ("trip_id", "route_id", "score_high", "score_low")
_SCORE_SPLIT_BASE = 2**30


def recognise_routes(
    breadcrumbs: DataFrame,
    trips: DataFrame,
    cutoff_date: datetime.date,
    min_points: int = 10,
) -> DataFrame:
    """Predict routes for placeholder trips and, for evaluation, for holdout trips on and after ``cutoff_date``.

    The model is a nearest-centroid classifier. A route's profile counts its training trips per cell, and each trip is
    assigned the route whose profile has the highest cosine similarity to the trip's set of cells. Cells shared by many
    routes are down-weighted, so a depot only determines the result when there is no other evidence.
    """
    by_trip_and_cell = assign_cells(breadcrumbs).groupBy("trip_id", *CELL_KEYS)
    visits = checkpoint(
        by_trip_and_cell.agg(
            F.count("*").alias("points"), F.min("tstamp").cast("date").alias("began")
        )
    )
    trip_stats = visits.groupBy("trip_id").agg(
        F.sum("points").alias("points"), F.min("began").alias("began")
    )
    role = (
        F.when(F.col("route_id") == UNKNOWN_ROUTE, "placeholder")
        .when(F.col("began") < cutoff_date, "learning")
        .otherwise("holdout")
    )
    eligible = trip_stats.filter(F.col("points") >= min_points).join(
        trips.filter("route_id IS NOT NULL"), "trip_id"
    )
    trip_roles = checkpoint(
        eligible.select("trip_id", role.alias("trip_role"), "route_id")
    )
    visits = lookup(visits, trip_roles, ["trip_id"], "inner")

    is_training = F.col("trip_role") == "learning"
    best_routes = _find_best_routes(
        visits.filter(~is_training).select("trip_id", *CELL_KEYS),
        _build_route_profiles(visits.filter(is_training)),
    )
    most_frequent_route = (
        trip_roles.filter(is_training)
        .groupBy("route_id")
        .count()
        .orderBy(F.desc("count"), "route_id")
        .limit(1)
    )
    predicted = F.coalesce("best", most_frequent_route.select("route_id").scalar())
    return (
        trip_roles.filter(~is_training)
        .join(best_routes, "trip_id", "left")
        .withColumn("predicted_route_id", predicted)
        .drop("best")
    )


def _build_route_profiles(visits: DataFrame) -> DataFrame:
    """Compute a ``weight`` per route and cell, as a fixed-point integer so that sums are order-independent."""
    counts = checkpoint(visits.groupBy("route_id", *CELL_KEYS).count())
    norms = counts.groupBy("route_id").agg(F.expr("sqrt(sum(pow(count, 2))) AS length"))
    routes_per_cell = counts.groupBy(*CELL_KEYS).agg(F.count("*").alias("routes"))
    joined = lookup(
        lookup(counts, norms, ["route_id"], "inner"),
        routes_per_cell,
        CELL_KEYS,
        "inner",
    )
    weight = "CAST(count / length / sqrt(routes) AS decimal(18, 17))"
    return joined.selectExpr(
        "route_id", *CELL_KEYS, f"bigint({weight} * {10**17}BD) AS weight"
    )


def _find_best_routes(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``best`` route for each trip that overlaps any: highest total cell weight, then lowest route id.

    Overlapping trip-route pairs grow quadratically with fleet size, so they are never materialized as rows. Trips and
    routes are hash-partitioned into bounded blocks, and each pair of blocks emits only its top route per trip.
    """
    visits = checkpoint(visits)
    profiles = checkpoint(profiles)
    num_cores = visits.sparkSession.sparkContext.defaultParallelism
    num_trip_blocks = max(
        visits.count() // _BLOCK_ROWS + 1, _BLOCKS_PER_CORE * num_cores
    )
    num_route_blocks = profiles.count() // _BLOCK_ROWS + 1
    trip_block = F.expr(f"pmod(hash(trip_id), {num_trip_blocks})")
    route_block = F.expr(f"pmod(hash(route_id), {num_route_blocks})")
    all_route_blocks = F.expr(f"explode(sequence(0, {num_route_blocks - 1}))")

    visit_blocks = visits.withColumn("trip_block", trip_block).withColumn(
        "route_block", all_route_blocks
    )
    trip_block_cells = (
        visits.withColumn("trip_block", trip_block).drop("trip_id").distinct()
    )
    profile_blocks = lookup(
        profiles.withColumn("route_block", route_block),
        trip_block_cells,
        CELL_KEYS,
        "inner",
    )
    dtypes = dict(visits.dtypes + profiles.dtypes)
    schema = to_ddl({name: dtypes.get(name, "bigint") for name in _BEST_ROUTE_COLUMNS})
    candidates = (
        visit_blocks.groupBy(*_BLOCK_KEYS)
        .cogroup(profile_blocks.groupBy(*_BLOCK_KEYS))
        .applyInArrow(_find_best_routes_in_block, schema)
    )
    best_routes = earliest(
        candidates, ["trip_id"], [-F.col("score_high"), -F.col("score_low"), "route_id"]
    )
    return best_routes.selectExpr("trip_id", "route_id AS best")


def _find_best_routes_in_block(visits: pa.Table, profiles: pa.Table) -> pa.Table:
    """Find each trip's best route in one block pair. Sum scores in high and low parts, as they may exceed 64 bits."""
    x, y = (
        np.unique(np.append(visits[axis], profiles[axis]), return_inverse=True)[1]
        for axis in CELL_KEYS
    )
    visit_cells, profile_cells = np.split(x * len(y) + y, [len(visits)])
    cell_order = np.argsort(profile_cells)
    route_ids, route_indices = np.unique(
        profiles["route_id"].to_numpy()[cell_order], return_inverse=True
    )
    weights = np.divmod(profiles["weight"].to_numpy()[cell_order], _SCORE_SPLIT_BASE)
    starts, ends = (
        np.searchsorted(profile_cells[cell_order], visit_cells, side)
        for side in ("left", "right")
    )

    trips = visits["trip_id"].to_numpy()
    matched_rows = np.flatnonzero(ends > starts)
    matched_rows = matched_rows[np.argsort(trips[matched_rows])]
    trip_ids, trip_offsets = np.unique(trips[matched_rows], return_index=True)
    best_routes = np.zeros((3, len(trip_ids)), np.int64)
    for trip_idx, trip_rows in enumerate(np.split(matched_rows, trip_offsets)[1:]):
        sizes = ends[trip_rows] - starts[trip_rows]
        profile_rows = np.repeat(ends[trip_rows] - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )
        matched_routes = route_indices[profile_rows]
        scores = np.zeros((2, len(route_ids)), np.int64)
        for score_part, weight_part in zip(scores, weights):
            np.add.at(score_part, matched_routes, weight_part[profile_rows])
        high = scores[0] + scores[1] // _SCORE_SPLIT_BASE
        top_routes = np.flatnonzero(high == high.max())
        low = scores[1, top_routes] % _SCORE_SPLIT_BASE
        best_routes[:, trip_idx] = (
            top_routes[low.argmax()],
            high[top_routes[0]],
            low.max(),
        )
    return pa.table(
        [trip_ids, route_ids[best_routes[0]], *best_routes[1:]],
        names=_BEST_ROUTE_COLUMNS,
    )
