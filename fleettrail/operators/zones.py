"""Congestion zones: connected components of adjacent slow map cells."""

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.geo import CELL_KEYS
from fleettrail.operators.cells import assign_cells, additive_speed_aggregates
from fleettrail.operators.graphs import connected_components
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

_TILE_SIZE_CELLS = 32


def congestion_zones(
    breadcrumbs: DataFrame, min_points: int = 5, min_slow_share: float = 1 / 3
) -> DataFrame:
    """Return the cell, point and trip counts and mean speed of each zone, keyed by its minimum cell."""
    points = assign_cells(breadcrumbs)
    is_slow = (F.col("points") >= min_points) & (
        F.col("slow_points") / F.col("points") >= min_slow_share
    )
    zones = label_connected_cells(
        points.groupBy(*CELL_KEYS)
        .agg(*additive_speed_aggregates())
        .where(is_slow)
        .select(*CELL_KEYS)
    )
    return (
        lookup(points, zones, CELL_KEYS, "inner")
        .groupBy("zone_x", "zone_y")
        .agg(
            F.count_distinct(*CELL_KEYS).alias("cells"),
            F.count("*").alias("points"),
            F.count_distinct("trip_id").alias("trips"),
            F.avg("speed").alias("mean_speed"),
        )
    )


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Label distinct cells with the minimum cell (``zone_x``, ``zone_y``) of their 8-connected component.

    The grid is partitioned into small tiles that overlap by one cell. Components are labelled within each tile, so
    the distributed graph algorithm only has to merge those that share a cell on a tile boundary.
    """
    tiled = cells
    for axis in "xy":
        tile_indices = f"sequence(floor((cell_{axis} - 1) / {_TILE_SIZE_CELLS}), floor(cell_{axis} / {_TILE_SIZE_CELLS}))"
        tiled = tiled.withColumn(f"sheet_{axis}", F.explode(F.expr(tile_indices)))
    local_labels = checkpoint(
        tiled.groupBy("sheet_x", "sheet_y")
        .applyInPandas(
            _label_tile_components,
            "cell_x bigint, cell_y bigint, zone_x bigint, zone_y bigint",
        )
        .groupBy(*CELL_KEYS)
        .agg(F.sort_array(F.collect_set(F.struct("zone_x", "zone_y"))).alias("patches"))
    )
    roots = connected_components(
        local_labels.selectExpr("patches[0] AS a", "explode(patches) AS b")
    )
    with_roots = lookup(
        local_labels.selectExpr(*CELL_KEYS, "patches[0] AS node"), roots, ["node"]
    )
    return with_roots.select(
        *CELL_KEYS, F.coalesce("root", "node").alias("zone")
    ).select(*CELL_KEYS, "zone.*")


def _label_tile_components(sheet: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one tile, labelling each cell with the minimum cell of its connected component."""
    unvisited = set(zip(sheet["cell_x"], sheet["cell_y"]))
    labelled = []
    for seed in sorted(unvisited):
        frontier = unvisited & {seed}
        while frontier:
            unvisited -= frontier
            labelled += [(*cell, *seed) for cell in frontier]
            neighbours = {
                (x + dx, y + dy)
                for x, y in frontier
                for dx, dy in product((-1, 0, 1), repeat=2)
            }
            frontier = neighbours & unvisited
    return pd.DataFrame(labelled, columns=[*CELL_KEYS, "zone_x", "zone_y"])
