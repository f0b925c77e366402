"""Bounding boxes, distances and map grids. Unless noted, inputs are ``longitude`` and ``latitude`` in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METERS = 6_371_000.0

# Planar approximation of the service area, used for track geometry.
METERS_PER_DEGREE_EAST = 78_000.0
METERS_PER_DEGREE_NORTH = 111_000.0

# Grid cells are about 200 metres square in the service area.
CELLS_PER_DEGREE_EAST = 400
CELLS_PER_DEGREE_NORTH = 500
CELL_KEYS = ("cell_x", "cell_y")


@dataclass(frozen=True)
class Area:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self) -> Column:
        """Return whether a row is inside the box. Simple comparisons allow Parquet predicate pushdown."""
        return F.col("longitude").between(self.west, self.east) & F.col(
            "latitude"
        ).between(self.south, self.north)


def distance_meters_from(point_col: str) -> Column:
    """Return the great-circle distance between a row's position and the one in the struct column ``point_col``."""
    lat = F.radians("latitude")
    other_lat = F.radians(f"{point_col}.latitude")
    sin_half_dlat = F.sin((lat - other_lat) / 2)
    sin_half_dlon = F.sin(
        F.radians(F.col("longitude") - F.col(f"{point_col}.longitude")) / 2
    )
    haversine = F.pow(sin_half_dlat, 2) + F.cos(lat) * F.cos(other_lat) * F.pow(
        sin_half_dlon, 2
    )
    distance = 2 * EARTH_RADIUS_METERS * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(F.col(point_col).isNotNull(), distance)


def cell_columns() -> dict[str, Column]:
    """Return ``cell_x`` and ``cell_y`` of the grid cell containing a row's position."""
    return {
        "cell_x": F.floor(F.col("longitude") * CELLS_PER_DEGREE_EAST),
        "cell_y": F.floor(F.col("latitude") * CELLS_PER_DEGREE_NORTH),
    }


def plane_columns() -> dict[str, Column]:
    """Project a row's position to approximate planar ``x`` and ``y`` coordinates, in metres."""
    return {
        "x": F.col("longitude") * METERS_PER_DEGREE_EAST,
        "y": F.col("latitude") * METERS_PER_DEGREE_NORTH,
    }


def tile_columns(zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing a row's position."""
    latitude = F.radians("latitude")
    mercator_y = F.log(F.tan(latitude) + 1 / F.cos(latitude))
    return {
        "tile_x": F.floor((F.col("longitude") + 180) / 360 * 2**zoom),
        "tile_y": F.floor((1 - mercator_y / math.pi) / 2 * 2**zoom),
    }
