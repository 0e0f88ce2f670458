"""Geospatial bounding boxes, great-circle distances and grid indexing."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, greatest, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        """Return a SQL predicate: false if a coordinate is outside, even if the other is null."""
        return (
            f"({latitude} >= {self.south} AND {latitude} <= {self.north}"
            f" AND {longitude} >= {self.west} AND {longitude} <= {self.east})"
        )


# California with a margin, tighter California bounds, and the full valid coordinate range.
REGION_BOUNDS = BoundingBox(south=30, north=43, west=-125, east=-114)
STATE_BOUNDS = BoundingBox(south=30, north=42.5, west=-124.5, east=-114)
GLOBAL_BOUNDS = BoundingBox(south=-90, north=90, west=-180, east=180)


def haversine_distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance in metres between two points."""
    return _haversine_m(
        latitude_b - latitude_a, longitude_b - longitude_a, latitude_a, latitude_b
    )


def min_distance_to_box_m(
    latitude: Column,
    longitude: Column,
    south: Column,
    north: Column,
    west: Column,
    east: Column,
) -> Column:
    """Return a lower bound on the distance in metres from a point to a bounding box."""
    delta_lat = greatest(south - latitude, latitude - north, lit(0.0))
    delta_lon = greatest(west - longitude, longitude - east, lit(0.0))
    return _haversine_m(delta_lat, delta_lon, latitude, greatest(-south, north))


def _haversine_m(
    delta_lat: Column, delta_lon: Column, latitude_a: Column, latitude_b: Column
) -> Column:
    cos_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    haversine = (
        sin(radians(delta_lat) / 2) ** 2
        + cos_product * sin(radians(delta_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))


@dataclass(frozen=True)
class HierarchicalGrid:
    """A multi-resolution grid over an area that excludes the poles and the antimeridian.

    Cell height is ``top_cell_m`` at level 0 and halves at each subsequent level. Cells are always
    at least as wide as they are high.
    """

    area: BoundingBox
    top_cell_m: float

    def degrees_north(self, metres: Column) -> Column:
        return metres / METRES_PER_DEGREE

    def degrees_east(self, metres: Column) -> Column:
        """Return the degrees of longitude needed to span ``metres`` anywhere in the area."""
        return metres / (METRES_PER_DEGREE * self._shortest_parallel)

    def row(self, latitude: Column, level: int) -> Column:
        """Return the grid row index of a latitude at ``level``."""
        return floor(latitude / self.degrees_north(lit(self.top_cell_m)) * 2**level)

    def column(self, longitude: Column, level: int) -> Column:
        """Return the grid column index of a longitude at ``level``."""
        return floor(longitude / self.degrees_east(lit(self.top_cell_m)) * 2**level)

    @property
    def _shortest_parallel(self) -> float:
        return math.cos(math.radians(max(abs(self.area.south), abs(self.area.north))))
