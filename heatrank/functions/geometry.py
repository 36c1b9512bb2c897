"""Geospatial expressions for coordinates in degrees on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    degrees,
    floor,
    hypot,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


class CoordinateColumns(NamedTuple):
    """The names of a latitude and a longitude column."""

    lat: str
    lon: str

    def is_finite(self) -> Column:
        """Check whether both coordinates are finite, regardless of range. Never returns null."""
        finite = (F.abs(self.lat) < math.inf) & (F.abs(self.lon) < math.inf)
        return coalesce(finite, lit(False))

    def is_on_globe(self) -> Column:
        """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
        return col(self.lat).between(-90, 90) & col(self.lon).between(-180, 180)

    def in_space(self) -> list[Column]:
        """Convert to Earth-centred x, y, z in km, avoiding pole and antimeridian edge cases."""
        lat = radians(self.lat)
        lon = radians(self.lon)
        unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
        return [component * EARTH_RADIUS_KM for component in unit_vector]


# By convention, points are the candidates in a spatial search and centres are the query locations.
POINT_COORDS = CoordinateColumns("latitude", "longitude")
CENTRE = CoordinateColumns("lat", "lon")

# Octree grid: the level 0 cube contains the globe, and each level halves the edge length.
ROOT_CUBE_KM = 16384.0
FINEST_CUBE_LEVEL = 21


def cube_id(position: list[Column], level: int) -> Column:
    """Return the id of the cube at ``level`` that contains a Cartesian position."""
    edge_km = ROOT_CUBE_KM / 2**level
    x, y, z = (
        floor((component + ROOT_CUBE_KM / 2) / edge_km) for component in position
    )
    return shiftleft(x, 2 * level) + shiftleft(y, level) + z


def cube_centre(cube: Column, level: int) -> list[Column]:
    """Return the Cartesian coordinates of a cube's centre."""
    edge_km = ROOT_CUBE_KM / 2**level
    indexes = (shiftright(cube, shift * level) % 2**level for shift in (2, 1, 0))
    return [(index + 0.5) * edge_km - ROOT_CUBE_KM / 2 for index in indexes]


def cube_centre_coords(
    cube: Column, level: int, output_cols: CoordinateColumns
) -> list[Column]:
    """Return the latitude and longitude of a cube's centre projected onto the sphere."""
    x, y, z = cube_centre(cube, level)
    return [
        degrees(atan2(z, hypot(x, y))).alias(output_cols.lat),
        degrees(atan2(y, x)).alias(output_cols.lon),
    ]


def great_circle_km(first: CoordinateColumns, second: CoordinateColumns) -> Column:
    """Return the haversine distance in km, which is exactly 0 for equal coordinates."""
    lat_term = sin(radians(col(first.lat) - col(second.lat)) / 2)
    lon_term = sin(radians(col(first.lon) - col(second.lon)) / 2)
    cos_lat_product = cos(radians(first.lat)) * cos(radians(second.lat))
    haversine = lat_term * lat_term + cos_lat_product * lon_term * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def km_to_rounded_metres(km: Column) -> Column:
    """Convert a distance in km to the nearest whole metre."""
    return floor(km * 1000 + 0.5)


def box_distance(
    first: CoordinateColumns, second: CoordinateColumns, box: tuple[float, float]
) -> Column:
    """Return the squared distance in degrees, scaling latitude so that ``box`` is square."""
    delta_lat = col(first.lat) - col(second.lat)
    delta_lon = col(first.lon) - col(second.lon)
    return (box[1] / box[0]) ** 2 * delta_lat * delta_lat + delta_lon * delta_lon
