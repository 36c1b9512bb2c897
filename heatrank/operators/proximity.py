"""Spatial joins of points to nearby centres, implemented as equi-joins on grid cells.

Each point maps to one cell and each centre is replicated to the few cells its search area overlaps,
so only nearby pairs are generated, each exactly once. An exact filter then removes false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from heatrank.functions.geometry import (
    CENTRE,
    POINT_COORDS,
    CoordinateColumns,
    great_circle_km,
)
from heatrank.operators.lookup import join_lookup

# Pads the search radius so that floating-point error cannot drop a pair on the boundary.
RADIUS_TOLERANCE_KM = 1e-6


def join_in_box(
    points: DataFrame,
    centres: DataFrame,
    box: tuple[float, float],
    point_coords: CoordinateColumns = POINT_COORDS,
    centre_coords: CoordinateColumns = CENTRE,
) -> DataFrame:
    """Join each point to the centres within ``box`` degrees of latitude and longitude.

    Bounds are inclusive and boxes do not wrap at the date line. Null, infinite and NaN coordinates
    never match.
    """
    pairs = _join_on_cells(
        points.filter(point_coords.is_finite()),
        [col(name) for name in point_coords],
        centres.filter(centre_coords.is_finite()),
        [col(name) for name in centre_coords],
        box,
    )
    for point_col, centre_col, max_offset in zip(
        point_coords, centre_coords, box, strict=True
    ):
        pairs = pairs.filter(
            col(point_col).between(
                col(centre_col) - max_offset, col(centre_col) + max_offset
            )
        )
    return pairs


def join_in_radius(
    points: DataFrame,
    centres: DataFrame,
    radius_km: float,
    point_coords: CoordinateColumns = POINT_COORDS,
    centre_coords: CoordinateColumns = CENTRE,
) -> DataFrame:
    """Join each point to the centres at most ``radius_km`` away, adding ``distance_km``.

    The cells form a 3D Cartesian grid. A chord is never longer than its arc, so no pair is missed,
    even at the poles or across the date line. Invalid coordinates never match.
    """
    pairs = _join_on_cells(
        points.filter(point_coords.is_on_globe()),
        point_coords.in_space(),
        centres.filter(centre_coords.is_on_globe()),
        centre_coords.in_space(),
        [radius_km + RADIUS_TOLERANCE_KM] * 3,
    )
    pairs_with_distance = pairs.withColumn(
        "distance_km", great_circle_km(point_coords, centre_coords)
    )
    return pairs_with_distance.filter(col("distance_km") <= radius_km)


def _join_on_cells(
    points: DataFrame,
    point_axes: Sequence[Column],
    centres: DataFrame,
    centre_axes: Sequence[Column],
    max_offsets: Sequence[float],
) -> DataFrame:
    """Return candidate pairs: a superset of those within ``max_offsets`` on every axis."""
    if min(max_offsets) <= 0:
        raise ValueError("the reach of a proximity join must be positive")
    cell_cols = [f"_cell{axis}" for axis in range(len(max_offsets))]
    for cell_col, point_axis, centre_axis, max_offset in zip(
        cell_cols, point_axes, centre_axes, max_offsets, strict=True
    ):
        width = 2 * max_offset
        overlapping_cells = sequence(
            floor((centre_axis - max_offset) / width),
            floor((centre_axis + max_offset) / width),
        )
        points = points.withColumn(cell_col, floor(point_axis / width))
        centres = centres.withColumn(cell_col, explode(overlapping_cells))
    return join_lookup(points, centres, cell_cols).drop(*cell_cols)
