"""Exact k-nearest-neighbour search on the globe, with no distance limit.

The search traverses a hierarchical grid of cubes. Each level has a point count and a bounding box
per cube, so a cube is pruned when its minimum distance from a centre exceeds the upper bound on the
distance to the k-th neighbour. Each centre is therefore compared with only a few cubes per level
and a few points at the end, in dense and sparse regions alike.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt, when

from heatrank.functions.geometry import (
    CENTRE,
    FINEST_CUBE_LEVEL,
    POINT_COORDS,
    CoordinateColumns,
    cube_id,
    great_circle_km,
    km_to_rounded_metres,
)
from heatrank.operators.lookup import join_lookup
from heatrank.operators.relational import top_n_per_key
from heatrank.storage import materialize, materialize_with_metric

AXIS_COLUMNS = ("_x", "_y", "_z")
LEVELS_PER_STEP = 3

# The traversal stops once no candidate cube contains more points than this.
LEAF_POINTS = 64

# Distances are compared in whole metres, so a slightly farther point can still win a tie.
TIE_TOLERANCE_KM = 0.002


def nearest_points(
    points: DataFrame,
    centres: DataFrame,
    point_id: str,
    k: int,
    point_coords: CoordinateColumns = POINT_COORDS,
    centre_coords: CoordinateColumns = CENTRE,
) -> DataFrame:
    """Join each centre to its ``k`` nearest points, adding ``point_id``, ``distance_m``, ``rank``.

    Ties in whole metres are broken by the lowest id. Rows with invalid coordinates are dropped.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    centres = centres.filter(centre_coords.is_on_globe())
    points = points.filter(point_coords.is_on_globe()).select(point_id, *point_coords)
    # Only the k lowest ids at a position can be selected, and co-located centres share a result.
    points = top_n_per_key(points, point_coords, [point_id], k).drop("rank")
    points = materialize(_with_cartesian_coordinates(points, point_coords))
    frontier = _with_cartesian_coordinates(
        centres.select(*centre_coords).distinct(), centre_coords
    ).withColumn("_cube", _cube_id_at_level(0))

    for level in range(LEVELS_PER_STEP, FINEST_CUBE_LEVEL + 1, LEVELS_PER_STEP):
        child_cubes = join_lookup(frontier, _cube_summaries(points, level), ["_cube"])
        candidate_cubes, max_cube_points = materialize_with_metric(
            _prune_candidates(child_cubes, centre_coords, k), F.max("_points")
        )
        frontier = candidate_cubes.drop("_points")
        if (max_cube_points or 0) <= LEAF_POINTS:
            break

    leaves = points.select(
        point_id, *point_coords, _cube_id_at_level(level).alias("_cube")
    )
    candidates = join_lookup(frontier, leaves, ["_cube"]).select(
        *centre_coords,
        point_id,
        km_to_rounded_metres(great_circle_km(point_coords, centre_coords)).alias(
            "distance_m"
        ),
    )
    nearest = top_n_per_key(candidates, centre_coords, ["distance_m", point_id], k)
    return join_lookup(centres, nearest, centre_coords)


def _with_cartesian_coordinates(df: DataFrame, coords: CoordinateColumns) -> DataFrame:
    return df.withColumns(dict(zip(AXIS_COLUMNS, coords.in_space(), strict=True)))


def _cube_id_at_level(level: int) -> Column:
    return cube_id([col(axis) for axis in AXIS_COLUMNS], level)


def _cube_summaries(points: DataFrame, level: int) -> DataFrame:
    """Return the parent cube, point count and bounding box of each non-empty cube at ``level``."""
    parent_cube = _cube_id_at_level(level - LEVELS_PER_STEP)
    return points.groupBy(
        parent_cube.alias("_cube"), _cube_id_at_level(level).alias("_inner")
    ).agg(
        count(lit(1)).alias("_points"),
        *(F.min(axis).alias(f"{axis}_low") for axis in AXIS_COLUMNS),
        *(F.max(axis).alias(f"{axis}_high") for axis in AXIS_COLUMNS),
    )


def _prune_candidates(
    pairs: DataFrame, centre_coords: CoordinateColumns, k: int
) -> DataFrame:
    """Keep the child cubes that may contain one of each centre's ``k`` nearest points."""
    low_offsets = [col(f"{axis}_low") - col(axis) for axis in AXIS_COLUMNS]
    high_offsets = [col(f"{axis}_high") - col(axis) for axis in AXIS_COLUMNS]
    offsets = list(zip(low_offsets, high_offsets, strict=True))
    distance_bounds = pairs.select(
        *centre_coords,
        *AXIS_COLUMNS,
        col("_inner").alias("_cube"),
        "_points",
        _euclidean_norm(
            [greatest(low, -high, lit(0.0)) for low, high in offsets]
        ).alias("_near"),
        _euclidean_norm([greatest(-low, high) for low, high in offsets]).alias("_far"),
    )
    centre_window = Window.partitionBy(*centre_coords)
    has_k_points = F.sum("_points").over(centre_window.orderBy("_far")) >= k
    return (
        distance_bounds.withColumn("_reach", when(has_k_points, col("_far")))
        .withColumn("_reach", F.min("_reach").over(centre_window))
        .filter(
            col("_reach").isNull() | (col("_near") <= col("_reach") + TIE_TOLERANCE_KM)
        )
        .drop("_near", "_far", "_reach")
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
