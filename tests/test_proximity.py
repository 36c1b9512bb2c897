"""Test spatial operators against a brute-force comparison of all point-centre pairs."""

import math
import random

import pytest

from heatrank.functions.geometry import EARTH_RADIUS_KM, POINT_COORDS
from heatrank.operators.nearest import nearest_points
from heatrank.operators.proximity import join_in_box, join_in_radius
from heatrank.operators.smoothing import Kernel, Neighbourhoods
from heatrank.plans.assignment_sql import BOX_DISTANCE, BOX_PAIRS
from heatrank.plans.geography import one_station_per_town
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_dataset,
)

POINTS_SCHEMA = "point int, latitude double, longitude double"
CENTRES_SCHEMA = "centre int, lat double, lon double"


def distance_km(origin, destination):
    """Compute great-circle distance from unit vectors, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    a = to_unit_vector(*origin)
    b = to_unit_vector(*destination)
    return (
        2 * EARTH_RADIUS_KM * math.atan2(math.dist(a, b), math.dist(a, [-x for x in b]))
    )


def generate_edge_case_positions(rng, count):
    """Generate (id, lat, lon) rows near both poles, across the date line and around the origin."""

    def jitter(value):
        return value + rng.uniform(-0.06, 0.06)

    samplers = [
        lambda: (min(jitter(89.96), 90.0), rng.uniform(-180, 180)),
        lambda: (max(jitter(-89.96), -90.0), rng.uniform(-180, 180)),
        lambda: (jitter(60), (jitter(180) + 180) % 360 - 180),
        lambda: (jitter(0), jitter(0)),
    ]
    return [(point_id, *rng.choice(samplers)()) for point_id in range(count)]


def test_box_join_on_cell_edges_and_negative_coordinates(spark):
    grid = [(lat * 0.025, lon * 0.05) for lat in range(-8, 9) for lon in range(-8, 9)]
    points = [(point_id, *position) for point_id, position in enumerate(grid)]
    centres = points[::3]
    expected = [
        (point, centre)
        for point, latitude, longitude in points
        for centre, lat, lon in centres
        if lat - 0.05 <= latitude <= lat + 0.05 and lon - 0.1 <= longitude <= lon + 0.1
    ]
    pairs = join_in_box(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, CENTRES_SCHEMA, centres),
        (0.05, 0.1),
    )
    assert_same_rows(pairs.select("point", "centre"), expected)


@pytest.mark.parametrize("radius", [5.0, 12_000.0])
def test_radius_join_at_poles_and_date_line(spark, radius):
    rng = random.Random(2)
    points = generate_edge_case_positions(rng, 200)
    centres = generate_edge_case_positions(rng, 40)
    pairs = [(p[0], c[0], distance_km(p[1:], c[1:])) for p in points for c in centres]
    result = join_in_radius(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, CENTRES_SCHEMA, centres),
        radius,
    )
    assert_same_rows(
        result.select("point", "centre", "distance_km"),
        [p for p in pairs if p[2] <= radius],
    )


def test_neighbour_sums_exclude_self_and_points_outside_radius(spark):
    kernel = Kernel("near", radius_km=20.0, level=18)
    rows = [
        (1, 50.0, 8.0, 1.0),
        (2, 50.0, 8.0, 2.0),
        (3, 50.09, 8.0, 40.0),
        (4, 51.0, 8.0, 8.0),
    ]
    sites = frame(
        spark, f"{POINTS_SCHEMA}, value double", [*rows, (5, None, None, 9.0)]
    )
    sites = sites.select("point", "value", kernel.cell_at(POINT_COORDS))
    neighbourhoods = Neighbourhoods(kernel, sites, sites)
    neighbour_sums = neighbourhoods.without_own(
        neighbourhoods.with_sums(sites, sites, "value"), "value"
    )
    # Point 3 is 10 km (half the radius) from the first two, which gives it a weight of 0.25.
    expected = [(1, 12, 1.25), (2, 11, 1.25), (3, 0.75, 0.5), (4, 0, 0), (5, 0, 0)]
    actual = collect_sorted_rows(
        neighbour_sums.select("point", kernel.total, kernel.support)
    )
    assert actual == [pytest.approx(row, rel=0.02) for row in expected]


def find_nearest_brute_force(points, centres, k):
    for centre, *position in centres:
        ranked = sorted(
            (round(1000 * distance_km(p[1:], position)), p[0]) for p in points
        )
        for rank, (distance_m, point) in enumerate(ranked[:k], 1):
            yield centre, rank, point, distance_m


def test_nearest_points_in_dense_and_sparse_regions(spark):
    rng = random.Random(3)
    dense_points = [
        (1000 + n, 50 + rng.gauss(0, 2e-4), 8 + rng.gauss(0, 2e-4)) for n in range(600)
    ]
    colocated_points = [(3000 - n, -20.0, 30.0) for n in range(200)]
    points = generate_edge_case_positions(rng, 100) + dense_points + colocated_points
    random_centres = [
        (100 + n, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(40)
    ]
    centres = (
        generate_edge_case_positions(rng, 20)
        + random_centres
        + dense_points[:5]
        + colocated_points[:2]
    )
    result = nearest_points(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, CENTRES_SCHEMA, centres),
        "point",
        3,
    )
    assert_same_rows(
        result.select("centre", "rank", "point", "distance_m"),
        find_nearest_brute_force(points, centres, 3),
    )


@pytest.mark.parametrize("points", [[], [(1, -50.0, -170.0), (2, 10.0, 10.0)]])
def test_nearest_points_with_fewer_than_k_candidates(spark, points):
    centres = [(1, 52.0, 13.0)]
    result = nearest_points(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, CENTRES_SCHEMA, centres),
        "point",
        3,
    )
    assert_same_rows(
        result.select("centre", "rank", "point", "distance_m"),
        find_nearest_brute_force(points, centres, 3),
    )


def match_pairs_greedily(data_dir):
    sql = f"WITH {BOX_PAIRS} SELECT {BOX_DISTANCE}, place_id, station_id, name FROM box_pairs"
    matched_ids = set()
    for _, place_id, station_id, name in collect_sorted_rows(run_sql(sql, data_dir)):
        if matched_ids.isdisjoint({place_id, station_id}):
            matched_ids |= {place_id, station_id}
            yield place_id, name, station_id


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_one_station_per_town_equals_sequential_greedy_matching(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        one_station_per_town(spark, data_dir), match_pairs_greedily(data_dir)
    )


def test_one_station_per_town_with_duplicate_coordinates_and_distance_ties(
    spark, tmp_path
):
    rng = random.Random(4)

    def sample_position():
        return 50 + rng.randrange(4) / 32, 8 + rng.randrange(6) / 16

    data_dir = write_dataset(
        tmp_path,
        gazetteer=[(n, "Twin", *sample_position(), "Stadt") for n in range(40)],
        station_list=[(f"S{n}", *sample_position()) for n in range(40)],
    )
    assert_same_rows(
        one_station_per_town(spark, data_dir), match_pairs_greedily(data_dir)
    )


def test_large_colocated_groups_are_matched_in_id_order(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        gazetteer=[(n, None, 0.0, 0.0, "Stadt") for n in range(30_000)],
        station_list=[
            ("nearer", 0.0, 0.01),
            *((f"S{n:05}", 0.0, 0.02) for n in range(20_000)),
        ],
    )
    expected = [
        (0, None, "nearer"),
        *((n + 1, None, f"S{n:05}") for n in range(20_000)),
    ]
    assert_same_rows(one_station_per_town(spark, data_dir), expected)


def test_matching_resolves_long_dependency_chain(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        gazetteer=[(n, None, 50.0, n / 8, "Stadt") for n in range(1000)],
        station_list=[(f"S{n:03}", 50.0, n / 8 + 1 / 16) for n in range(1000)],
    )
    expected = [(n, None, f"S{n:03}") for n in range(1000)]
    assert_same_rows(one_station_per_town(spark, data_dir), expected)


def test_matching_partitions_disjoint_chains_by_component(spark, tmp_path):
    positions = [
        (chain * 100 + n, 10.0 + chain, n / 8) for chain in range(30) for n in range(40)
    ]
    data_dir = write_dataset(
        tmp_path,
        gazetteer=[
            (place_id, None, lat, lon, "Stadt") for place_id, lat, lon in positions
        ],
        station_list=[
            (f"S{place_id:04}", lat, lon + 1 / 16) for place_id, lat, lon in positions
        ],
    )
    result = one_station_per_town(spark, data_dir)
    assert "hashpartitioning(component" in get_physical_plan(result)
    assert "SinglePartition" not in get_physical_plan(result)
    assert_same_rows(result, match_pairs_greedily(data_dir))


def test_matching_breaks_ties_by_id_across_equidistant_station_groups(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        gazetteer=[(n, None, 0.0, 0.0, "Stadt") for n in range(20_000)],
        station_list=[(f"S{n:05}", 0.0, (-1) ** n / 32) for n in range(30_000)],
    )
    expected = [(n, None, f"S{n:05}") for n in range(20_000)]
    assert_same_rows(one_station_per_town(spark, data_dir), expected)
