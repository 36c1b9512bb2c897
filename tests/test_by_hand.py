"""Test reports on a small synthetic set of towns against hand-calculated results."""

from datetime import date, datetime
from functools import partial

from heatrank.jobs.corrections import rank_after_fixes
from heatrank.models.city_climate import city_median_polish
from heatrank.plans.extremes import heat_spells
from heatrank.plans.geography import town_coverage
from heatrank.plans.quality import suspect_readings
from heatrank.plans.rank_history import decile_transitions
from heatrank.plans.surroundings import estimate_unmeasured_towns, urban_rural_gap
from tests.support import assert_same_rows, write_dataset

january_date = partial(date, 2021, 1)

# Three towns 71 km apart, each with a station of the same name at its centre.
TOWNS = [
    (place_id, name, 50.0, float(place_id), "Stadt")
    for place_id, name in enumerate("ABC", 1)
]
STATIONS = [(name, lat, lon) for _, name, lat, lon, _ in TOWNS]


def make_daily_highs(start_date=january_date(1), **values_by_station):
    """Build TMAX observations for each station on consecutive days from ``start_date``."""
    return [
        (
            station,
            start_date.replace(day=start_date.day + offset),
            "TMAX",
            value,
            *[None] * 4,
            start_date,
        )
        for station, series in values_by_station.items()
        for offset, value in enumerate(series)
    ]


def write_country_dataset(data_dir, observations, towns=(), stations=(), **tables):
    location_tables = {
        "gazetteer": [*TOWNS, *towns],
        "station_list": [*STATIONS, *stations],
    }
    return write_dataset(
        data_dir, observations=observations, **location_tables, **tables
    )


def test_heat_spell_ends_on_non_hot_or_null_day(spark, tmp_path):
    data_dir = write_country_dataset(
        tmp_path, make_daily_highs(A=[30, 45, 29, 31, None, 50], B=[0] * 6, C=[0] * 6)
    )
    spells = [(1, 2, 2, 45.0), (4, 4, 1, 31.0), (6, 6, 1, 50.0)]
    expected = [
        ("A", january_date(start), january_date(end), *rest)
        for start, end, *rest in spells
    ]
    assert_same_rows(heat_spells(spark, data_dir), expected)


def test_flags_readings_over_ten_mads_from_station_median(spark, tmp_path):
    # The baseline is 100. A's anomalies have median 20 and absolute deviations 2, 0, 0, 20 and 21.
    data_dir = write_country_dataset(
        tmp_path,
        make_daily_highs(A=[118, 120, 120, 100, 141], B=[100] * 5, C=[100] * 5),
    )
    assert_same_rows(
        suspect_readings(spark, data_dir),
        [("A", january_date(5), 141, 41.0, 20.0, 2.0)],
    )


def test_urban_rural_gap_uses_median_of_nearby_rural_stations(spark, tmp_path):
    # The gaps are 50 - 15 and 40 - 20. The third day has no rural readings within 25 km.
    rural_stations = [("north", 50.1, 1.0), ("south", 49.8, 1.0), ("far", 50.3, 1.0)]
    observations = make_daily_highs(
        A=[50, 40, 90], north=[10, 20], south=[20], far=[0, 0, 0], B=[1]
    )
    data_dir = write_country_dataset(tmp_path, observations, stations=rural_stations)
    assert_same_rows(urban_rural_gap(spark, data_dir), [(1, 2, 27.5, 1)])


def test_town_estimates_use_inverse_square_distance_weights(spark, tmp_path):
    town = (4, "D", 50.1, 1.0, "Stadt")
    far_station = ("beyond", 50.3, 1.0)
    data_dir = write_country_dataset(
        tmp_path,
        make_daily_highs(A=[100], beyond=[200, 70], B=[0]),
        [town],
        [far_station],
    )
    expected = [
        (4, january_date(1), 2, (4 * 100 + 200) / 5),
        (4, january_date(2), 1, 70.0),
    ]
    assert_same_rows(estimate_unmeasured_towns(spark, data_dir), expected)


def test_decile_transitions_include_cities_dropped_from_ranking(spark, tmp_path):
    prior_year_rows = make_daily_highs(date(2020, 1, 1), A=[50], B=[0], C=[0])
    data_dir = write_country_dataset(
        tmp_path, prior_year_rows + make_daily_highs(A=[0], B=[60])
    )
    expected = [(9, 0, 1, 1.0), (0, 9, 1, 0.5), (0, -1, 1, 0.5)]
    assert_same_rows(decile_transitions(spark, data_dir), expected)


def test_correction_shifts_baseline_and_reranks_other_city(spark, tmp_path):
    # Correcting B raises the baseline from 0 to 30, so A no longer exceeds it by 30.
    fixes = [(1, "update", "B", january_date(1), "TMAX", 60, datetime(2021, 2, 1))]
    data_dir = write_country_dataset(
        tmp_path, make_daily_highs(A=[30], B=[0], C=[0]), observation_fixes=fixes
    )
    result = rank_after_fixes(spark, data_dir).drop("percentile")
    assert_same_rows(result, [("A", 1, 9, 0, 0), ("B", 0, 0, 1, 9), ("C", 0, 0, 0, 0)])


def test_median_polish_recovers_additive_effects_despite_outlier(spark, tmp_path):
    observations = make_daily_highs(
        A=[120, 220, 900], B=[100, 200, 300], C=[90, 190, 290]
    )
    expected = [("A", 3, 20.0), ("B", 3, 0.0), ("C", 3, -10.0)]
    assert_same_rows(
        city_median_polish(spark, write_country_dataset(tmp_path, observations)),
        expected,
    )


def test_town_coverage_reports_each_unmeasured_reason(spark, tmp_path):
    extra_towns = [(4, "D", 50.0, 1.05), (5, "E", 0.0, 0.0), (6, "F", None, 0.0)]
    data_dir = write_country_dataset(
        tmp_path,
        make_daily_highs(A=[1, 2], B=[None]),
        [(*town, "Stadt") for town in extra_towns],
    )
    expected = [
        ("A", 1, 1, 2, "measured"),
        ("B", 1, 1, 0, "no_values"),
        ("C", 1, 1, 0, "no_values"),
        ("D", 1, 0, 0, "lost_to_neighbour"),
        ("E", 0, 0, 0, "no_station"),
        ("F", 0, 0, 0, "no_coordinates"),
    ]
    assert_same_rows(town_coverage(spark, data_dir).drop("place_id"), expected)
