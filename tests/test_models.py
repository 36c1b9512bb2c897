"""Test models for holdout accuracy, data leakage and recovery of known synthetic effects."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from heatrank.functions.geometry import POINT_COORDS
from heatrank.models import city_climate, forecast, homogenization, imputation, surface
from heatrank.models.city_climate_sql import QUARTERLY_PROFILES
from heatrank.operators.learning import fit_clusters
from heatrank.plans.daily_sql import HOT_DAY_FLAGS
from heatrank.plans.readings_sql import IS_USABLE, READINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
)

VALUES_SCHEMA = "station_id string, obs_date date, value double"
STATIONS_SCHEMA = (
    "station_id string, latitude double, longitude double, elevation double"
)
NEW_YEAR = date(2021, 1, 1)


def generate_weather_data(stations, days, spread_degrees):
    """Generate synthetic stations and their readings.

    Readings combine seasonality, daily variation with a latitude gradient, a lapse rate and noise.
    """
    rng = np.random.default_rng(5)
    lat_offsets, lon_offsets = rng.uniform(0, spread_degrees, (2, stations))
    elevations = rng.uniform(0, 1200, stations)
    sites = [
        (f"S{n}", 50 + lat_offsets[n], 8 + lon_offsets[n], elevations[n])
        for n in range(stations)
    ]
    readings = []
    for offset in range(days):
        base_temp = 150 + 100 * math.sin(offset / 58) + rng.normal(0, 30)
        station_temps = base_temp + rng.normal(0, 30) * lat_offsets - 0.05 * elevations
        noisy_temps = station_temps + rng.normal(0, 5, stations)
        readings += [
            (f"S{n}", NEW_YEAR + timedelta(offset), noisy_temps[n])
            for n in range(stations)
        ]
    return sites, readings


def test_clusters_are_non_empty_converged_and_deterministic(spark, sample_dir):
    result = city_climate.city_climate_clusters(spark, sample_dir)
    assert_matches_sql(result.drop("cluster_id"), QUARTERLY_PROFILES, sample_dir)
    rows = collect_sorted_rows(result)
    profiles = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()

    refit_cluster_id = fit_clusters(
        result.repartition(3), list(city_climate.QUARTERS), 5
    )
    assert (
        collect_sorted_rows(result.withColumn("cluster_id", refit_cluster_id)) == rows
    )


@pytest.mark.parametrize("rare", [[], [1.0, 2.0], [0.5, 1.0, 1.5, 9000.0]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, rare):
    points = frame(spark, "x double", [(x,) for x in [0.0] * 500 + rare])
    labelled = points.select(fit_clusters(points, ["x"], 5), "x").distinct()
    assert_same_rows(labelled, enumerate([0.0, *rare]))


def test_forecast_brier_score_beats_base_rate(spark, sample_dir):
    flags = {
        row[:2]: row[4]
        for row in collect_sorted_rows(run_sql(HOT_DAY_FLAGS, sample_dir))
    }
    examples = [
        (name, day, is_hot)
        for (name, day), is_hot in flags.items()
        if None not in (is_hot, flags.get((name, day - timedelta(1))))
    ]
    rows = collect_sorted_rows(forecast.hot_day_forecast(spark, sample_dir))
    assert [row[:3] for row in rows] == [
        example for example in examples if example[1] >= NEW_YEAR
    ]
    base_rate = np.mean([is_hot for _, day, is_hot in examples if day < NEW_YEAR])
    actual, probability = np.array([row[2:] for row in rows]).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean((probability - actual) ** 2) <= 0.8 * np.mean(
        (base_rate - actual) ** 2
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, awkward_dir):
    days = spark.createDataFrame(run_sql(HOT_DAY_FLAGS, awkward_dir))
    cutoff = date(2021, 2, 28)
    is_perturbed = col("obs_date") >= cutoff
    perturbed_days = days.withColumns(
        {
            "is_hot": when(is_perturbed, 1 - col("is_hot")).otherwise(col("is_hot")),
            "city_median": col("city_median") + when(is_perturbed, 55).otherwise(0),
        }
    )

    def forecast_through_cutoff(city_days):
        forecasts = forecast.forecast_hot_days(city_days, NEW_YEAR)
        return forecasts.filter(col("obs_date") <= cutoff).drop("is_hot")

    assert_same_rows(
        forecast_through_cutoff(perturbed_days),
        collect_sorted_rows(forecast_through_cutoff(days)),
    )


@pytest.mark.parametrize(("first_offset", "expected"), [(0, 0.5), (-5, 0.0)])
def test_forecast_with_empty_or_all_negative_training_data(
    spark, first_offset, expected
):
    rows = [
        ("A", NEW_YEAR + timedelta(n), 10.0, 10.0, 0) for n in range(first_offset, 3)
    ]
    schema = (
        "name string, obs_date date, city_median double, baseline double, is_hot int"
    )
    result = forecast.forecast_hot_days(frame(spark, schema, rows), NEW_YEAR)
    assert collect_sorted_rows(result.select("probability").distinct()) == [(expected,)]


@pytest.mark.parametrize(
    ("dataset", "gain"), [("sample_dir", 0.8), ("awkward_dir", 1.0)]
)
def test_imputation_fills_every_gap_and_beats_daily_median(
    spark, request, dataset, gain
):
    data_dir = request.getfixturevalue(dataset)
    sql = f"""
        WITH {READINGS},
        known AS (
            SELECT station_id, obs_date, median(value::DOUBLE) AS actual,
                   row_number() OVER (PARTITION BY station_id ORDER BY obs_date) % 10 = 0 AS hidden
            FROM readings WHERE {IS_USABLE} GROUP BY station_id, obs_date
        ),
        calendar AS (
            SELECT station_id,
                   unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE
                       AS obs_date
            FROM known GROUP BY station_id
        ),
        medians AS (SELECT obs_date, median(actual) AS usual FROM known WHERE NOT hidden GROUP BY 1)
        SELECT station_id, obs_date, actual, usual
        FROM calendar LEFT JOIN known USING (station_id, obs_date)
        LEFT JOIN medians USING (obs_date) WHERE hidden IS NOT FALSE"""
    expected = collect_sorted_rows(run_sql(sql, data_dir))
    rows = collect_sorted_rows(imputation.impute_missing_readings(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]

    actual, estimate = np.array([row[2:] for row in rows], float).T
    baseline_error = np.abs(np.array([row[3] for row in expected], float) - actual)
    assert np.isfinite(estimate).all()
    eval_mask = np.isfinite(baseline_error)
    assert (
        np.abs(estimate - actual)[eval_mask].mean()
        <= gain * baseline_error[eval_mask].mean()
    )


def test_holdout_values_do_not_leak_into_estimates(spark):
    sites, readings = generate_weather_data(stations=6, days=30, spread_degrees=0.1)
    perturbed_readings = [
        (s, day, v + 500 * ((day - NEW_YEAR).days % 10 == 9)) for s, day, v in readings
    ]

    def compute_estimates(rows):
        readings_df = frame(spark, VALUES_SCHEMA, rows)
        stations = frame(spark, STATIONS_SCHEMA, sites)
        return imputation.impute(readings_df, stations, hold_out_every=10).drop(
            "actual"
        )

    assert_same_rows(
        compute_estimates(perturbed_readings),
        collect_sorted_rows(compute_estimates(readings)),
    )


def test_surface_predicts_holdout_stations_with_calibrated_uncertainty(spark):
    sites, readings = generate_weather_data(stations=200, days=20, spread_degrees=1.5)
    model = surface.fit_surface(
        frame(spark, VALUES_SCHEMA, readings), frame(spark, STATIONS_SCHEMA, sites[30:])
    )
    assert model.lapse_rate == pytest.approx(-0.05, abs=0.003)

    predictions = model.estimate(
        frame(spark, STATIONS_SCHEMA, sites[:30]), POINT_COORDS
    )
    joined = predictions.join(
        frame(spark, VALUES_SCHEMA, readings), ["station_id", "obs_date"]
    )
    actual, estimate, uncertainty = np.array(
        collect_sorted_rows(joined.select("value", "estimate", "uncertainty"))
    ).T
    assert len(actual) == 30 * 20
    assert np.sqrt(np.mean((estimate - actual) ** 2)) < 7
    assert 0.85 < np.mean(np.abs(estimate - actual) < 1.645 * uncertainty) < 0.97


def test_surface_ranks_every_place_with_valid_coordinates(spark, awkward_dir):
    sql = "SELECT place_id, (abs(lat) <= 90 AND abs(lon) <= 180) IS TRUE FROM gazetteer"
    result = surface.temperature_surface(spark, awkward_dir)
    is_ranked = (
        col("expected_hotness").between(0, col("days"))
        & col("percentile").between(0, 1)
        & (col("daily_uncertainty") > 0)
    )
    actual = result.select("place_id", is_ranked.eqNullSafe(True))
    assert collect_sorted_rows(actual) == collect_sorted_rows(run_sql(sql, awkward_dir))


def test_homogenization_corrects_level_shifts_only_at_affected_station(spark):
    sites, readings = generate_weather_data(stations=6, days=500, spread_degrees=0.1)
    step_up_date = NEW_YEAR + timedelta(150)
    step_down_date = NEW_YEAR + timedelta(380)
    shifted_readings = [
        (
            s,
            day,
            v
            + (s == "S0") * (30 * (day >= step_up_date) - 50 * (day >= step_down_date)),
        )
        for s, day, v in readings
    ]
    unlisted_readings = [
        ("unlisted", day, v) for s, day, v in shifted_readings if s == "S0"
    ]
    positions = frame(spark, f"{STATIONS_SCHEMA}, effective_on date", sites)
    result = homogenization.homogenize(
        frame(spark, VALUES_SCHEMA, shifted_readings + unlisted_readings), positions
    )
    segments = collect_sorted_rows(
        result.groupBy("station_id", "segment").agg(
            F.min("obs_date"), avg(col("adjusted_value") - col("value"))
        )
    )
    assert [row[1:3] for row in segments[:3]] == [
        (0, NEW_YEAR),
        (1, step_up_date),
        (2, step_down_date),
    ]
    assert [row[3] for row in segments[:3]] == pytest.approx([-20, -50, 0], abs=3)
    assert [row[1:] for row in segments[3:]] == [(0, NEW_YEAR, 0.0)] * 6


def test_homogenization_preserves_every_station_day(spark, awkward_dir):
    sql = f"""
        SELECT station_id, obs_date, median(value::DOUBLE) AS value FROM observations
        WHERE element = 'TMAX' AND {IS_USABLE} AND station_id IS NOT NULL AND obs_date IS NOT NULL
        GROUP BY ALL"""
    result = homogenization.homogenize_station_series(spark, awkward_dir)
    assert_matches_sql(
        result.select("station_id", "obs_date", "value"), sql, awkward_dir
    )
