"""Tests that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from heatrank.jobs.summaries import approx_city_quantiles
from heatrank.plans import approximate
from heatrank.plans.readings_sql import IN_RANKED_YEAR, READINGS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_sorted_values_by_key(data_dir, keys, condition="true"):
    """Return the sorted, non-null reading values for each grouping key."""
    sql = f"WITH {READINGS} SELECT {keys}, list(value) FROM readings WHERE {condition} GROUP BY ALL"
    return {
        tuple(key): sorted(value for value in values if value is not None)
        for *key, values in collect_sorted_rows(run_sql(sql, data_dir))
    }


def is_near_quantile(estimate, values, quantile, rank_error):
    num_below = bisect_left(values, estimate)
    num_above = len(values) - bisect_right(values, estimate)
    return num_below <= (quantile + rank_error) * len(values) and num_above <= (
        1 - quantile + rank_error
    ) * len(values)


def get_median_bounds(values):
    candidates = [
        value for value in set(values) if is_near_quantile(value, values, 0.5, 0.01)
    ]
    return min(candidates), max(candidates)


def test_daily_baseline(spark, data_dir):
    values_by_day = get_sorted_values_by_key(data_dir, "obs_date")
    rows = collect_sorted_rows(approximate.approx_daily_baseline(spark, data_dir))
    assert [(day, count) for day, count, _ in rows] == [
        (k[0], len(v)) for k, v in values_by_day.items()
    ]
    for day, count, baseline in rows:
        assert (
            is_near_quantile(baseline, values_by_day[(day,)], 0.5, 0.01)
            if count
            else baseline is None
        )


def test_city_rank(spark, data_dir):
    values_by_day = get_sorted_values_by_key(data_dir, "obs_date", IN_RANKED_YEAR)
    baseline_bounds = {
        day: get_median_bounds(values)
        for (day,), values in values_by_day.items()
        if values
    }
    anomaly_bounds = defaultdict(list)
    for (name, day), values in get_sorted_values_by_key(
        data_dir, "name, obs_date", IN_RANKED_YEAR
    ).items():
        days = anomaly_bounds[name]
        if values:
            low, high = get_median_bounds(values)
            days.append((low - baseline_bounds[day][1], high - baseline_bounds[day][0]))

    rows = collect_sorted_rows(approximate.approx_city_rank(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (name, len(days)) for name, days in anomaly_bounds.items()
    ]
    scores = [row[2] for row in rows if row[2] is not None]
    for name, days, hotness, percentile, decile in rows:
        min_hotness = sum(lower_bound >= 30 for lower_bound, _ in anomaly_bounds[name])
        max_hotness = sum(upper_bound >= 30 for _, upper_bound in anomaly_bounds[name])
        assert min_hotness <= hotness <= max_hotness if days else hotness is None
        num_below = sum(hotness is None or score < hotness for score in scores)
        assert percentile == num_below / (len(rows) - 1)
        assert decile == min(10 * num_below // (len(rows) - 1), 9)


def test_approx_city_rank_scans_observations_once(spark, sample_dir, capsys):
    result_df = approximate.approx_city_rank(spark, sample_dir)
    result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_city_quantiles(spark, data_dir):
    values_by_city_year = get_sorted_values_by_key(
        data_dir, "name, year(obs_date)", "value IS NOT NULL"
    )
    rows = collect_sorted_rows(approx_city_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, len(values)) for key, values in values_by_city_year.items()
    ]
    for name, year, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert is_near_quantile(
                estimate, values_by_city_year[name, year], quantile, 0.02
            )


def test_reporting_stations(spark, data_dir):
    sql = """
        SELECT element, date_trunc('month', obs_date)::DATE, count(*), count(DISTINCT station_id)
        FROM observations
        WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
        GROUP BY ALL"""
    rows = collect_sorted_rows(approximate.approx_reporting_stations(spark, data_dir))
    for approx_row, exact_row in zip(
        rows, collect_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] >= 1
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
