"""Tests that partitions scale with row count and large tables avoid redundant shuffles and checkpoints."""

import re
from datetime import date

import pytest

from heatrank.functions.geometry import POINT_COORDS
from heatrank.jobs import corrections, nightly
from heatrank.models import homogenization, imputation, surface
from heatrank.operators import smoothing
from heatrank.operators.series import pack_days, unpack_days
from heatrank.operators.sizing import TASK_ROWS_SETTING
from heatrank.plans import daily, extremes, quality, station_history, surroundings
from heatrank.streaming import loading
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    write_dataset,
)
from tests.test_models import STATIONS_SCHEMA, VALUES_SCHEMA, generate_weather_data

DAYS = [date(2020, 7, day) for day in range(1, 31)]
CELL_DAY_SHUFFLE_PATTERN = r"hashpartitioning\(\w+_cell#\w+, obs_date"


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Capture the column types and physical plan of each DataFrame checkpointed during the test."""
    dataframe_cls, captured = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        captured.append((dict(df.dtypes), get_physical_plan(df)))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return captured


def test_packed_series_sums_match_daily_row_sums(spark, monkeypatch):
    monkeypatch.setattr(smoothing, "PART_TARGETS", 4)
    kernel = smoothing.Kernel("near", radius_km=25.0, level=15)
    stations, values = generate_weather_data(stations=30, days=6, spread_degrees=0.6)
    stations[:2] = [("S0", None, None), ("S1", -30.0, 100.0)]
    values = [
        (s, day, v if i % 11 else None) for i, (s, day, v) in enumerate(values) if i % 7
    ]
    stations_df = frame(spark, STATIONS_SCHEMA, stations).select(
        "station_id", kernel.cell_at(POINT_COORDS)
    )
    daily_df = frame(spark, VALUES_SCHEMA, values).join(stations_df, "station_id")
    series_df = pack_days(daily_df, ["station_id", kernel.cell], "value")

    neighbourhoods = smoothing.Neighbourhoods(kernel, stations_df, stations_df)
    expected_df = neighbourhoods.with_sums(daily_df, daily_df, "value", ["obs_date"])
    actual_df = unpack_days(
        neighbourhoods.with_daily_sums(series_df, series_df, "value", tasks=3)
    )
    assert_same_rows(
        actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_homogenization_avoids_shuffle_by_cell_and_date(spark):
    stations, values = generate_weather_data(stations=4, days=3, spread_degrees=0.1)
    positions_df = frame(spark, f"{STATIONS_SCHEMA}, effective_on date", stations)
    result_df = homogenization.homogenize(
        frame(spark, VALUES_SCHEMA, values), positions_df
    )
    assert not re.search(CELL_DAY_SHUFFLE_PATTERN, get_physical_plan(result_df))


def test_surface_avoids_shuffle_by_cell_and_date(spark):
    stations, values = generate_weather_data(stations=4, days=3, spread_degrees=0.1)
    stations_df = frame(spark, STATIONS_SCHEMA, stations)
    values_with_gap = values[:4] + values[8:]
    result_df = surface.fit_surface(
        frame(spark, VALUES_SCHEMA, values_with_gap), stations_df
    ).estimate(stations_df, POINT_COORDS)
    assert not re.search(CELL_DAY_SHUFFLE_PATTERN, get_physical_plan(result_df))
    assert_same_rows(
        result_df.select("station_id", "obs_date"), [row[:2] for row in values_with_gap]
    )


def test_imputation_checkpoints_daily_rows_once_and_avoids_shuffle_by_cell_and_date(
    spark, checkpoints
):
    stations, values = generate_weather_data(stations=4, days=3, spread_degrees=0.1)
    imputation.impute(
        frame(spark, VALUES_SCHEMA, values), frame(spark, STATIONS_SCHEMA, stations), 2
    )
    assert (
        sum(
            "actual" in dtypes and dtypes["obs_date"] == "date"
            for dtypes, _ in checkpoints
        )
        == 1
    )
    assert not any(re.search(CELL_DAY_SHUFFLE_PATTERN, plan) for _, plan in checkpoints)


@pytest.mark.usefixtures("tight_broadcasts")
def test_large_report_batch_is_deduplicated_without_checkpointing(
    spark, warehouse, checkpoints
):
    warehouse.create_if_absent(loading.DISTINCT_REPORTS)
    reports = [
        ("A", day, "TMAX", value)
        for day in (None, DAYS[0])
        for value in (None, *range(9))
    ]
    batches = [
        frame(spark, loading.DISTINCT_REPORTS.schema, 2 * reports[::step])
        for step in (2, 1)
    ]
    for batch_df in batches:
        loading.append_new_reports(warehouse, batch_df)
    assert collect_sorted_rows(
        warehouse.read(loading.DISTINCT_REPORTS)
    ) == collect_sorted_rows(batches[1].distinct())
    assert not checkpoints


@pytest.fixture(scope="module")
def stations_per_side(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def valley(tmp_path_factory, stations_per_side) -> str:
    """Write a month of urban and rural TMAX readings for a town, plus two nearby towns without stations."""
    station_groups = [("town", 50.0, 250), ("land", 50.1, 200)]
    stations = [
        (f"{prefix}{i}", lat, v)
        for prefix, lat, v in station_groups
        for i in range(stations_per_side)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("valley"),
        gazetteer=[
            (i, f"T{i}", lat, 8.0, "Stadt") for i, lat in enumerate([50.0, 50.3, 50.3])
        ],
        station_list=[(station_id, lat, 8.0) for station_id, lat, _ in stations],
        observations=[
            (s, d, "TMAX", v, *[None] * 4, d) for s, _, v in stations for d in DAYS
        ],
    )


@pytest.fixture
def tasks(spark, stations_per_side):
    """Limit each task to one station-month of rows and yield the expected task count for ``valley``."""
    with setting(spark, TASK_ROWS_SETTING, str(len(DAYS))):
        yield 2 * stations_per_side


def test_city_days_by_station_history_partitions_scale_with_row_count(
    spark, valley, tasks, stations_per_side
):
    result_df = station_history.city_days_by_station_history(spark, valley)
    assert result_df.rdd.getNumPartitions() == tasks
    assert_same_rows(result_df, [("T0", day, stations_per_side, 250.0) for day in DAYS])


def test_station_day_percentiles_partitions_scale_with_row_count(spark, valley, tasks):
    result_df = extremes.station_day_percentiles(spark, valley)
    assert result_df.rdd.getNumPartitions() == tasks


def test_urban_rural_gap_partitions_scale_with_joined_row_count(
    spark, valley, stations_per_side
):
    with setting(spark, TASK_ROWS_SETTING, "367"):
        result_df = surroundings.urban_rural_gap(spark, valley)
    assert result_df.rdd.getNumPartitions() == 2 * stations_per_side
    assert_same_rows(result_df, [(0, len(DAYS), 50.0, len(DAYS))])


def test_nightly_refresh_checkpoints_new_readings_once(
    spark, valley, warehouse, checkpoints, stations_per_side
):
    snapshot_df = nightly.refresh(spark, valley, warehouse.root, DAYS[-1])
    assert_same_rows(
        snapshot_df.select("name", "readings"), [("T0", stations_per_side * len(DAYS))]
    )
    source_schemas = [dtypes for dtypes, plan in checkpoints if "received_on" in plan]
    assert [set(dtypes) for dtypes in source_schemas] == [
        set(nightly.READINGS.columns())
    ]


def test_latest_reading_per_key_uses_one_shuffle_sized_by_row_count(
    spark, valley, tasks
):
    result_df = quality.latest_reading_per_key(spark, valley)
    assert re.findall(r"partitioning\(.*, (\d+)\)", get_physical_plan(result_df)) == [
        str(tasks)
    ]
    assert result_df.count() == tasks * len(DAYS)


@pytest.mark.usefixtures("tight_broadcasts")
def test_merge_with_many_keys_shuffles_table_once(spark, warehouse, monkeypatch):
    table = corrections.CURRENT_OBSERVATIONS
    plans = []
    original_overwrite = warehouse._overwrite
    existing_rows = [
        (s, day, "TMAX", 1, None) for s in ("A", "B", None) for day in DAYS[:9]
    ]
    upsert_rows = [(s, DAYS[0], "TMAX", None, 7) for s in ("B", "C")]
    warehouse.replace(table, frame(spark, table.schema, existing_rows))

    def overwrite_spy(target, df, partitions):
        plans.append(get_physical_plan(df))
        return original_overwrite(target, df, partitions)

    monkeypatch.setattr(warehouse, "_overwrite", overwrite_spy)
    keys_df = frame(spark, corrections.KEY_SCHEMA, existing_rows[9:] + upsert_rows)
    warehouse.merge(table, keys_df, frame(spark, table.schema, upsert_rows))
    assert_same_rows(
        warehouse.read(table), existing_rows[:9] + existing_rows[18:] + upsert_rows
    )
    assert len(re.findall(r"\(\d+\) Exchange", plans[0])) == 1


def test_hot_day_flags_partitions_scale_with_row_count(spark, valley, tasks):
    result_df = daily.hot_day_flags(spark, valley)
    assert result_df.rdd.getNumPartitions() == tasks
    assert_same_rows(result_df, [("T0", day, 250.0, 250.0, 0) for day in DAYS])


def test_town_estimate_partitions_scale_with_joined_row_count(
    spark, valley, stations_per_side
):
    with setting(spark, TASK_ROWS_SETTING, "183"):
        result_df = surroundings.estimate_unmeasured_towns(spark, valley)
    assert result_df.rdd.getNumPartitions() > 2 * stations_per_side
    assert_same_rows(
        result_df,
        [
            (town_id, day, stations_per_side, 200.0)
            for town_id in (1, 2)
            for day in DAYS
        ],
    )
