"""Tests for ranking results and the physical plan on a small, hand-verifiable dataset."""

from datetime import date

import pytest

from heatrank.jobs import publish
from heatrank.jobs.tables import CITY_RANK
from heatrank.plans.rank_variants import city_rank_radius
from heatrank.plans.ranking import build_ranking
from heatrank.sources.dataset import Dataset
from tests import small_country
from tests.awkward_data import build_edge_case_tables
from tests.small_country import AS_OF, PLACES, READINGS
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    write_dataset,
)


@pytest.fixture
def country(tmp_path):
    return small_country.write_parquet_dataset(tmp_path / "country")


def test_mapping_baseline_and_ranking(spark, country):
    mapping_df = publish.assign_stations(spark, country).select("station_id", "name")
    assert [name for _, name in collect_sorted_rows(mapping_df)] == [
        "Alpha",
        "Alpha",
        "Beta",
        "Gamma",
        "Delta",
    ]
    assert_same_rows(
        publish.daily_baseline(spark, country), small_country.EXPECTED_BASELINES
    )
    assert_same_rows(publish.city_rank(spark, country), small_country.EXPECTED_RANKING)


def test_radius_filter_excludes_station_in_bounding_box_corner(spark, country):
    names = [name for name, *_ in collect_sorted_rows(city_rank_radius(spark, country))]
    assert names == ["Alpha", "Beta", "Delta"]


def test_same_name_cities_are_merged_and_null_hotness_ranks_highest(spark, tmp_path):
    places = [
        (place_id, name.replace("Beta", "Alpha"), *rest)
        for place_id, name, *rest in PLACES
    ]
    readings = [
        (station_id, day, None if station_id == "S5" else value)
        for station_id, day, value in READINGS
    ]
    dataset = Dataset(
        spark, small_country.write_parquet_dataset(tmp_path, readings, places)
    )
    expected = [("Alpha", 1, 0.0, 0), ("Gamma", 1, 0.0, 0), ("Delta", None, 1.0, 9)]
    assert_same_rows(build_ranking(dataset), expected)


def test_ranking_is_independent_of_row_order_and_partitioning(spark, awkward, tmp_path):
    reversed_tables = {
        table: rows[::-1] for table, rows in build_edge_case_tables().items()
    }
    with (
        setting(spark, "spark.sql.shuffle.partitions", "13"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        actual = collect_sorted_rows(
            build_ranking(Dataset(spark, write_dataset(tmp_path, **reversed_tables)))
        )
    assert actual == collect_sorted_rows(build_ranking(awkward))


def test_snapshot_overwrites_only_its_date_partition(spark, country, warehouse):
    publish.city_rank(spark, country, "2020-03-30", warehouse.root)
    files_before = list_parquet_files(warehouse.root)
    for _ in range(2):
        snapshot_df = publish.city_rank(spark, country, AS_OF, warehouse.root)
        assert_same_rows(snapshot_df, small_country.EXPECTED_RANKING)
    files_after = list_parquet_files(warehouse.root)
    assert files_before < files_after

    with pytest.raises(FileExistsError):
        publish.rank_snapshots(spark, country, target=warehouse.root, strict=True)
    assert list_parquet_files(warehouse.root) == files_after


def test_year_without_readings_writes_empty_snapshot(spark, country, warehouse):
    result_df = publish.city_rank(spark, country, "1999-01-01", warehouse.root)
    assert result_df.columns == [
        "as_of",
        "name",
        "hotness",
        "percentile",
        "percentile_id",
    ]
    assert result_df.isEmpty()
    assert warehouse.exists(CITY_RANK, date(1999, 1, 1))


def test_plan_pushes_down_filters_prunes_columns_and_avoids_slow_operators(
    spark, country
):
    plan = get_physical_plan(build_ranking(Dataset(spark, country)))
    assert "EqualTo(element,TMAX)" in plan
    assert "GreaterThanOrEqual(obs_date,2020-03-31)" in plan
    assert (
        "ReadSchema: struct<station_id:string,obs_date:date,element:string,value:int>"
        in plan
    )
    for slow_operator in (
        "Cartesian",
        "NestedLoop",
        "Python",
        "SortAggregate",
        "SortMergeJoin",
    ):
        assert slow_operator not in plan
