"""Test that nightly runs match a full recompute, write incrementally and publish atomically."""

from datetime import date, datetime

import pytest
from heatrank.jobs import nightly, nightly_sql
from heatrank.jobs.tables import CITY_STATIONS, trailing_months
from heatrank.sinks.releases import Release
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
    write_dataset,
)

SPRING = date(2020, 5, 1)
SUMMER = date(2020, 7, 1)
RUN_DATES = [date(2020, 7, day) for day in range(1, 5)]
FIRST, SECOND, THIRD, FOURTH = RUN_DATES


def make_tmax_observation(station_id, obs_date, value, received_date):
    return station_id, obs_date, "TMAX", value, None, None, None, None, received_date


def make_correction(fix_id, op, station_id, obs_date, value, issued_date):
    return (
        fix_id,
        op,
        station_id,
        obs_date,
        "TMAX",
        value,
        datetime.combine(issued_date, datetime.max.time()),
    )


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    """Write a three-town dataset with station changes only on the second and fourth run dates."""
    towns = enumerate(["North", "South", None], 1)
    station_latitudes = {
        "stays": 10.0,
        "moves": 10.0,
        "closes": 20.0,
        "nameless": 30.0,
        "joins": 60.0,
    }
    return write_dataset(
        tmp_path_factory.mktemp("nightly"),
        gazetteer=[
            (place_id, name, 10.0 * place_id, 5.0, "Stadt") for place_id, name in towns
        ],
        station_list=[
            (station, latitude, 5.0) for station, latitude in station_latitudes.items()
        ],
        observations=[
            *(
                make_tmax_observation(station, SPRING, 100 + 40 * i, SPRING)
                for i, station in enumerate(station_latitudes)
            ),
            *[make_tmax_observation("stays", SUMMER, 200, FIRST)] * 2,
            make_tmax_observation("closes", date(2020, 6, 1), 150, FIRST),
            make_tmax_observation("moves", SUMMER, None, FIRST),
            make_tmax_observation("nameless", SUMMER, 999, SECOND),
            make_tmax_observation("nameless", SPRING, 400, SECOND),
            make_tmax_observation("stays", THIRD, 210, THIRD),
            make_tmax_observation("stays", SUMMER, 205, FOURTH),
        ],
        observation_fixes=[
            make_correction(1, "update", "joins", SPRING, 300, FIRST),
            make_correction(2, "insert", "nameless", SUMMER, 280, FIRST),
            make_correction(3, "update", "moves", SUMMER, 330, SECOND),
            make_correction(4, "delete", "stays", SUMMER, None, SECOND),
            make_correction(5, "insert", "joins", SUMMER, 100, SECOND),
            make_correction(6, "update", "closes", SPRING, 500, FOURTH),
            make_correction(7, "delete", "nameless", SUMMER, None, FOURTH),
        ],
        station_changes=[
            (1, "moves", "move", SECOND, 30.0, 5.0),
            (2, "closes", "close", SECOND),
            (3, "joins", "move", SECOND, 10.0, 5.0),
            (4, "closes", "open", FOURTH, 20.0, 5.0),
            (5, "stays", "move", FOURTH, 10.01, 5.0),
        ],
    )


def collect_published_tables(spark, output_dir):
    return {
        name: collect_sorted_rows(df)
        for name, df in nightly.read_published_tables(spark, output_dir).items()
    }


def assert_matches_full_recompute(spark, data_dir, output_dir, as_of):
    snapshot = nightly.refresh(spark, data_dir, output_dir, as_of)
    assert_matches_sql(snapshot, nightly_sql.snapshot_query(as_of), data_dir)
    tables = nightly.read_published_tables(spark, output_dir)
    tables["city_stations"] = tables["city_stations"].select(
        "station_id", "latitude", "name"
    )
    sql_by_table = {
        "readings": "SELECT *, count(*) AS weight FROM known GROUP BY ALL",
        "daily_baseline": "SELECT obs_date, median(value) AS baseline FROM known GROUP BY 1",
        "city_stations": "SELECT station_id, latitude, name FROM reassigned",
    }
    ctes = nightly_sql.known_readings_ctes(as_of)
    for name, query in sql_by_table.items():
        assert_matches_sql(tables[name], f"WITH {ctes} {query}", data_dir)


def test_each_incremental_run_matches_full_recompute(
    spark, sources, warehouse, monkeypatch
):
    monkeypatch.setattr(nightly, "MOST_LAYERS", 3)
    for as_of in (FIRST, SECOND):
        assert_matches_full_recompute(spark, sources, warehouse.root, as_of)

    existing_files = list_parquet_files(warehouse.root)
    assert_matches_full_recompute(spark, sources, warehouse.root, THIRD)
    new_files = list_parquet_files(warehouse.root) - existing_files
    assert {file.parent.name for file in new_files} == {
        "obs_month=202007",
        f"as_of={THIRD}",
    }
    new_reading_files = new_files & list_parquet_files(
        f"{warehouse.root}/layers/readings"
    )
    assert_same_rows(
        spark.read.parquet(*map(str, new_reading_files)),
        [("stays", THIRD, 210.0, "North", 1)],
    )

    assert_matches_full_recompute(spark, sources, warehouse.root, FOURTH)
    assert len(Release(warehouse).layers(nightly.READINGS, 202007)) == 1
    first_snapshot = nightly.refresh(spark, sources, warehouse.root, FIRST)
    assert_matches_sql(first_snapshot, nightly_sql.snapshot_query(FIRST), sources)


def test_failed_or_repeated_run_leaves_published_tables_unchanged(
    spark, sources, warehouse, monkeypatch, tight_broadcasts
):
    nightly.refresh(spark, sources, warehouse.root, FIRST)
    published = collect_published_tables(spark, warehouse.root)
    files = list_parquet_files(warehouse.root)
    nightly.refresh(spark, sources, warehouse.root, FIRST)
    with pytest.raises(ValueError, match="already"):
        nightly.refresh(spark, sources, warehouse.root, SPRING)
    assert (
        list_parquet_files(warehouse.root) == files and Release(warehouse).number == 1
    )

    def fail_publish(release, label):
        raise OSError("stopped after the last write")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Release, "publish", fail_publish)
        nightly.refresh(spark, sources, warehouse.root, SECOND)
    assert collect_published_tables(spark, warehouse.root) == published
    assert_matches_full_recompute(spark, sources, warehouse.root, THIRD)


def test_trailing_year_spans_thirteen_months():
    assert trailing_months(date(2020, 2, 29)) == [
        *range(201902, 201913),
        202001,
        202002,
    ]


def test_empty_sources_produce_empty_tables(spark, tmp_path, warehouse):
    empty_dir = write_dataset(tmp_path / "empty")
    assert nightly.refresh(spark, empty_dir, warehouse.root, FIRST).isEmpty()
    assert Release(warehouse).exists(nightly.SNAPSHOTS, FIRST)
    assert not any(collect_published_tables(spark, warehouse.root).values())


def test_stale_release_cannot_publish_after_concurrent_commit(warehouse):
    stale_release = Release(warehouse)
    concurrent_release = Release(warehouse)
    concurrent_release.publish("fast")
    with pytest.raises(FileExistsError):
        stale_release.publish("slow")
    assert Release(warehouse).label == "fast"
    assert Release(warehouse).read(CITY_STATIONS).isEmpty()
