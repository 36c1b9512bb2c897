"""Compare each query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from heatrank.jobs import (
    corrections,
    corrections_sql,
    increments,
    increments_sql,
    nightly,
    nightly_sql,
    publish,
    publish_sql,
    raw_lines,
    raw_lines_sql,
    relocations,
    relocations_sql,
)
from heatrank.models import city_climate, city_climate_sql
from heatrank.plans import (
    daily,
    daily_sql,
    extremes,
    extremes_sql,
    geography,
    geography_sql,
    quality,
    quality_sql,
    rank_history,
    rank_history_sql,
    rank_variants,
    rank_variants_sql,
    readings,
    readings_sql,
    station_history,
    station_history_sql,
    surroundings,
    surroundings_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    publish.assign_stations: publish_sql.ASSIGN_STATIONS,
    publish.daily_baseline: publish_sql.DAILY_BASELINE,
    publish.city_rank: publish_sql.CITY_RANK,
    publish.rank_snapshots: publish_sql.RANK_SNAPSHOTS,
    daily.hot_day_flags: daily_sql.HOT_DAY_FLAGS,
    daily.city_daily_temperature: daily_sql.CITY_DAILY_TEMPERATURE,
    daily.temperature_rollup: daily_sql.TEMPERATURE_ROLLUP,
    extremes.heat_spells: extremes_sql.HEAT_SPELLS,
    extremes.hottest_cities_by_month: extremes_sql.HOTTEST_CITIES_BY_MONTH,
    extremes.station_day_percentiles: extremes_sql.STATION_DAY_PERCENTILES,
    geography.box_join: geography_sql.BOX_JOIN,
    geography.radius_join: geography_sql.RADIUS_JOIN,
    geography.nearest_stations: geography_sql.NEAREST_STATIONS,
    geography.town_coverage: geography_sql.TOWN_COVERAGE,
    geography.linked_town_groups: geography_sql.LINKED_TOWN_GROUPS,
    quality.latest_reading_per_key: quality_sql.LATEST_READING_PER_KEY,
    quality.reading_gaps: quality_sql.READING_GAPS,
    quality.suspect_readings: quality_sql.SUSPECT_READINGS,
    rank_history.city_rank_daily: rank_history_sql.CITY_RANK_DAILY,
    rank_history.city_rank_lookup: rank_history_sql.CITY_RANK_LOOKUP,
    rank_history.decile_transitions: rank_history_sql.DECILE_TRANSITIONS,
    rank_variants.city_rank_radius: rank_variants_sql.CITY_RANK_RADIUS,
    rank_variants.town_rank_by_province: rank_variants_sql.TOWN_RANK_BY_PROVINCE,
    rank_variants.city_rank_by_element: rank_variants_sql.CITY_RANK_BY_ELEMENT,
    rank_variants.hotness_margin_sweep: rank_variants_sql.HOTNESS_MARGIN_SWEEP,
    rank_variants.city_rank_quality_checked: rank_variants_sql.CITY_RANK_QUALITY_CHECKED,
    surroundings.estimate_unmeasured_towns: surroundings_sql.ESTIMATE_UNMEASURED_TOWNS,
    surroundings.urban_rural_gap: surroundings_sql.URBAN_RURAL_GAP,
    readings.readings_with_city: readings_sql.READINGS_WITH_CITY,
    station_history.city_days_by_station_history: station_history_sql.CITY_DAYS_BY_STATION_HISTORY,
    corrections.merge_fixes: corrections_sql.MERGE_FIXES,
    corrections.rank_after_fixes: corrections_sql.RANK_AFTER_FIXES,
    increments.baseline_incremental: increments_sql.BASELINE_INCREMENTAL,
    relocations.refresh_assignment: relocations_sql.REFRESH_ASSIGNMENT,
    nightly.nightly_refresh: nightly_sql.NIGHTLY_SNAPSHOTS,
    raw_lines.infer_column_types: raw_lines_sql.INFER_COLUMN_TYPES,
    raw_lines.infer_fixed_width_layout: raw_lines_sql.INFER_FIXED_WIDTH_LAYOUT,
    raw_lines.scan_fixed_width: raw_lines_sql.SCAN_FIXED_WIDTH,
    raw_lines.column_converters: raw_lines_sql.COLUMN_CONVERTERS,
    raw_lines.quarantine_rows: raw_lines_sql.QUARANTINE_ROWS,
    raw_lines.load_audit: raw_lines_sql.LOAD_AUDIT,
    city_climate.city_median_polish: city_climate_sql.CITY_MEDIAN_POLISH,
    city_climate.city_baseline_fit: city_climate_sql.CITY_BASELINE_FIT,
}

DATASETS = ["sample_dir", "awkward_dir"]


def compare(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (query, dataset): pool.submit(
                compare, spark, query, request.getfixturevalue(dataset)
            )
            for query, dataset in selected_cases
        }


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()


@pytest.mark.usefixtures("tight_broadcasts")
@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "query", [publish.city_rank, geography.radius_join, rank_history.city_rank_lookup]
)
def test_query_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, request, query, dataset
):
    compare(spark, query, request.getfixturevalue(dataset))
