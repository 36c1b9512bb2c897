"""Registry of queries exposed by the CLI. Each takes a SparkSession and an input directory."""

from heatrank.jobs import (
    corrections,
    exports,
    increments,
    nightly,
    publish,
    raw_lines,
    relocations,
    summaries,
)
from heatrank.models import city_climate, forecast, homogenization, imputation, surface
from heatrank.plans import (
    approximate,
    daily,
    extremes,
    geography,
    quality,
    rank_history,
    rank_variants,
    readings,
    station_history,
    surroundings,
)

_QUERIES = (
    publish.assign_stations,
    publish.daily_baseline,
    publish.city_rank,
    publish.rank_snapshots,
    rank_history.city_rank_daily,
    rank_history.city_rank_lookup,
    rank_history.decile_transitions,
    rank_variants.city_rank_radius,
    rank_variants.town_rank_by_province,
    rank_variants.city_rank_by_element,
    rank_variants.hotness_margin_sweep,
    rank_variants.city_rank_quality_checked,
    readings.readings_with_city,
    exports.climate_report,
    daily.city_daily_temperature,
    daily.hot_day_flags,
    daily.temperature_rollup,
    extremes.heat_spells,
    extremes.hottest_cities_by_month,
    extremes.station_day_percentiles,
    geography.box_join,
    geography.radius_join,
    geography.nearest_stations,
    geography.town_coverage,
    geography.linked_town_groups,
    geography.one_station_per_town,
    station_history.city_days_by_station_history,
    surroundings.estimate_unmeasured_towns,
    surroundings.urban_rural_gap,
    quality.latest_reading_per_key,
    quality.reading_gaps,
    quality.suspect_readings,
    raw_lines.infer_column_types,
    raw_lines.infer_fixed_width_layout,
    raw_lines.scan_delimited,
    raw_lines.scan_fixed_width,
    raw_lines.column_converters,
    raw_lines.quarantine_rows,
    raw_lines.load_audit,
    increments.baseline_incremental,
    corrections.merge_fixes,
    corrections.rank_after_fixes,
    relocations.refresh_assignment,
    nightly.nightly_refresh,
    approximate.approx_daily_baseline,
    approximate.approx_city_rank,
    approximate.approx_reporting_stations,
    summaries.approx_city_quantiles,
    city_climate.city_median_polish,
    city_climate.city_baseline_fit,
    city_climate.city_climate_clusters,
    forecast.hot_day_forecast,
    imputation.impute_missing_readings,
    surface.temperature_surface,
    homogenization.homogenize_station_series,
)

REPORTS = {query.__name__: query for query in _QUERIES}
