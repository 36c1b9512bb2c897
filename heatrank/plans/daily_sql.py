"""SQL queries for daily and monthly median temperatures."""

from heatrank.plans.readings_sql import READINGS


def city_days_query(readings_table: str) -> str:
    """Build a daily city aggregation query over a table of ``name``, ``obs_date`` and ``value``."""
    return f"""
    SELECT name, obs_date, city_median, baseline, (city_median >= baseline + 30)::INT AS is_hot
    FROM (SELECT name, obs_date, median(value::DOUBLE) AS city_median FROM {readings_table} GROUP BY ALL)
    JOIN (SELECT obs_date, median(value::DOUBLE) AS baseline FROM {readings_table} GROUP BY ALL)
    USING (obs_date)"""


CITY_DAYS = f"{READINGS}, city_days AS ({city_days_query('readings')})"

HOT_DAY_FLAGS = f"WITH {CITY_DAYS} SELECT * FROM city_days"

CITY_DAILY_TEMPERATURE = f"""
WITH {READINGS}
SELECT name, obs_date, count(*) AS readings, count(DISTINCT station_id) AS stations,
       median(value::DOUBLE) AS city_median, avg(value) AS city_mean
FROM readings GROUP BY ALL"""

TEMPERATURE_ROLLUP = f"""
WITH {READINGS},
monthly AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, province, place_id, value
    FROM readings WHERE value IS NOT NULL
)
SELECT month_start,
       CASE grouping(province, place_id) WHEN 0 THEN 'town' WHEN 1 THEN 'province' ELSE 'all' END
           AS area_level,
       province, place_id, count(*) AS readings, median(value::DOUBLE) AS median_value
FROM monthly GROUP BY month_start, ROLLUP (province, place_id)"""
