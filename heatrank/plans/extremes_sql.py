"""SQL queries for heat spells, hottest cities by month and station-day percentiles."""

from heatrank.plans.daily_sql import CITY_DAYS
from heatrank.plans.readings_sql import READINGS

HEAT_SPELLS = f"""
WITH {CITY_DAYS},
hot AS (
    SELECT *, (lag(obs_date) OVER (PARTITION BY name ORDER BY obs_date)
               IS DISTINCT FROM obs_date - 1)::INT AS starts_spell
    FROM city_days WHERE is_hot = 1
)
SELECT name, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*)::INT AS days,
       max(city_median - baseline) AS peak_excess
FROM (SELECT *, sum(starts_spell) OVER (PARTITION BY name ORDER BY obs_date) AS spell FROM hot)
GROUP BY name, spell"""

HOTTEST_CITIES_BY_MONTH = f"""
WITH {CITY_DAYS},
months AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, name, count(*) AS hot_days,
           sum(city_median - baseline) AS total_excess
    FROM city_days WHERE is_hot = 1 GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY hot_days DESC, total_excess DESC, name NULLS LAST
       )::INT AS month_rank,
       name, hot_days, total_excess
FROM months QUALIFY month_rank <= 10"""

STATION_DAY_PERCENTILES = f"""
WITH {READINGS},
compared AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY obs_date) AS baseline
    FROM readings WHERE value IS NOT NULL
),
days AS (
    SELECT station_id, obs_date, median(value::DOUBLE) - baseline AS excess
    FROM compared GROUP BY station_id, obs_date, baseline
)
SELECT *, percent_rank() OVER (ORDER BY excess) AS percentile,
       least(100 * (rank() OVER (ORDER BY excess) - 1) // greatest(count(*) OVER () - 1, 1), 99)
           AS bucket_id
FROM days"""
