"""Queries for the city climate models that can be expressed in SQL."""

from heatrank.plans.daily_sql import CITY_DAYS, city_days_query
from heatrank.plans.readings_sql import IS_USABLE, READINGS

MEDIAN_POLISH_SWEEPS = ",".join(f"""
    day_effects_{sweep} AS (
        SELECT obs_date, median(city_median - city_effect) AS day_effect
        FROM cells JOIN city_effects_{sweep - 1} AS effects
            ON cells.name IS NOT DISTINCT FROM effects.name
        GROUP BY obs_date
    ),
    city_effects_{sweep} AS (
        SELECT name, count(*) AS days, median(city_median - day_effect) AS city_effect
        FROM cells JOIN day_effects_{sweep} USING (obs_date) GROUP BY name
    )""" for sweep in range(1, 6))

CITY_MEDIAN_POLISH = f"""
WITH {CITY_DAYS},
cells AS MATERIALIZED (SELECT * FROM city_days WHERE city_median IS NOT NULL),
city_effects_0 AS (SELECT DISTINCT name, 0::DOUBLE AS city_effect FROM cells), {MEDIAN_POLISH_SWEEPS}
SELECT * FROM city_effects_5"""

CITY_BASELINE_FIT = f"""
WITH {READINGS}, usable AS (SELECT * FROM readings WHERE {IS_USABLE})
SELECT name, count(*) AS days,
       CASE WHEN count(DISTINCT baseline) > 1 THEN regr_slope(city_median, baseline) END AS slope,
       CASE WHEN count(DISTINCT baseline) > 1 THEN regr_intercept(city_median, baseline) END
           AS intercept
FROM ({city_days_query("usable")}) GROUP BY name"""

QUARTERLY_PROFILES = f"""
WITH {CITY_DAYS}
SELECT name,
       median(city_median - baseline) FILTER (quarter(obs_date) = 1) AS q1,
       median(city_median - baseline) FILTER (quarter(obs_date) = 2) AS q2,
       median(city_median - baseline) FILTER (quarter(obs_date) = 3) AS q3,
       median(city_median - baseline) FILTER (quarter(obs_date) = 4) AS q4
FROM city_days GROUP BY name HAVING q1 + q2 + q3 + q4 IS NOT NULL"""
