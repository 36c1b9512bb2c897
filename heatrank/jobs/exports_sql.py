"""Reference SQL for the exported tables."""

from heatrank.plans.readings_sql import READINGS

LOAD_MATCHING = """
WITH highs AS (SELECT station_id, obs_date, value FROM observations WHERE element = 'TMAX')
SELECT 'once' AS load_mode, * FROM highs SEMI JOIN station_changes USING (station_id)
UNION ALL
SELECT 'per_match', highs.* FROM highs JOIN station_changes USING (station_id)"""

STATION_HOT_DAYS = """
WITH compared AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY obs_date) AS baseline
    FROM observations JOIN station_list USING (station_id)
    WHERE element = 'TMAX' AND value IS NOT NULL
      AND obs_date BETWEEN DATE '2019-02-28' AND DATE '2020-02-29'
),
days AS (
    SELECT station_id, state, median(value::DOUBLE) >= baseline + 30 AS is_hot
    FROM compared GROUP BY station_id, state, obs_date, baseline
)
SELECT station_id, state, count(*) AS observed_days, count(*) FILTER (is_hot) AS hot_days
FROM days GROUP BY ALL"""

EXPORTED_READINGS = f"""
WITH {READINGS}
SELECT station_id, obs_date, value::DOUBLE AS value
FROM readings WHERE year(obs_date) IN (2020, 2021)"""

CLIMATE_REPORT = f"""
WITH {READINGS},
days AS (
    SELECT name, obs_date,
           median(value::DOUBLE) FILTER (element = 'TMAX' AND value BETWEEN -900 AND 600) AS high,
           median(value::DOUBLE) FILTER (element = 'TMIN' AND value BETWEEN -900 AND 600) AS low,
           median(value::DOUBLE) FILTER (element = 'PRCP' AND value >= 0) AS rain
    FROM observations JOIN assigned USING (station_id)
    WHERE obs_date IS NOT NULL AND q_flag IS NULL GROUP BY name, obs_date
)
SELECT name, year(obs_date)::INT AS obs_year,
       count(high) AS tmax_days, count(low) AS tmin_days, count(rain) AS prcp_days,
       count(*) FILTER (high >= 250) AS summer_days, count(*) FILTER (low < 0) AS frost_days,
       count(*) FILTER (rain >= 10) AS wet_days,
       concat_ws('; ', if(tmax_days = 0, 'TMAX', NULL), if(tmin_days = 0, 'TMIN', NULL),
                 if(prcp_days = 0, 'PRCP', NULL)) AS unmeasured
FROM days WHERE coalesce(high, low, rain) IS NOT NULL GROUP BY name, obs_year"""
