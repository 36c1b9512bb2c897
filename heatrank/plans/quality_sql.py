"""SQL queries for observation data quality checks."""

from heatrank.plans.readings_sql import READINGS

LATEST_READING_PER_KEY = """
SELECT station_id, obs_date, element, value, received_on, count(*) OVER same_key AS copies,
       count(DISTINCT value) OVER same_key > 1 AS conflicting
FROM observations
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
WINDOW same_key AS (PARTITION BY station_id, obs_date, element)
QUALIFY row_number() OVER (same_key ORDER BY received_on DESC, value DESC NULLS LAST) = 1"""

READING_GAPS = """
WITH days AS (
    SELECT DISTINCT station_id, obs_date FROM observations
    WHERE element = 'TMAX' AND station_id IS NOT NULL AND obs_date IS NOT NULL AND value IS NOT NULL
)
SELECT station_id, obs_date + 1 AS first_missing, next_day - 1 AS last_missing,
       (next_day - obs_date - 1)::INT AS missing_days
FROM (SELECT *, lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS next_day
      FROM days)
WHERE next_day - obs_date > 1"""

SUSPECT_READINGS = f"""
WITH {READINGS},
anomalies AS (
    SELECT station_id, obs_date, value,
           value - median(value::DOUBLE) OVER (PARTITION BY obs_date) AS anomaly
    FROM readings WHERE value IS NOT NULL
),
centred AS (SELECT *, median(anomaly) OVER (PARTITION BY station_id) AS centre FROM anomalies)
SELECT *, greatest(median(abs(anomaly - centre)) OVER (PARTITION BY station_id), 1) AS spread
FROM centred QUALIFY abs(anomaly - centre) > 10 * spread"""
