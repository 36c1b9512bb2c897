"""SQL equivalents of the queries in :mod:`heatrank.plans.surroundings`."""

from heatrank.plans.assignment_sql import ASSIGNED, DISTANCES
from heatrank.plans.readings_sql import IN_RANKED_YEAR, IS_USABLE

ESTIMATE_UNMEASURED_TOWNS = f"""
WITH {ASSIGNED}, {DISTANCES},
station_days AS (
    SELECT station_id, obs_date, median(value::DOUBLE) AS level FROM observations
    WHERE element = 'TMAX' AND {IN_RANKED_YEAR} AND {IS_USABLE} GROUP BY ALL
),
neighbours AS (
    SELECT place_id, station_id, 1 / pow(greatest(distance_km, 1), 2) AS nearness FROM distances
    WHERE distance_km <= 25 AND place_id NOT IN (SELECT place_id FROM assigned)
)
SELECT place_id, obs_date, count(*) AS stations, sum(nearness * level) / sum(nearness) AS estimate
FROM neighbours JOIN station_days USING (station_id) GROUP BY ALL"""

URBAN_RURAL_GAP = f"""
WITH {ASSIGNED}, {DISTANCES},
highs AS (
    SELECT station_id, obs_date, value::DOUBLE AS value FROM observations
    WHERE element = 'TMAX' AND value IS NOT NULL AND {IN_RANKED_YEAR}
),
urban_days AS (
    SELECT place_id, obs_date, median(value) AS urban
    FROM highs JOIN assigned USING (station_id) GROUP BY ALL
),
countryside AS MATERIALIZED (
    SELECT place_id, station_id FROM distances
    WHERE distance_km <= 25 AND station_id NOT IN (SELECT station_id FROM assigned)
),
rural_days AS (
    SELECT place_id, obs_date, median(value) AS rural
    FROM highs JOIN countryside USING (station_id) GROUP BY ALL
)
SELECT place_id, count(*) AS days, median(urban - rural) AS median_gap,
       count(*) FILTER (urban - rural >= 30) AS hot_days
FROM urban_days JOIN rural_days USING (place_id, obs_date) GROUP BY place_id"""
