"""SQL queries for the ranking variants."""

from heatrank.plans.assignment_sql import ASSIGNED, DISTANCES, TOWNS
from heatrank.plans.daily_sql import CITY_DAYS, city_days_query
from heatrank.plans.ranking_sql import percentile_columns
from heatrank.plans.readings_sql import IN_RANKED_YEAR, IS_USABLE, READINGS

CITY_RANK_RADIUS = f"""
WITH {TOWNS}, {DISTANCES},
nearest AS (
    SELECT station_id, name FROM distances WHERE distance_km <= 5
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY round(distance_km * 1000), name NULLS LAST) = 1
),
readings AS (
    SELECT name, obs_date, value, median(value::DOUBLE) OVER (PARTITION BY obs_date) AS baseline
    FROM observations JOIN nearest USING (station_id) WHERE element = 'TMAX' AND {IN_RANKED_YEAR}
),
days AS (
    SELECT name, median(value::DOUBLE) >= baseline + 30 AS by_median,
           avg(value) >= baseline + 30 AS by_mean
    FROM readings GROUP BY name, obs_date, baseline
),
scores AS (
    SELECT name, sum(by_median::INT)::BIGINT AS hotness,
           sum(by_mean::INT)::BIGINT AS hotness_by_mean
    FROM days GROUP BY name
)
SELECT name, hotness, {percentile_columns()}, hotness_by_mean FROM scores"""

TOWN_RANK_BY_PROVINCE = f"""
WITH {READINGS},
compared AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY province, obs_date) AS baseline
    FROM readings WHERE {IN_RANKED_YEAR}
),
days AS (
    SELECT place_id, province, name, median(value::DOUBLE) >= baseline + 30 AS is_hot
    FROM compared GROUP BY place_id, province, name, obs_date, baseline
)
SELECT *, {percentile_columns(within="province")}
FROM (SELECT place_id, province, name, sum(is_hot::INT)::BIGINT AS hotness FROM days GROUP BY ALL)
"""

CITY_RANK_BY_ELEMENT = f"""
WITH {ASSIGNED},
compared AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY element, obs_date) AS baseline
    FROM observations JOIN assigned USING (station_id)
    WHERE element IN ('TMAX', 'TMIN', 'TAVG') AND {IN_RANKED_YEAR}
),
days AS (
    SELECT element, name, median(value::DOUBLE) >= baseline + 30 AS is_hot
    FROM compared GROUP BY element, name, obs_date, baseline
)
SELECT *, {percentile_columns(within="element")}
FROM (SELECT element, name, sum(is_hot::INT)::BIGINT AS hotness FROM days GROUP BY ALL)"""

HOTNESS_MARGIN_SWEEP = f"""
WITH {CITY_DAYS}
SELECT *, {percentile_columns(within="margin")}
FROM (
    SELECT margin, name, sum((city_median >= baseline + margin)::INT)::BIGINT AS hotness
    FROM (SELECT *, unnest([10, 20, 30, 40, 50]) AS margin FROM city_days)
    WHERE {IN_RANKED_YEAR} GROUP BY margin, name
)"""

CITY_RANK_QUALITY_CHECKED = f"""
WITH {READINGS},
kept AS (
    SELECT * FROM readings WHERE {IN_RANKED_YEAR} AND {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date ORDER BY received_on DESC, value DESC) = 1
)
SELECT *, {percentile_columns("hot_share")}
FROM (
    SELECT name, count(*) AS days, sum(is_hot)::BIGINT AS hot_days,
           sum(is_hot) / count(*) AS hot_share
    FROM ({city_days_query("kept")}) GROUP BY name
)"""
