"""Common table expressions and filter predicates for readings."""

from heatrank.plans.assignment_sql import ASSIGNED

IN_RANKED_YEAR = "obs_date BETWEEN DATE '2020-03-31' AND DATE '2021-03-31'"

IS_USABLE = "value BETWEEN -900 AND 600 AND q_flag IS NULL"

READINGS = f"""{ASSIGNED},
readings AS (
    SELECT observations.*, place_id, name, province
    FROM observations JOIN assigned USING (station_id)
    WHERE element = 'TMAX' AND obs_date IS NOT NULL
)"""

READINGS_WITH_CITY = f"""
WITH {READINGS} SELECT station_id, obs_date, value, name FROM readings WHERE {IN_RANKED_YEAR}"""
