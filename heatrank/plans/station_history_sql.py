"""SQL queries for station position history."""

from heatrank.plans.assignment_sql import IN_BOX, NEAREST_FIRST, TOWNS

VALID_CHANGES = """
changes AS (
    SELECT * FROM station_changes
    WHERE station_id IS NOT NULL AND effective_on IS NOT NULL AND op IN ('open', 'move', 'close')
)"""

CITY_DAYS_BY_STATION_HISTORY = f"""
WITH {TOWNS}, {VALID_CHANGES},
highs AS (SELECT * FROM observations WHERE element = 'TMAX' AND obs_date IS NOT NULL),
days AS (SELECT DISTINCT station_id, obs_date FROM highs),
in_force AS (
    SELECT * FROM days JOIN changes USING (station_id) WHERE effective_on <= obs_date
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date ORDER BY effective_on DESC, change_id DESC) = 1
),
positions AS (
    SELECT station_id, obs_date, latitude, longitude FROM in_force WHERE op <> 'close'
    UNION ALL
    SELECT station_id, obs_date, latitude, longitude
    FROM days ANTI JOIN in_force USING (station_id, obs_date) JOIN station_list USING (station_id)
),
spots AS (
    SELECT latitude, longitude, name
    FROM (SELECT DISTINCT latitude, longitude FROM positions) JOIN towns ON {IN_BOX}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY {NEAREST_FIRST}) = 1
)
SELECT name, obs_date, count(*) AS readings, median(value::DOUBLE) AS city_median
FROM highs JOIN positions USING (station_id, obs_date) JOIN spots USING (latitude, longitude)
GROUP BY ALL"""
