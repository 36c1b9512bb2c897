"""SQL queries for spatial relationships between towns and stations."""

from heatrank.plans.assignment_sql import ASSIGNED, BOX_PAIRS, DISTANCES, TOWNS
from heatrank.plans.readings_sql import IN_RANKED_YEAR

BOX_JOIN = f"WITH {BOX_PAIRS} SELECT station_id, place_id, name FROM box_pairs"

RADIUS_JOIN = (
    f"WITH {TOWNS}, {DISTANCES} SELECT * FROM distances WHERE distance_km <= 5"
)

NEAREST_STATIONS = f"""
WITH {TOWNS}, {DISTANCES},
in_metres AS (SELECT *, round(distance_km * 1000)::BIGINT AS distance_m FROM distances)
SELECT place_id,
       row_number() OVER (PARTITION BY place_id ORDER BY distance_m, station_id)::INT
           AS station_rank,
       station_id, distance_m
FROM in_metres QUALIFY station_rank <= 3"""

TOWN_COVERAGE = f"""
WITH {ASSIGNED},
counted AS (
    SELECT *,
           (SELECT count(*) FROM box_pairs WHERE place_id = towns.place_id) AS stations_in_box,
           (SELECT count(*) FROM assigned WHERE place_id = towns.place_id) AS stations_assigned,
           (SELECT count(DISTINCT obs_date) FROM observations JOIN assigned USING (station_id)
            WHERE place_id = towns.place_id AND element = 'TMAX' AND value IS NOT NULL
              AND {IN_RANKED_YEAR}) AS days_with_value
    FROM towns
)
SELECT place_id, name, stations_in_box, stations_assigned, days_with_value,
       CASE WHEN (isfinite(lat) AND isfinite(lon)) IS NOT TRUE THEN 'no_coordinates'
            WHEN stations_in_box = 0 THEN 'no_station'
            WHEN stations_assigned = 0 THEN 'lost_to_neighbour'
            WHEN days_with_value = 0 THEN 'no_values'
            ELSE 'measured' END AS status
FROM counted"""

LINKED_TOWN_GROUPS = f"""
WITH RECURSIVE {BOX_PAIRS},
links AS (
    SELECT DISTINCT one.place_id AS origin, other.place_id AS destination
    FROM box_pairs AS one JOIN box_pairs AS other USING (station_id)
),
reachable(place_id, reached) AS (
    SELECT place_id, place_id FROM towns
    UNION
    SELECT place_id, destination FROM reachable JOIN links ON origin = reached
),
members AS (SELECT place_id, min(reached) AS group_id FROM reachable GROUP BY place_id),
sizes AS (
    SELECT group_id, count(DISTINCT place_id) AS group_towns,
           count(DISTINCT station_id) AS group_stations
    FROM members LEFT JOIN box_pairs USING (place_id) GROUP BY group_id
)
SELECT place_id, group_id, group_towns, group_stations FROM members JOIN sizes USING (group_id)"""
