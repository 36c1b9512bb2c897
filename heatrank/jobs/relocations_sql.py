"""SQL that applies station changes by fully recomputing the station-to-town mapping."""

from heatrank.plans.assignment_sql import ASSIGNED, IN_BOX, NEAREST_FIRST
from heatrank.plans.station_history_sql import VALID_CHANGES


def reassigned_ctes(condition: str) -> str:
    """Build CTEs ending in ``reassigned``, the mapping after changes matching ``condition``."""
    return f"""{ASSIGNED}, {VALID_CHANGES},
last_changes AS (
    SELECT * FROM changes WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY effective_on DESC, change_id DESC) = 1
),
stations_now AS (
    SELECT station_id, latitude, longitude FROM last_changes WHERE op <> 'close'
    UNION ALL
    SELECT station_id, latitude, longitude
    FROM station_list ANTI JOIN last_changes USING (station_id)
),
reassigned AS (
    SELECT * FROM stations_now JOIN towns ON {IN_BOX}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY {NEAREST_FIRST}, place_id) = 1
)"""


REASSIGNED = reassigned_ctes("true")

MAPPING_AFTER_CHANGES = f"""
WITH {REASSIGNED}
SELECT station_id, latitude, longitude, state, place_id, name, lat, lon
FROM reassigned LEFT JOIN (SELECT station_id, state FROM station_list) USING (station_id)"""

REFRESH_ASSIGNMENT = f"""
WITH {REASSIGNED}
SELECT station_id,
       CASE WHEN assigned.place_id IS NULL THEN 'added'
            WHEN reassigned.place_id IS NULL THEN 'removed'
            ELSE 'reassigned' END AS outcome,
       assigned.place_id AS old_place_id, reassigned.place_id AS new_place_id
FROM assigned FULL JOIN reassigned USING (station_id)
WHERE assigned.place_id IS DISTINCT FROM reassigned.place_id"""
