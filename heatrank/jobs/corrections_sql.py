"""Reference SQL that fully recomputes the corrected observations and rankings."""

from heatrank.plans.quality_sql import LATEST_READING_PER_KEY
from heatrank.plans.ranking_sql import ranking_query
from heatrank.plans.readings_sql import READINGS


def winning_fixes_cte(condition: str) -> str:
    """Build the ``winners`` CTE: the latest valid fix per key among rows matching ``condition``."""
    return f"""
winners AS (
    SELECT * FROM observation_fixes
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
      AND op IN ('insert', 'update', 'delete') AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date, element ORDER BY issued_at DESC, fix_id DESC) = 1
)"""


WINNING_FIXES = winning_fixes_cte("true")

MERGE_FIXES = f"""
WITH {WINNING_FIXES}
SELECT station_id, obs_date, element, value, fix_id FROM winners WHERE op <> 'delete'
UNION ALL
SELECT station_id, obs_date, element, value, NULL
FROM ({LATEST_READING_PER_KEY}) ANTI JOIN winners USING (station_id, obs_date, element)"""

RANK_AFTER_FIXES = f"""
WITH {READINGS}, {WINNING_FIXES},
corrected AS (
    SELECT name, obs_date, value
    FROM readings ANTI JOIN winners USING (station_id, obs_date, element)
    UNION ALL
    SELECT name, obs_date, value
    FROM winners JOIN assigned USING (station_id) WHERE element = 'TMAX' AND op <> 'delete'
)
SELECT coalesce(earlier.name, later.name) AS name,
       earlier.hotness AS old_hotness, earlier.percentile_id AS old_percentile_id,
       later.hotness, later.percentile, later.percentile_id
FROM ({ranking_query("readings")}) AS earlier FULL JOIN ({ranking_query("corrected")}) AS later
    ON earlier.name IS NOT DISTINCT FROM later.name"""
