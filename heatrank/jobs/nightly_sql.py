"""SQL equivalents of the nightly tables, fully recomputed from the data known as of a date."""

from datetime import date

from heatrank.jobs.corrections_sql import winning_fixes_cte
from heatrank.jobs.relocations_sql import reassigned_ctes
from heatrank.plans.daily_sql import city_days_query
from heatrank.plans.ranking_sql import percentile_columns
from heatrank.rules import DEFAULT_NIGHTS


def known_readings_ctes(as_of: date) -> str:
    """Build CTEs ending in ``known``, the corrected readings joined to their city."""
    date_literal = f"DATE '{as_of}'"
    return f"""
    {reassigned_ctes(f"effective_on <= {date_literal}")}, {winning_fixes_cte(f"issued_at::DATE <= {date_literal}")},
    corrected AS (
        SELECT station_id, obs_date, element, value
        FROM observations ANTI JOIN winners USING (station_id, obs_date, element)
        WHERE received_on <= {date_literal}
        UNION ALL
        SELECT station_id, obs_date, element, value FROM winners WHERE op <> 'delete'
    ),
    known AS (
        SELECT station_id, name, obs_date, value::DOUBLE AS value
        FROM corrected JOIN reassigned USING (station_id)
        WHERE element = 'TMAX' AND obs_date IS NOT NULL
    )"""


def snapshot_query(as_of: date) -> str:
    """Build the point-in-time ranking query, using only the data known on ``as_of``."""
    return f"""
    WITH {known_readings_ctes(as_of)}
    SELECT DATE '{as_of}' AS as_of, *, {percentile_columns()}
    FROM (
        SELECT name, sum(readings)::BIGINT AS readings, sum(is_hot)::BIGINT AS hotness
        FROM (
            SELECT name, obs_date, 1 AS readings, NULL::INT AS is_hot FROM known
            UNION ALL
            SELECT name, obs_date, 0, is_hot FROM ({city_days_query("known")})
        )
        WHERE obs_date BETWEEN DATE '{as_of}' - INTERVAL 1 YEAR AND DATE '{as_of}'
        GROUP BY name
    )"""


NIGHTLY_SNAPSHOTS = " UNION ALL ".join(
    f"({snapshot_query(as_of)})" for as_of in DEFAULT_NIGHTS
)
