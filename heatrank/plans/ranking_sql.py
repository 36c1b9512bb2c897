"""SQL queries for the city ranking."""

from heatrank.plans.daily_sql import city_days_query
from heatrank.plans.readings_sql import IN_RANKED_YEAR, READINGS


def percentile_columns(score_column: str = "hotness", within: str | None = None) -> str:
    """Build the SELECT expressions for ``percentile`` and ``percentile_id``."""
    partition_clause = f"PARTITION BY {within} " if within else ""
    rank_expr = (
        f"percent_rank() OVER ({partition_clause}ORDER BY {score_column} NULLS LAST)"
    )
    return f"{rank_expr} AS percentile, least(floor(10 * {rank_expr}), 9)::BIGINT AS percentile_id"


def ranking_query(readings_table: str) -> str:
    """Build a ranking query over a table of ``name``, ``obs_date`` and ``value``."""
    return f"""
    SELECT *, {percentile_columns()}
    FROM (
        SELECT name, sum(is_hot)::BIGINT AS hotness
        FROM ({city_days_query(readings_table)}) WHERE {IN_RANKED_YEAR} GROUP BY name
    )"""


RANKING = f"WITH {READINGS} {ranking_query('readings')}"
