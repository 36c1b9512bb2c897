"""SQL queries for historical rankings, recomputing the trailing-year total for each date."""

from heatrank.plans.daily_sql import CITY_DAYS
from heatrank.plans.ranking_sql import percentile_columns

# Expects a relation ``dates`` with the column ``as_of``.
RANKINGS = f"""
rankings AS (
    SELECT *, {percentile_columns(within="as_of")}
    FROM (
        SELECT as_of, name, sum(is_hot)::BIGINT AS hotness
        FROM dates JOIN city_days ON obs_date BETWEEN (as_of - INTERVAL 1 YEAR)::DATE AND as_of
        GROUP BY ALL
    )
)"""

EVERY_DAY = """
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2020-01-01', DATE '2021-06-30', INTERVAL 1 DAY) AS days(day)"""

MONTH_END_RANKINGS = f"""{CITY_DAYS},
dates AS (SELECT * FROM ({EVERY_DAY}) WHERE as_of = last_day(as_of)), {RANKINGS}"""

REQUESTS = """
requests AS (
    SELECT request_id, city,
           CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND as_of >= '0001'
                THEN try_cast(as_of AS DATE) END AS asked_for
    FROM rank_requests
)"""

CITY_RANK_DAILY = (
    f"WITH {CITY_DAYS}, dates AS ({EVERY_DAY}), {RANKINGS} SELECT * FROM rankings"
)

CITY_RANK_LOOKUP = f"""
WITH {CITY_DAYS}, {REQUESTS},
dates AS (SELECT DISTINCT asked_for AS as_of FROM requests), {RANKINGS}
SELECT request_id,
       CASE WHEN asked_for IS NULL THEN 'bad_date' WHEN name IS NULL THEN 'not_ranked' ELSE 'ok' END
           AS status,
       hotness, percentile, percentile_id
FROM requests LEFT JOIN rankings ON name = city AND as_of = asked_for"""

DECILE_TRANSITIONS = f"""
WITH {CITY_DAYS},
dates AS (SELECT unnest([DATE '2020-03-31', DATE '2021-03-31']) AS as_of), {RANKINGS},
moves AS (
    SELECT coalesce(earlier.percentile_id, -1) AS from_id,
           coalesce(later.percentile_id, -1) AS to_id, count(*) AS cities
    FROM (SELECT * FROM rankings WHERE as_of = DATE '2020-03-31') AS earlier
    FULL JOIN (SELECT * FROM rankings WHERE as_of = DATE '2021-03-31') AS later
        ON earlier.name IS NOT DISTINCT FROM later.name
    GROUP BY ALL
)
SELECT *, cities / sum(cities) OVER (PARTITION BY from_id) AS share FROM moves"""
