"""SQL equivalents of the published tables."""

from heatrank.plans.assignment_sql import ASSIGNED
from heatrank.plans.rank_history_sql import MONTH_END_RANKINGS
from heatrank.plans.ranking_sql import RANKING
from heatrank.plans.readings_sql import READINGS

ASSIGN_STATIONS = f"WITH {ASSIGNED} SELECT * EXCLUDE (province) FROM assigned"

DAILY_BASELINE = f"""
WITH {READINGS} SELECT obs_date, median(value::DOUBLE) AS baseline FROM readings GROUP BY ALL"""

CITY_RANK = f"SELECT DATE '2021-03-31' AS as_of, * FROM ({RANKING})"

RANK_SNAPSHOTS = f"""
WITH {MONTH_END_RANKINGS}
SELECT as_of, strftime(as_of, '%Y%m%d') AS snapshot_label, * EXCLUDE (as_of) FROM rankings"""
