"""Reference SQL that fully recomputes the incrementally maintained baseline."""

from heatrank.plans.readings_sql import READINGS

BASELINE_INCREMENTAL = f"""
WITH {READINGS}
SELECT obs_date, median(value::DOUBLE) AS baseline, count(*) AS readings,
       max(CASE WHEN received_on <= DATE '2020-12-31' THEN 1
                WHEN received_on <= DATE '2021-03-31' THEN 2
                ELSE 3 END) AS last_run
FROM readings GROUP BY obs_date"""
