-- Each city's summer, frost and wet days per year; the parameters are in tenths.
-- Inputs: observations; city_stations. Parameters: summer; frost; wet.

-- Counting equal values first keeps the medians exact and small, however often a station reports.
CREATE TEMPORARY VIEW city_medians AS
SELECT name, obs_date, element, percentile(value, 0.5, weight) AS level
FROM (
    SELECT station_id, obs_date, element, value, count(*) AS weight
    FROM observations
    WHERE obs_date IS NOT NULL AND q_flag IS NULL
      AND (element IN ('TMAX', 'TMIN') AND value BETWEEN -900 AND 600
           OR element = 'PRCP' AND value >= 0)
    GROUP BY ALL
)
JOIN city_stations USING (station_id)
GROUP BY name, obs_date, element;

DROP TABLE IF EXISTS climate_report;

CREATE TABLE climate_report USING parquet AS
SELECT *, concat_ws('; ', IF(tmax_days = 0, 'TMAX', NULL), IF(tmin_days = 0, 'TMIN', NULL),
                    IF(prcp_days = 0, 'PRCP', NULL)) AS unmeasured
FROM (
    SELECT name, year(obs_date) AS obs_year,
           count_if(element = 'TMAX') AS tmax_days,
           count_if(element = 'TMIN') AS tmin_days,
           count_if(element = 'PRCP') AS prcp_days,
           count_if(element = 'TMAX' AND level >= summer) AS summer_days,
           count_if(element = 'TMIN' AND level < frost) AS frost_days,
           count_if(element = 'PRCP' AND level >= wet) AS wet_days
    FROM city_medians
    GROUP BY name, year(obs_date)
);
