"""Table definitions shared by multiple jobs."""

from datetime import date

from heatrank.sinks.warehouse import Table

# Monthly partition key: yyyyMM, or 0 for a null date. A correction rewrites only affected months.
OBS_MONTH = "coalesce(year(obs_date) * 100 + month(obs_date), 0)"

# Daily partition key: yyyyMMdd, or 0 for a null date. Used for tables that many small batches
# read and rewrite.
OBS_DAY = "coalesce(year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date), 0)"

READING_SCHEMA = "station_id string, obs_date date, value double"
OBSERVATION_SCHEMA = (
    "station_id string, obs_date date, element string, value double, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)

CITY_STATIONS = Table(
    "city_stations",
    "station_id string, latitude double, longitude double, state string, "
    "place_id bigint, name string, lat double, lon double",
    partition="shard",
    derived_as="pmod(xxhash64(station_id), 4)",
)
DAILY_BASELINE = Table("daily_baseline", "obs_date date, baseline double")
VERDICTS = Table(
    "hot_day_verdicts",
    "name string, obs_date date, is_hot int",
    partition="obs_month",
    derived_as=OBS_MONTH,
)
CITY_RANK = Table(
    "city_rank",
    "as_of date, name string, hotness bigint, percentile double, percentile_id bigint",
    partition="as_of",
)


def trailing_months(as_of: date) -> list[int]:
    """Return the 13 months, as yyyyMM, that overlap the year ending on ``as_of``."""
    end_month = as_of.year * 12 + as_of.month - 1
    return [
        month // 12 * 100 + month % 12 + 1
        for month in range(end_month - 12, end_month + 1)
    ]
