"""Filters and joins that produce readings: dated daily highs from stations assigned to a town."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from heatrank.functions.dates import in_trailing_year
from heatrank.operators.lookup import join_lookup
from heatrank.plans.assignment import station_towns
from heatrank.rules import DAILY_HIGH, DEFAULT_AS_OF, PLAUSIBLE_RANGE
from heatrank.sources.dataset import Dataset

READING_COLUMNS = ("station_id", "obs_date", "value")
OBSERVATION_KEY = ("station_id", "obs_date", "element")


def filter_elements(
    observations: DataFrame, elements: Sequence[str], as_of: date | str | None = None
) -> DataFrame:
    """Filter to ``elements`` with a non-null date, in the trailing year of ``as_of`` if given."""
    obs_date = col("obs_date")
    date_filter = (
        obs_date.isNotNull() if as_of is None else in_trailing_year(obs_date, as_of)
    )
    return observations.filter(col("element").isin(*elements) & date_filter)


def daily_highs(observations: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Filter to daily highs with a non-null date, in the trailing year of ``as_of`` if given."""
    return filter_elements(observations, [DAILY_HIGH], as_of)


def filter_usable(observations: DataFrame) -> DataFrame:
    """Filter to observations with a plausible temperature and no quality flag."""
    return observations.filter(
        col("value").between(*PLAUSIBLE_RANGE) & col("q_flag").isNull()
    )


def filter_days(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter to rows on the given ``dates``, which are distinct and so few enough to broadcast."""
    return df.join(broadcast(dates), "obs_date", "left_semi")


def join_stations(
    observations: DataFrame, stations: DataFrame, *keep: str
) -> DataFrame:
    """Join observations to ``stations``; ``keep`` lists extra observation columns to retain."""
    return join_lookup(
        observations.select(*READING_COLUMNS, *keep), stations, ["station_id"]
    )


def town_readings(
    data: Dataset,
    *town_columns: str,
    as_of: date | str | None = None,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Return the dataset's readings, including duplicates, enriched with ``town_columns``."""
    highs = daily_highs(data["observations"], as_of)
    return join_stations(highs, station_towns(data, *town_columns), *keep)


def readings_with_city(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Return every reading used in the ``as_of`` ranking, with its assigned city."""
    return town_readings(Dataset(spark, data_dir), "name", as_of=as_of)
