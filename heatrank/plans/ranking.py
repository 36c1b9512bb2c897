"""City ranking by number of hot days in a trailing year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatrank.functions.dates import MAX_TRAILING_YEAR_DAYS
from heatrank.operators.percentiles import with_percentiles
from heatrank.operators.relational import shuffle_for_reuse
from heatrank.plans.daily import flag_hot_days
from heatrank.plans.readings import town_readings
from heatrank.rules import DEFAULT_AS_OF, HOT_MARGIN
from heatrank.sources.dataset import Dataset

# Maximum cardinality of hotness (0 to 367, or null), regardless of the number of cities.
HOTNESS_VALUES = MAX_TRAILING_YEAR_DAYS + 2


def hotness() -> Column:
    """Count hot days, returning null rather than 0 if every ``is_hot`` flag is null."""
    return F.sum("is_hot").alias("hotness")


def rank_cities(city_days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``hotness``, ``percentile`` and ``percentile_id`` from a year of hot-day flags."""
    scores = shuffle_for_reuse(city_days.groupBy("name").agg(hotness(), *extra_aggs))
    return with_percentiles(scores, "hotness", max_steps=HOTNESS_VALUES)


def build_ranking(
    data: Dataset, as_of: date | str = DEFAULT_AS_OF, margin: float = HOT_MARGIN
) -> DataFrame:
    """Rank every city with a reading in the trailing year ending on ``as_of``.

    Towns with the same name are treated as one city. A day is hot for a city if its median reading
    is at least ``margin`` above the median of all readings on that day.
    """
    return rank_cities(
        flag_hot_days(town_readings(data, "name", as_of=as_of), margin=margin)
    )
