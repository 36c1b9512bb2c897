"""Incrementally update a stored ranking when the readings for some dates change.

A single changed reading can shift that date's baseline, and therefore every city's hot-day flag
for that date, but it affects no other date. The unit of recomputation is therefore a whole day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heatrank.functions.dates import as_date, in_trailing_year
from heatrank.jobs.tables import CITY_RANK, VERDICTS, trailing_months
from heatrank.plans.daily import flag_hot_days
from heatrank.plans.ranking import rank_cities
from heatrank.plans.readings import filter_days
from heatrank.sinks.warehouse import Warehouse


def recompute_verdicts(
    warehouse: Warehouse, days: DataFrame, readings: DataFrame
) -> None:
    """Recompute and merge the hot-day flags for the distinct ``days`` from all their readings."""
    warehouse.merge(VERDICTS, days, flag_hot_days(filter_days(readings, days)))


def refresh_rank_snapshot(warehouse: Warehouse, as_of: date | str) -> DataFrame:
    """Rank cities from the stored hot-day flags, overwrite the ``as_of`` snapshot and return it."""
    flags = warehouse.read(VERDICTS, trailing_months(as_date(as_of)))
    trailing_year_flags = flags.filter(in_trailing_year(col("obs_date"), as_of))
    return warehouse.replace_partition(
        CITY_RANK, rank_cities(trailing_year_flags), as_date(as_of)
    )
