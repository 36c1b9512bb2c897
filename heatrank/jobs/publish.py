"""Publish a dataset's station mapping, daily baseline and city ranking.

Each job writes under ``target``, or to a new subdirectory of the shared directory, and returns the
stored rows. Rerunning a job overwrites its previous output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatrank.functions.dates import as_date, format_compact_date
from heatrank.jobs.tables import CITY_RANK, CITY_STATIONS, DAILY_BASELINE
from heatrank.plans.assignment import STATION_COLUMNS, assign_towns, filter_towns
from heatrank.plans.daily import daily_baselines
from heatrank.plans.rank_history import month_ends, rankings_on
from heatrank.plans.ranking import build_ranking
from heatrank.plans.readings import town_readings
from heatrank.rules import DEFAULT_AS_OF, HISTORY_END, HISTORY_START
from heatrank.sinks.releases import Release
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.dataset import Dataset


def assign_stations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each station to at most one nearby town and write the mapping."""
    data = Dataset(spark, data_dir)
    stations = data["station_list"].select(*STATION_COLUMNS)
    mapping = assign_towns(stations, filter_towns(data["gazetteer"]))
    return Warehouse.at(spark, target).replace(CITY_STATIONS, mapping)


def daily_baseline(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the median daily high per date across all stations near a town."""
    readings = town_readings(Dataset(spark, data_dir))
    return Warehouse.at(spark, target).replace(
        DAILY_BASELINE, daily_baselines(readings)
    )


def city_rank(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank cities by hot days in the year ending on ``as_of`` and write that date's snapshot.

    Other partitions are unchanged. With ``strict``, fail if the snapshot already exists.
    """
    as_of = as_date(as_of)
    ranks = build_ranking(Dataset(spark, data_dir), as_of)
    return Warehouse.at(spark, target).replace_partition(
        CITY_RANK, ranks, as_of, strict
    )


def rank_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date | str = HISTORY_START,
    last: date | str = HISTORY_END,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a ranking snapshot for each month end from ``first`` through ``last``."""
    dates = month_ends(first, last)
    ranks = rankings_on(Dataset(spark, data_dir), dates)
    snapshots = Warehouse.at(spark, target).replace_partitions(
        CITY_RANK, ranks, dates, strict
    )
    label = format_compact_date("as_of").alias("snapshot_label")
    return snapshots.select(
        "as_of", label, "name", "hotness", "percentile", "percentile_id"
    )


def lookup_city_rank(
    tables: Warehouse | Release, city: str, as_of: date | str
) -> DataFrame:
    """Return a city's row from the ``as_of`` snapshot, or no rows if the city is not ranked."""
    as_of = as_date(as_of)
    if not tables.exists(CITY_RANK, as_of):
        raise FileNotFoundError(f"there is no snapshot of {as_of} in {tables.root}")
    return tables.read(CITY_RANK, [as_of]).filter(col("name") == city)
