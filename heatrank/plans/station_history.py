"""Station position history built from open, move and close events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from heatrank.functions.aggregates import WEIGHT_COLUMN
from heatrank.functions.geometry import POINT_COORDS
from heatrank.operators.medians import sparse_value_counts
from heatrank.operators.relational import first_per_key, join_null_safe
from heatrank.operators.series import join_as_of
from heatrank.operators.sizing import tasks_for_frame
from heatrank.plans.assignment import assign_towns, station_positions, filter_towns
from heatrank.plans.daily import aggregate_series_days
from heatrank.plans.readings import daily_highs
from heatrank.sources.dataset import Dataset

CHANGE_OPERATIONS = ("open", "move", "close")


def position_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change per station and any ``extra_keys``.

    Ties on ``effective_on`` are broken by the highest ``change_id``. Close events have null
    coordinates.
    """
    valid_changes = changes.dropna(subset=["station_id", "effective_on"]).filter(
        col("op").isin(*CHANGE_OPERATIONS)
    )
    latest_changes = first_per_key(
        valid_changes,
        ["station_id", *extra_keys],
        [desc("effective_on"), desc("change_id")],
    )
    coordinates = [
        when(col("op") != "close", col(axis)).alias(axis) for axis in POINT_COORDS
    ]
    return latest_changes.select("station_id", "effective_on", *coordinates)


def position_history(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Return effective-dated station positions; ``effective_on`` is null for the initial one."""
    return position_changes(changes, "effective_on").unionByName(
        stations, allowMissingColumns=True
    )


def town_history(positions: DataFrame, towns: DataFrame) -> DataFrame:
    """Assign a town to each historical position; ``place_id`` is null if closed or unmatched."""
    version_key = ("station_id", "effective_on")
    assignments = assign_towns(positions, towns, version_key).select(
        *version_key, "place_id", "name"
    )
    return join_null_safe(
        positions.select(*version_key), assignments, version_key, "left"
    )


def city_days_by_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily city medians using each station's assigned town as of the observation date."""
    data = Dataset(spark, data_dir)
    positions = position_history(station_positions(data), data["station_changes"])
    history = town_history(positions, filter_towns(data["gazetteer"]))
    highs = daily_highs(data["observations"]).filter(col("station_id").isNotNull())
    num_partitions = tasks_for_frame(highs)
    counts = sparse_value_counts(highs, ["station_id", "obs_date"], num_partitions)
    joined = join_as_of(
        counts, history, ["station_id"], "obs_date", "effective_on", num_partitions
    )
    matched = joined.filter(col("place_id").isNotNull())
    counts_by_city = sparse_value_counts(matched, ["name", "obs_date"], num_partitions)
    city_days = aggregate_series_days(
        counts_by_city,
        "name",
        "city_median",
        F.sum(WEIGHT_COLUMN).alias("readings"),
        tasks=num_partitions,
    )
    return city_days.select("name", "obs_date", "readings", "city_median")
