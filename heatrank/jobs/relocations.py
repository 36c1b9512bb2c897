"""Incrementally update the station-to-town mapping as stations open, move and close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from heatrank.jobs.publish import assign_stations
from heatrank.jobs.tables import CITY_STATIONS
from heatrank.plans.assignment import assign_towns, filter_towns
from heatrank.plans.station_history import position_changes
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize


def apply_station_changes(
    warehouse: Warehouse, changes: DataFrame, stations: DataFrame, towns: DataFrame
) -> DataFrame:
    """Rematch only the changed stations and report those whose town assignment changed.

    The latest change per station takes precedence, so pass changes from different dates in one
    batch or in chronological order.
    """
    latest_changes = materialize(position_changes(changes).drop("effective_on"))
    changed_stations = latest_changes.join(
        stations.select("station_id", "state"), "station_id", "left"
    )
    new_mapping = materialize(assign_towns(changed_stations, towns))

    def select_place_ids(mapping: DataFrame, alias: str) -> DataFrame:
        return mapping.select("station_id", col("place_id").alias(alias))

    old_id = col("old_place_id")
    new_id = col("new_place_id")
    outcome = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .otherwise("reassigned")
    )
    report = materialize(
        latest_changes.join(
            select_place_ids(warehouse.read(CITY_STATIONS), "old_place_id"),
            "station_id",
            "left",
        )
        .join(select_place_ids(new_mapping, "new_place_id"), "station_id", "left")
        .filter(~old_id.eqNullSafe(new_id))
        .select("station_id", outcome.alias("outcome"), old_id, new_id)
    )
    warehouse.merge(CITY_STATIONS, latest_changes.select("station_id"), new_mapping)
    return report


def refresh_assignment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply a dataset's station changes to the stored mapping, building it first if missing."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    if not warehouse.exists(CITY_STATIONS):
        assign_stations(spark, data_dir, warehouse.root)
    towns = filter_towns(data["gazetteer"])
    return apply_station_changes(
        warehouse, data["station_changes"], data["station_list"], towns
    )
