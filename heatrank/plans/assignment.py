"""Assignment of weather stations to towns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from heatrank.functions.geometry import (
    CENTRE,
    POINT_COORDS,
    box_distance,
    km_to_rounded_metres,
)
from heatrank.operators.proximity import join_in_box, join_in_radius
from heatrank.operators.relational import first_per_key, select_rows
from heatrank.rules import TOWN_BOX, TOWN_TYPE
from heatrank.sources.dataset import Dataset

STATION_COLUMNS = ("station_id", "latitude", "longitude", "state")
TOWN_COLUMNS = ("place_id", "name", "lat", "lon", "province")

# Ties between equidistant towns are broken by these columns, in ascending order.
TIE_BREAKERS = ("name", "lat", "lon", "place_id")


def filter_towns(gazetteer: DataFrame) -> DataFrame:
    """Return the gazetteer entries that are towns."""
    return select_rows(gazetteer, {"typ": TOWN_TYPE}, TOWN_COLUMNS)


def assign_towns(
    stations: DataFrame,
    towns: DataFrame,
    keys: tuple[str, ...] = ("station_id",),
    box: tuple[float, float] = TOWN_BOX,
) -> DataFrame:
    """Inner-join each station to the nearest town whose bounding box contains it.

    A key listed at several positions gets the nearest match across all of them.
    """
    pairs = join_in_box(stations, _deduplicate_towns_by_position(towns), box)
    return first_per_key(
        pairs,
        keys,
        [box_distance(POINT_COORDS, CENTRE, box), *_tie_break_order(stations, towns)],
    )


def assign_towns_in_radius(
    stations: DataFrame, towns: DataFrame, radius_km: float
) -> DataFrame:
    """Like :func:`assign_towns`, but by great-circle distance, compared in whole metres."""
    pairs = join_in_radius(stations, _deduplicate_towns_by_position(towns), radius_km)
    order_by = [
        km_to_rounded_metres(col("distance_km")),
        *_tie_break_order(stations, towns),
    ]
    return first_per_key(pairs, ["station_id"], order_by)


def station_positions(dataset: Dataset) -> DataFrame:
    """Return the id and coordinates of every listed station."""
    return dataset["station_list"].select("station_id", *POINT_COORDS)


def station_towns(dataset: Dataset, *town_columns: str) -> DataFrame:
    """Return the id of each station assigned to a town, with the requested ``town_columns``."""
    stations = station_positions(dataset)
    towns = filter_towns(dataset["gazetteer"])
    if not town_columns:
        return stations_near_towns(stations, towns)
    return assign_towns(stations, towns).select("station_id", *town_columns)


def stations_near_towns(stations: DataFrame, towns: DataFrame) -> DataFrame:
    """Return the distinct ids of stations in any town's bounding box, without assigning a town."""
    town_positions = towns.select(*CENTRE).distinct()
    return (
        join_in_box(stations, town_positions, TOWN_BOX).select("station_id").distinct()
    )


def _deduplicate_towns_by_position(towns: DataFrame) -> DataFrame:
    """Keep the first town at each position, since the others would always lose the tie-break."""
    return first_per_key(towns, CENTRE, _town_order(towns))


def _town_order(towns: DataFrame) -> list[Column | str]:
    return [
        col(name).asc_nulls_last() for name in TIE_BREAKERS if name in towns.columns
    ]


def _tie_break_order(stations: DataFrame, towns: DataFrame) -> list[Column | str]:
    return [*_town_order(towns), *stations.columns]
