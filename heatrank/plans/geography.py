"""Spatial joins, coverage and matching between towns and stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from heatrank.functions.geometry import CENTRE, POINT_COORDS, box_distance
from heatrank.operators.graph import connected_components
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.operators.matching import MatchSide, greedy_matching
from heatrank.operators.nearest import nearest_points
from heatrank.operators.proximity import join_in_box, join_in_radius
from heatrank.plans.assignment import station_positions, station_towns, filter_towns
from heatrank.plans.readings import daily_highs
from heatrank.rules import DEFAULT_AS_OF, TOWN_BOX, TOWN_RADIUS_KM
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize


def box_join(
    spark: SparkSession, data_dir: str, box: tuple[float, float] = TOWN_BOX
) -> DataFrame:
    """Join each station to every town whose bounding box contains it."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"]).drop("province")
    return join_in_box(station_positions(data), towns, box).select(
        "station_id", "place_id", "name"
    )


def radius_join(
    spark: SparkSession, data_dir: str, radius_km: float = TOWN_RADIUS_KM
) -> DataFrame:
    """Return all station-town pairs within ``radius_km``, with their great-circle distance."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"]).drop("province")
    pairs = join_in_radius(station_positions(data), towns, radius_km)
    return pairs.select("station_id", "place_id", "name", "distance_km")


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each town's nearest stations, with no distance limit so remote towns still match."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"]).select("place_id", *CENTRE)
    nearest = nearest_points(station_positions(data), towns, "station_id", count)
    return nearest.select(
        "place_id", col("rank").alias("station_rank"), "station_id", "distance_m"
    )


def town_coverage(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Report each town's trailing-year data coverage, or why it has no data for the ranking."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"]).drop("province")
    in_box_counts = (
        join_in_box(
            _station_counts_by_position(data),
            towns.select(*CENTRE).distinct(),
            TOWN_BOX,
        )
        .groupBy(*CENTRE)
        .agg(F.sum("stations").alias("stations_in_box"))
    )
    town_lookup = Lookup(station_towns(data, "place_id"))
    assigned_counts = town_lookup.frame.groupBy("place_id").agg(
        F.count(lit(1)).alias("stations_assigned")
    )
    non_null_highs = daily_highs(data["observations"], as_of).filter(
        col("value").isNotNull()
    )
    day_counts = (
        town_lookup.join(
            non_null_highs.select("station_id", "obs_date"), ["station_id"]
        )
        .groupBy("place_id")
        .agg(count_distinct("obs_date").alias("days_with_value"))
    )
    count_columns = ["stations_in_box", "stations_assigned", "days_with_value"]
    status = (
        when(~CENTRE.is_finite(), "no_coordinates")
        .when(col("stations_in_box") == 0, "no_station")
        .when(col("stations_assigned") == 0, "lost_to_neighbour")
        .when(col("days_with_value") == 0, "no_values")
        .otherwise("measured")
    )
    return (
        join_lookup(towns, in_box_counts, CENTRE, "left")
        .join(assigned_counts.join(day_counts, "place_id", "left"), "place_id", "left")
        .fillna(0, count_columns)
        .select("place_id", "name", *count_columns, status.alias("status"))
    )


def linked_town_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towns that share candidate stations, directly or transitively.

    Each graph node is a distinct town location, identified by its minimum ``place_id``. Each
    station links its candidate nodes to the one with the lowest id (the hub), which connects them
    without generating all pairwise edges.
    """
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"]).select("place_id", *CENTRE)
    nodes = towns.groupBy(*CENTRE).agg(
        F.min("place_id").alias("node"), F.count(lit(1)).alias("towns")
    )
    pairs = materialize(join_in_box(_station_counts_by_position(data), nodes, TOWN_BOX))
    hubs = pairs.groupBy(*POINT_COORDS).agg(F.min("node").alias("other"))
    edges = join_lookup(pairs, hubs, POINT_COORDS)

    # Count each station only at its hub to avoid double counting within a group.
    hub_station_count = when(col("node") == col("other"), col("stations")).otherwise(0)
    node_counts = edges.groupBy(*CENTRE, "node", "towns").agg(
        F.sum(hub_station_count).alias("stations")
    )
    components = connected_components(edges.select("node", "other"))
    members = materialize(
        node_counts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.sum("towns").alias("group_towns"),
        F.sum("stations").alias("group_stations"),
    )
    location_groups = join_lookup(
        members.select(*CENTRE, "component"), groups, ["component"]
    )
    return join_lookup(towns, location_groups, CENTRE, "left").select(
        "place_id",
        coalesce("group_id", "place_id").alias("group_id"),
        coalesce("group_towns", lit(1)).alias("group_towns"),
        coalesce("group_stations", lit(0)).alias("group_stations"),
    )


def one_station_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match towns to stations one-to-one, nearest first, so no town takes every nearby station."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"])
    left = MatchSide(towns.filter(CENTRE.is_finite()), "place_id", CENTRE)
    right = MatchSide(
        station_positions(data).filter(POINT_COORDS.is_finite()),
        "station_id",
        POINT_COORDS,
    )
    candidates = join_in_box(right.groups(), left.groups(), TOWN_BOX)
    cost = box_distance(POINT_COORDS, CENTRE, TOWN_BOX)
    matches = greedy_matching(candidates.withColumn("cost", cost), left, right)
    return towns.join(matches, "place_id").select("place_id", "name", "station_id")


def _station_counts_by_position(data: Dataset) -> DataFrame:
    """Count the stations at each distinct position."""
    return (
        station_positions(data)
        .groupBy(*POINT_COORDS)
        .agg(F.count(lit(1)).alias("stations"))
    )
