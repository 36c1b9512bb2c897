"""Town temperature metrics computed from nearby stations.

Observations are pre-aggregated by station and day before they are joined to nearby towns, so a
station that reports many times a day does not inflate the join output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    median,
    monotonically_increasing_id,
    when,
)

from heatrank.functions.aggregates import WEIGHT_COLUMN
from heatrank.functions.dates import month_start
from heatrank.functions.geometry import CENTRE
from heatrank.operators.lookup import Lookup
from heatrank.operators.medians import middle_value, sparse_value_counts, value_counts
from heatrank.operators.proximity import join_in_radius
from heatrank.operators.relational import keep_matching
from heatrank.operators.series import pack_days, unpack_days
from heatrank.operators.sizing import tasks_for_frame
from heatrank.plans.assignment import station_positions, station_towns, filter_towns
from heatrank.plans.daily import station_days
from heatrank.plans.readings import READING_COLUMNS, daily_highs, filter_usable
from heatrank.rules import DEFAULT_AS_OF, HOT_MARGIN, SURROUNDINGS_KM
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize

# Maximum number of days per station-town pair: a trailing year, including both endpoints.
YEAR_DAYS = 367


def estimate_unmeasured_towns(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    radius_km: float = SURROUNDINGS_KM,
) -> DataFrame:
    """Estimate daily highs for towns without a station using inverse square distance weighting.

    Distances are clamped to at least 1 km. Towns with the same coordinates share one estimate.
    """
    dataset = Dataset(spark, data_dir)
    towns = filter_towns(dataset["gazetteer"]).select("place_id", *CENTRE)
    measured = station_towns(dataset, "place_id").select("place_id").distinct()
    unmeasured = Lookup(towns.join(measured, "place_id", "left_anti"))
    # Give each location a surrogate key, as grouping by coordinates would cause an extra shuffle.
    locations = unmeasured.frame.select(*CENTRE).distinct()
    locations = materialize(locations.withColumn("spot", monotonically_increasing_id()))
    distance = greatest("distance_km", lit(1.0))
    neighbours = Lookup(
        join_in_radius(station_positions(dataset), locations, radius_km).select(
            "station_id", "spot", (1 / (distance * distance)).alias("nearness")
        )
    )
    highs = filter_usable(daily_highs(dataset["observations"], as_of)).select(
        *READING_COLUMNS
    )
    daily = station_days(
        keep_matching(highs, neighbours.frame, ["station_id"]), tasks_for_frame(highs)
    )
    station_series = pack_days(daily, ["station_id"], "value")
    joined = neighbours.join(station_series, ["station_id"], balanced=True)
    estimates = (
        unpack_days(
            joined.repartition(tasks_for_frame(neighbours.frame, YEAR_DAYS), "spot")
        )
        .groupBy("spot", "obs_date")
        .agg(
            count(lit(1)).alias("stations"),
            (F.sum(col("nearness") * col("value")) / F.sum("nearness")).alias(
                "estimate"
            ),
        )
    )
    town_lookup = Lookup(
        unmeasured.join(locations, CENTRE, balanced=True).select("spot", "place_id")
    )
    town_estimates = town_lookup.join(estimates, ["spot"], balanced=True)
    return town_estimates.select("place_id", "obs_date", "stations", "estimate")


def urban_rural_gap(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    radius_km: float = SURROUNDINGS_KM,
    margin: float = HOT_MARGIN,
) -> DataFrame:
    """Compare each town's daily highs with those of nearby stations not assigned to any town.

    Unlike the national baseline, this separates the urban heat island effect from regional climate.
    """
    dataset = Dataset(spark, data_dir)
    assigned = materialize(station_towns(dataset, "place_id", *CENTRE))
    unassigned = station_positions(dataset).join(assigned, "station_id", "left_anti")
    nearby = join_in_radius(
        unassigned, assigned.select("place_id", *CENTRE).distinct(), radius_km
    )
    town_lookup = Lookup(
        assigned.select(
            "station_id", "place_id", lit(True).alias("is_own")
        ).unionByName(
            nearby.select("station_id", "place_id", lit(False).alias("is_own"))
        )
    )
    highs = daily_highs(dataset["observations"], as_of).filter(col("value").isNotNull())
    num_partitions = tasks_for_frame(highs)
    counts = sparse_value_counts(highs, ["station_id", "obs_date"], num_partitions)
    station_month = ["station_id", month_start("obs_date").alias("month")]
    packed = pack_days(
        counts.repartition(num_partitions, "station_id"),
        station_month,
        "value",
        WEIGHT_COLUMN,
    )
    joined = town_lookup.join(packed, ["station_id"], balanced=True)
    unpacked = unpack_days(
        joined.repartition(tasks_for_frame(town_lookup.frame, YEAR_DAYS), "place_id")
    )
    group_keys = ["obs_date", "place_id", "is_own"]
    urban_median = avg(when(col("is_own"), col("middle")))
    rural_median = avg(when(~col("is_own"), col("middle")))
    daily_gaps = (
        value_counts(unpacked, group_keys)
        .withColumn("middle", middle_value(group_keys))
        .groupBy("place_id", "obs_date")
        .agg((urban_median - rural_median).alias("gap"))
        .dropna(subset="gap")
    )
    return daily_gaps.groupBy("place_id").agg(
        count(lit(1)).alias("days"),
        median("gap").alias("median_gap"),
        count_if(col("gap") >= margin).alias("hot_days"),
    )
