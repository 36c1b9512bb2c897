"""City climate models: median polish, regression on the baseline and seasonal clustering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    median,
    regr_intercept,
    regr_slope,
    when,
)

from heatrank.operators.learning import fit_clusters
from heatrank.operators.medians import exact_medians, value_counts
from heatrank.operators.sizing import tasks_for_frame
from heatrank.plans.assignment import station_towns
from heatrank.plans.daily import city_days, excess, hot_day_flags, aggregate_series_days
from heatrank.plans.readings import (
    join_stations,
    daily_highs,
    town_readings,
    filter_usable,
)
from heatrank.sources.dataset import Dataset
from heatrank.storage import cached, materialize

QUARTERS = {"q1": 1, "q2": 2, "q3": 3, "q4": 4}


def city_median_polish(
    spark: SparkSession, data_dir: str, sweeps: int = 5
) -> DataFrame:
    """Separate each city's temperature effect from daily weather using Tukey's median polish.

    This makes cities comparable even if they were measured on different days. The cells stay
    partitioned by city; each sweep shuffles only value counts and broadcasts one effect per day.
    """
    if sweeps < 1:
        raise ValueError(f"there must be at least one sweep, not {sweeps}")
    readings = town_readings(Dataset(spark, data_dir), "name").filter(
        col("value").isNotNull()
    )
    counts = value_counts(readings, ["name", "obs_date"])
    city_effect = median(col("cell") - col("day_effect"))
    with cached(aggregate_series_days(counts, "name", "cell")) as cells:
        residuals = cells.withColumn("value", col("cell"))
        for _ in range(sweeps):
            day_effects = materialize(
                exact_medians(residuals, ["obs_date"], "day_effect")
            )
            joined = cells.join(broadcast(day_effects), "obs_date")
            residuals = joined.withColumn(
                "value", col("cell") - city_effect.over(Window.partitionBy("name"))
            )
        day_count = count(lit(1)).alias("days")
        return materialize(
            joined.groupBy("name").agg(day_count, city_effect.alias("city_effect"))
        )


def city_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of each city's daily high on the baseline.

    A slope above 1 means the city amplifies warm days. Only usable readings are included.
    """
    data = Dataset(spark, data_dir)
    highs = filter_usable(daily_highs(data["observations"]))
    readings = join_stations(highs, station_towns(data, "name"))
    baseline_varies = F.min("baseline") < F.max("baseline")
    return (
        city_days(readings, tasks=tasks_for_frame(highs))
        .groupBy("name")
        .agg(
            count(lit(1)).alias("days"),
            when(baseline_varies, regr_slope("city_median", "baseline")).alias("slope"),
            when(baseline_varies, regr_intercept("city_median", "baseline")).alias(
                "intercept"
            ),
        )
    )


def city_climate_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster cities by their median excess over the baseline in each quarter."""
    medians = [
        median(when(F.quarter("obs_date") == quarter, excess())).alias(name)
        for name, quarter in QUARTERS.items()
    ]
    features = list(QUARTERS)
    cities = hot_day_flags(spark, data_dir).groupBy("name").agg(*medians)
    profiles = materialize(cities.dropna(subset=features))
    return profiles.withColumn("cluster_id", fit_clusters(profiles, features, clusters))
