"""Data quality checks for observations: duplicates, gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from heatrank.functions.aggregates import WEIGHT_COLUMN, latest_integer, weighted_median
from heatrank.operators.medians import value_counts
from heatrank.operators.relational import repeat_rows
from heatrank.operators.series import find_date_gaps
from heatrank.operators.sizing import tasks_for_frame
from heatrank.plans.daily import daily_baselines, with_baseline
from heatrank.plans.readings import (
    OBSERVATION_KEY,
    READING_COLUMNS,
    daily_highs,
    town_readings,
)
from heatrank.sources.dataset import Dataset

# Avoids flagging every small deviation at a station with near-constant anomalies.
MIN_SPREAD = 1.0


def latest_per_key(observations: DataFrame) -> DataFrame:
    """Deduplicate observations to the latest received value per station, date and element.

    Each row includes the number of copies and whether their values conflict. Ties on
    ``received_on`` are broken by the highest value. Rows with a null key column are dropped.
    Duplicates are rare, so rows are range-partitioned by date and station before aggregation.
    The result retains that partitioning.
    """
    valid_observations = observations.dropna(subset=OBSERVATION_KEY)
    partitioned = valid_observations.repartitionByRange(
        tasks_for_frame(observations), "obs_date", "station_id"
    )
    return partitioned.groupBy(*OBSERVATION_KEY).agg(
        latest_integer("value", "received_on").alias("value"),
        F.max("received_on").alias("received_on"),
        count(lit(1)).alias("copies"),
        (~F.min("value").eqNullSafe(F.max("value"))).alias("conflicting"),
    )


def latest_reading_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and re-sent observations, flagging keys with conflicting values."""
    return latest_per_key(Dataset(spark, data_dir)["observations"])


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's missing date ranges, which can silently lower hotness."""
    highs = daily_highs(Dataset(spark, data_dir)["observations"])
    non_null_highs = highs.filter(
        col("station_id").isNotNull() & col("value").isNotNull()
    )
    return find_date_gaps(non_null_highs, ["station_id"], "obs_date")


def suspect_readings(
    spark: SparkSession, data_dir: str, spreads: float = 10.0
) -> DataFrame:
    """Return readings whose anomaly (value minus baseline) is an outlier for their station.

    ``centre`` is the station's median anomaly and ``spread`` is the median absolute deviation
    (MAD). Both are robust to the spikes and sentinel values this check detects.
    """
    readings = town_readings(Dataset(spark, data_dir)).filter(col("value").isNotNull())
    counts = value_counts(readings, ["station_id", "obs_date"])
    station_window = Window.partitionBy("station_id")
    deviation = F.abs(col("anomaly") - col("centre"))
    spread = greatest(weighted_median(deviation).over(station_window), lit(MIN_SPREAD))
    outliers = (
        with_baseline(counts, daily_baselines(counts))
        .withColumn("anomaly", col("value") - col("baseline"))
        .withColumn("centre", weighted_median("anomaly").over(station_window))
        .withColumn("spread", spread)
        .filter(deviation > spreads * col("spread"))
    )
    return repeat_rows(
        outliers.select(*READING_COLUMNS, "anomaly", "centre", "spread", WEIGHT_COLUMN),
        WEIGHT_COLUMN,
    )
