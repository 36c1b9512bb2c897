"""Approximate queries using fixed-size sketches, trading a bounded error for a smaller shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    xxhash64,
)

from heatrank.functions.dates import month_start
from heatrank.operators.medians import value_counts
from heatrank.plans.daily import flag_hot_days
from heatrank.plans.ranking import rank_cities
from heatrank.plans.readings import OBSERVATION_KEY, town_readings
from heatrank.rules import DEFAULT_AS_OF
from heatrank.sources.dataset import Dataset

# Guarantees a rank error of at most 0.2%, well within the queries' 1% tolerance.
MEDIAN_ACCURACY = 500

# 2^14 registers give distinct counts a standard error of 0.8%, a sixth of the 5% tolerance.
DISTINCT_PRECISION = 14


def approx_median() -> Column:
    """Return an aggregate for the approximate median, with a rank error of at most 1%."""
    return percentile_approx("value", 0.5, MEDIAN_ACCURACY).cast("double")


def approx_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate baseline and the exact count of non-null values for each day."""
    readings_by_day = town_readings(Dataset(spark, data_dir)).groupBy("obs_date")
    return readings_by_day.agg(
        count("value").alias("value_count"), approx_median().alias("baseline")
    )


def approx_city_rank(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Rank cities in a single scan, including each city's count of days with a non-null value.

    The scan builds a histogram per city and day, used for both the baseline and the hot-day flags.
    With one bin per tenth of a degree, the histogram is lossless and smaller than a sketch.
    """
    readings = town_readings(Dataset(spark, data_dir), "name", as_of=as_of)
    daily_flags = flag_hot_days(value_counts(readings, ["name", "obs_date"]))
    ranks = rank_cities(daily_flags, count("is_hot").alias("days"))
    return ranks.select("name", "days", "hotness", "percentile", "percentile_id")


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations per element and month, to detect incomplete loads."""
    reports = Dataset(spark, data_dir)["observations"].dropna(subset=OBSERVATION_KEY)
    # Hash the id first, because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("station_id"), DISTINCT_PRECISION)
    return reports.groupBy("element", month_start("obs_date").alias("month_start")).agg(
        count(lit(1)).alias("report_count"),
        hll_sketch_estimate(sketch).alias("stations"),
    )
