"""Temperature extremes: heat spells, hottest cities by month and station-day percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, unix_date

from heatrank.functions.dates import month_start
from heatrank.operators.lookup import join_lookup
from heatrank.operators.medians import sparse_value_counts
from heatrank.operators.percentiles import banded_score_distribution
from heatrank.operators.relational import top_n_per_key
from heatrank.operators.series import group_runs
from heatrank.operators.sizing import tasks_for_frame
from heatrank.plans.daily import (
    daily_baselines,
    excess,
    hot_day_flags,
    aggregate_series_days,
    with_baseline,
)
from heatrank.plans.readings import daily_highs, town_readings
from heatrank.rules import HOT_MARGIN
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize

# Excess is half a difference of 32-bit sums, which gives at most 2^17 bands of 2^17 values each.
EXCESS_BAND_WIDTH = 2**16


def heat_spells(
    spark: SparkSession, data_dir: str, margin: float = HOT_MARGIN
) -> DataFrame:
    """Return each city's runs of consecutive hot days, with their length and peak excess."""
    hot_days = hot_day_flags(spark, data_dir, margin).filter(col("is_hot") == 1)
    spells = group_runs(hot_days, ["name"], unix_date("obs_date")).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count(lit(1)).cast("int").alias("days"),
        F.max(excess()).alias("peak_excess"),
    )
    return spells.drop("run")


def hottest_cities_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` cities by hot days per month, breaking ties by total excess."""
    hot_days = hot_day_flags(spark, data_dir).filter(col("is_hot") == 1)
    monthly_totals = hot_days.groupBy(
        month_start("obs_date").alias("month_start"), "name"
    ).agg(F.count(lit(1)).alias("hot_days"), F.sum(excess()).alias("total_excess"))
    order_by = [desc("hot_days"), desc("total_excess"), asc_nulls_last("name")]
    return top_n_per_key(
        monthly_totals, ["month_start"], order_by, count, "month_rank"
    ).select("month_start", "month_rank", "name", "hot_days", "total_excess")


def station_day_percentiles(
    spark: SparkSession, data_dir: str, buckets: int = 100
) -> DataFrame:
    """Compute each station-day's global percentile rank by excess over the baseline."""
    data = Dataset(spark, data_dir)
    num_partitions = tasks_for_frame(daily_highs(data["observations"]))
    readings = town_readings(data).filter(col("value").isNotNull())
    counts = sparse_value_counts(readings, ["station_id", "obs_date"], num_partitions)
    station_days = aggregate_series_days(
        counts, "station_id", "level", tasks=num_partitions
    )
    scores = materialize(
        with_baseline(station_days, daily_baselines(counts)).select(
            "station_id", "obs_date", (col("level") - col("baseline")).alias("excess")
        )
    )
    distribution = banded_score_distribution(
        scores, "excess", EXCESS_BAND_WIDTH, buckets
    )
    ranked = join_lookup(scores, distribution, ["excess"])
    return ranked.select(
        *scores.columns, "percentile", col("percentile_id").alias("bucket_id")
    )
