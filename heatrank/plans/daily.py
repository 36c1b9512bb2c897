"""Daily city and national medians, and the hot-day flags derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_distinct, lit

from heatrank.functions.aggregates import (
    WEIGHT_COLUMN,
    median_at_least,
    weighted_mean,
    weighted_median,
)
from heatrank.functions.dates import month_start
from heatrank.operators.medians import (
    exact_medians,
    middle_value,
    sparse_value_counts,
    value_counts,
)
from heatrank.operators.sizing import repartition_by_keys, tasks_for_frame
from heatrank.plans.assignment import station_towns
from heatrank.plans.readings import join_stations, daily_highs, town_readings
from heatrank.rules import HOT_MARGIN
from heatrank.sources.dataset import Dataset


def daily_baselines(readings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each day's median as ``baseline``, from readings or their value counts."""
    return exact_medians(readings, [*group_cols, "obs_date"], "baseline")


def with_baseline(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each day's baseline. With one row per calendar day, it is small enough to broadcast."""
    return df.join(broadcast(baseline), "obs_date")


def aggregate_series_days(
    counts: DataFrame,
    series_key: str,
    median_col: str,
    *measures: Column,
    tasks: int | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Aggregate value counts to one row per series and day, with the median and other measures.

    Partitioning by series is safe for pre-aggregated counts, and saves a shuffle in downstream
    per-series operations. With ``by_day``, rows are partitioned by series and day instead, so
    counts already partitioned that way are not shuffled again.
    """
    partitioned = (
        repartition_by_keys(counts, tasks, series_key, "obs_date")
        if by_day
        else repartition_by_keys(counts, tasks, series_key)
    )
    with_middle_values = partitioned.withColumn(
        "middle", middle_value(["obs_date", series_key])
    )
    return with_middle_values.groupBy(series_key, "obs_date").agg(
        avg("middle").alias(median_col), *measures
    )


def station_days(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compute each station's daily median as ``value``."""
    counts = sparse_value_counts(readings, ["station_id", "obs_date"], tasks)
    return aggregate_series_days(counts, "station_id", "value", tasks=tasks)


def is_hot(
    value_col: str = "city_median", margin: Column | float = HOT_MARGIN
) -> Column:
    """Return 1 if ``value_col`` is at least ``margin`` above baseline, else 0; null if unknown."""
    return (col(value_col) >= col("baseline") + margin).cast("int")


def excess() -> Column:
    """Return the city median minus the baseline."""
    return col("city_median") - col("baseline")


def is_hot_agg(margin: float = HOT_MARGIN, weight: Column | int = 1) -> Column:
    """Return :func:`is_hot` as an aggregate over readings joined to their daily baseline."""
    return median_at_least(col("baseline") + margin, weight).cast("int")


def flag_hot_days(
    readings: DataFrame,
    *measures: Column,
    margin: float = HOT_MARGIN,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Compute ``is_hot`` and ``measures`` per city ``name`` and day, from readings or value counts.

    This is sufficient for ranking and needs only one hash aggregation. Unless a precomputed
    ``baseline`` is given, it is derived from the readings, which are then read twice.
    """
    weight = col(WEIGHT_COLUMN) if WEIGHT_COLUMN in readings.columns else 1
    joined = with_baseline(
        readings, daily_baselines(readings) if baseline is None else baseline
    )
    hot_flag = is_hot_agg(margin, weight).alias("is_hot")
    return joined.groupBy("name", "obs_date").agg(hot_flag, *measures)


def city_days(
    readings: DataFrame, margin: float = HOT_MARGIN, tasks: int | None = None
) -> DataFrame:
    """Like :func:`flag_hot_days`, but also return the ``city_median`` and ``baseline``."""
    counts = sparse_value_counts(readings, ["name", "obs_date"], tasks)
    daily_medians = aggregate_series_days(counts, "name", "city_median", tasks=tasks)
    joined = with_baseline(daily_medians, daily_baselines(counts))
    return joined.select(
        *daily_medians.columns, "baseline", is_hot(margin=margin).alias("is_hot")
    )


def hot_day_flags(
    spark: SparkSession, data_dir: str, margin: float = HOT_MARGIN
) -> DataFrame:
    """Return the hot-day flag, city median and baseline for each city and day."""
    dataset = Dataset(spark, data_dir)
    tasks = tasks_for_frame(daily_highs(dataset["observations"]))
    return city_days(town_readings(dataset, "name"), margin, tasks)


def city_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean daily high per city and day, with reading and station counts."""
    readings = town_readings(Dataset(spark, data_dir), "name")
    group_cols = ["name", "obs_date"]
    station_counts = readings.groupBy(*group_cols).agg(
        count_distinct("station_id").alias("stations")
    )
    # Union the station counts as null-valued rows, so they share the shuffle and need no join.
    counts = value_counts(readings, group_cols).unionByName(
        station_counts, allowMissingColumns=True
    )
    daily_stats = aggregate_series_days(
        counts,
        "name",
        "city_median",
        weighted_mean().alias("city_mean"),
        F.sum(WEIGHT_COLUMN).alias("readings"),
        F.sum("stations").alias("stations"),
    )
    return daily_stats.select(
        *group_cols, "readings", "stations", "city_median", "city_mean"
    )


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly medians of the daily high at town, province and national level."""
    dataset = Dataset(spark, data_dir)
    highs = daily_highs(dataset["observations"]).filter(col("value").isNotNull())
    readings = join_stations(highs, station_towns(dataset, "province", "place_id"))
    month = month_start("obs_date").alias("month_start")
    town_counts = value_counts(readings, [month, "province", "place_id"])
    province_counts = value_counts(town_counts, ["month_start", "province"])
    national_counts = value_counts(province_counts, ["month_start"])

    def summarise(counts: DataFrame, area_level: str, *area_cols: str) -> DataFrame:
        return counts.groupBy(
            "month_start", lit(area_level).alias("area_level"), *area_cols
        ).agg(
            F.sum(WEIGHT_COLUMN).alias("readings"),
            weighted_median().alias("median_value"),
        )

    return (
        summarise(town_counts, "town", "province", "place_id")
        .unionByName(
            summarise(province_counts, "province", "province"), allowMissingColumns=True
        )
        .unionByName(summarise(national_counts, "all"), allowMissingColumns=True)
    )
