"""Ranking variants with alternative proximity, baseline, element, margin and quality rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
)

from heatrank.functions.aggregates import latest_integer
from heatrank.operators.lookup import join_lookup
from heatrank.operators.percentiles import with_percentiles
from heatrank.operators.relational import shuffle_for_reuse
from heatrank.plans.assignment import (
    assign_towns_in_radius,
    station_positions,
    station_towns,
    filter_towns,
)
from heatrank.plans.daily import (
    daily_baselines,
    is_hot_agg,
    flag_hot_days,
    with_baseline,
)
from heatrank.plans.ranking import HOTNESS_VALUES, hotness, rank_cities
from heatrank.plans.readings import (
    join_stations,
    daily_highs,
    filter_elements,
    town_readings,
    filter_usable,
)
from heatrank.rules import DEFAULT_AS_OF, HOT_MARGIN, TOWN_RADIUS_KM
from heatrank.sources.dataset import Dataset

RANK_COLUMNS = ("hotness", "percentile", "percentile_id")

# Element codes for the daily maximum, minimum and mean temperature.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "TAVG")


def city_rank_radius(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    radius_km: float = TOWN_RADIUS_KM,
) -> DataFrame:
    """Rank cities using stations within ``radius_km``, and add a score based on the daily mean."""
    data = Dataset(spark, data_dir)
    towns = filter_towns(data["gazetteer"])
    assignments = assign_towns_in_radius(station_positions(data), towns, radius_km)
    highs = daily_highs(data["observations"], as_of)
    readings = join_stations(highs, assignments.select("station_id", "name"))
    is_hot_by_mean = avg("value") >= F.max("baseline") + HOT_MARGIN
    city_days = flag_hot_days(
        readings, is_hot_by_mean.cast("int").alias("is_hot_by_mean")
    )
    ranks = rank_cities(city_days, F.sum("is_hot_by_mean").alias("hotness_by_mean"))
    return ranks.select("name", *RANK_COLUMNS, "hotness_by_mean")


def town_rank_by_province(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Rank towns within each province against its median, keeping same-named towns separate."""
    town_columns = ["place_id", "province", "name"]
    readings = town_readings(Dataset(spark, data_dir), *town_columns, as_of=as_of)
    return with_percentiles(
        _hotness_by_group(readings, town_columns, "province"), "hotness", ["province"]
    )


def city_rank_by_element(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    elements: Sequence[str] = TEMPERATURE_ELEMENTS,
) -> DataFrame:
    """Compute a separate ranking for each element in a single query."""
    data = Dataset(spark, data_dir)
    observations = filter_elements(data["observations"], elements, as_of)
    readings = join_stations(observations, station_towns(data, "name"), "element")
    scores = _hotness_by_group(readings, ["element", "name"], "element")
    max_distinct_scores = len(elements) * HOTNESS_VALUES
    return with_percentiles(
        scores, "hotness", ["element"], max_steps=max_distinct_scores
    )


def hotness_margin_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    margins: Sequence[int] = (10, 20, 30, 40, 50),
) -> DataFrame:
    """Compute a ranking for each margin from a single aggregation, for sensitivity analysis."""
    readings = town_readings(Dataset(spark, data_dir), "name", as_of=as_of)
    margins_by_flag = {
        f"is_hot_{index}": margin for index, margin in enumerate(sorted(set(margins)))
    }
    city_days = (
        with_baseline(readings, daily_baselines(readings))
        .groupBy("name", "obs_date")
        .agg(
            *(
                is_hot_agg(margin).alias(flag)
                for flag, margin in margins_by_flag.items()
            )
        )
    )
    score_structs = [
        struct(lit(margin).alias("margin"), F.sum(flag).alias("hotness"))
        for flag, margin in margins_by_flag.items()
    ]
    cities = city_days.groupBy("name").agg(array(*score_structs).alias("scores"))
    scores = shuffle_for_reuse(cities.select("name", inline("scores")))
    ranks = with_percentiles(
        scores, "hotness", ["margin"], max_steps=len(margins) * HOTNESS_VALUES
    )
    return ranks.select("margin", "name", *RANK_COLUMNS)


def city_rank_quality_checked(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Rank cities by share of hot days, using the latest usable value per station and day.

    Using a share instead of a count avoids penalising cities with missing data.
    """
    data = Dataset(spark, data_dir)
    highs = filter_usable(daily_highs(data["observations"], as_of))
    latest_readings = (
        join_stations(highs, station_towns(data, "name"), "received_on")
        .groupBy("name", "station_id", "obs_date")
        .agg(latest_integer("value", "received_on").alias("value"))
    )
    scores = (
        flag_hot_days(latest_readings)
        .groupBy("name")
        .agg(count(lit(1)).alias("days"), F.sum("is_hot").alias("hot_days"))
        .withColumn("hot_share", col("hot_days") / col("days"))
    )
    return with_percentiles(
        shuffle_for_reuse(scores), "hot_share", max_steps=HOTNESS_VALUES**2
    )


def _hotness_by_group(
    readings: DataFrame, key_columns: Sequence[str], group_column: str
) -> DataFrame:
    """Compute hotness per key, using a separate baseline for each value of ``group_column``.

    The baseline table grows with the number of groups, so its size determines the join strategy.
    """
    # Give the null group a non-null join key so it is not dropped. The prefix prevents collisions.
    keyed_readings = readings.withColumn(
        "group", coalesce(concat(lit("="), group_column), lit(""))
    )
    joined = join_lookup(
        keyed_readings,
        daily_baselines(keyed_readings, ["group"]),
        ["group", "obs_date"],
    )
    daily_flags = joined.groupBy(*key_columns, "obs_date").agg(
        is_hot_agg().alias("is_hot")
    )
    return shuffle_for_reuse(daily_flags.groupBy(*key_columns).agg(hotness()))
