"""Compact monthly sketches of each city's daily highs, merged to estimate yearly quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    year,
)

from heatrank.functions.dates import month_start
from heatrank.plans.readings import town_readings
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import Dataset

CITY_MONTH_SUMMARIES = Table(
    "city_month_summaries",
    "name string, month_start date, value_count bigint, sketch binary",
    partition="obs_year",
    derived_as="year(month_start)",
)

# A KLL sketch of this size retains at most about 2,400 values, with a rank error of about 0.35%.
SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_monthly_summaries(readings: DataFrame) -> DataFrame:
    """Build one mergeable quantile sketch per city and month."""
    non_null_readings = readings.filter(col("value").isNotNull())
    return non_null_readings.groupBy(
        "name", month_start("obs_date").alias("month_start")
    ).agg(
        count(lit(1)).alias("value_count"),
        kll_sketch_agg_double(col("value").cast("double"), SKETCH_SIZE).alias("sketch"),
    )


def estimate_yearly_quantiles(summaries: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each city's yearly quantiles within 2% rank error."""
    yearly_sketches = summaries.groupBy(
        "name", year("month_start").alias("obs_year")
    ).agg(
        F.sum("value_count").alias("value_count"),
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return yearly_sketches.select("name", "obs_year", "value_count", *quantiles)


def approx_city_quantiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the monthly summaries and estimate yearly quantiles from the stored table."""
    summaries = build_monthly_summaries(town_readings(Dataset(spark, data_dir), "name"))
    return estimate_yearly_quantiles(
        Warehouse.at(spark, target).replace(CITY_MONTH_SUMMARIES, summaries)
    )
