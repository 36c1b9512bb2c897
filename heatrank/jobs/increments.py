"""Incrementally update the stored readings and baselines."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heatrank.functions.aggregates import WEIGHT_COLUMN, weighted_median
from heatrank.functions.dates import as_date, in_calendar_year
from heatrank.jobs.tables import READING_SCHEMA
from heatrank.operators.medians import value_counts
from heatrank.plans.readings import filter_days, town_readings
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import Dataset

READINGS_BY_YEAR = Table(
    "readings_by_year", f"obs_year int, {READING_SCHEMA}", "obs_year", "year(obs_date)"
)
BASELINE_COUNTS = Table(
    "baseline_counts", "obs_date date, value double, weight bigint, run int", "run"
)
CURRENT_BASELINE = Table(
    "current_baseline",
    "obs_date date, baseline double, readings bigint, last_run int",
    partition="obs_year",
    derived_as="year(obs_date)",
)


def write_readings_by_year(warehouse: Warehouse, readings: DataFrame) -> None:
    """Overwrite the stored readings for all years."""
    warehouse.replace(READINGS_BY_YEAR, readings)


def reload_year(warehouse: Warehouse, readings: DataFrame, year: int) -> None:
    """Overwrite one year's partition from ``readings``, leaving other partitions untouched."""
    year_readings = readings.filter(in_calendar_year(col("obs_date"), year))
    warehouse.replace_partitions(READINGS_BY_YEAR, year_readings, [year])


def update_baseline(warehouse: Warehouse, new_readings: DataFrame, run_id: int) -> None:
    """Recompute the stored baseline only for the days present in this run's readings.

    Each run stores its readings as value counts, so medians stay exact without rescanning earlier
    readings. Rerunning with the same ``run_id`` and readings is idempotent.
    """
    counts = value_counts(new_readings, ["obs_date"])
    days = (
        warehouse.replace_partition(BASELINE_COUNTS, counts, run_id)
        .select("obs_date")
        .distinct()
    )
    updated_baselines = (
        filter_days(warehouse.read(BASELINE_COUNTS), days)
        .groupBy("obs_date")
        .agg(
            weighted_median().alias("baseline"),
            F.sum(WEIGHT_COLUMN).alias("readings"),
            F.max("run").alias("last_run"),
        )
    )
    warehouse.merge(CURRENT_BASELINE, days, updated_baselines)


def baseline_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date | str] = ("2020-12-31", "2021-03-31"),
    target: str | None = None,
) -> DataFrame:
    """Backfill the baseline in batches by received date; each cutoff is an inclusive batch end."""
    readings = town_readings(Dataset(spark, data_dir), keep=["received_on"])
    warehouse = Warehouse.at(spark, target)
    received_on = col("received_on")
    bounds = [None, *sorted(map(as_date, cutoffs)), None]
    for run_id, (lower_bound, upper_bound) in enumerate(pairwise(bounds), start=1):
        batch = readings.filter(received_on > lower_bound) if lower_bound else readings
        batch = batch.filter(received_on <= upper_bound) if upper_bound else batch
        update_baseline(warehouse, batch, run_id)
    return warehouse.read(CURRENT_BASELINE)
