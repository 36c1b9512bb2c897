"""Impute missing days in station time series.

Each estimate is the daily median over all stations, plus the station's mean offset from it, plus
a fitted linear combination of the station's residuals on nearby days and its neighbours' residuals
on the same day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    last,
    lead,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from heatrank.functions.geometry import POINT_COORDS
from heatrank.operators.learning import fit_linear
from heatrank.operators.lookup import join_lookup
from heatrank.operators.series import pack_days, unpack_days
from heatrank.operators.sizing import tasks_for_frame, tasks_for_rows
from heatrank.operators.smoothing import Kernel, Neighbourhoods
from heatrank.plans.assignment import station_positions, station_towns
from heatrank.plans.daily import daily_baselines, station_days, with_baseline
from heatrank.plans.readings import join_stations, daily_highs, filter_usable
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize, materialize_with_metric

NEIGHBOUR_KERNEL = Kernel("neighbours", radius_km=25.0, level=12)

# Half-widths, in days, of the centred rolling windows over a station's own series.
WINDOW_DAYS = (1, 3, 15)

# Pseudo-count of zero observations, which shrinks a mean of few residuals towards 0.
SHRINKAGE = 0.3

FEATURES = (*(f"within_{days}" for days in WINDOW_DAYS), "around")


def impute_missing_readings(
    spark: SparkSession, data_dir: str, hold_out_every: int = 10
) -> DataFrame:
    """Impute missing days for stations near towns, and predict held-out days for evaluation."""
    dataset = Dataset(spark, data_dir)
    highs = filter_usable(daily_highs(dataset["observations"]))
    readings = station_days(
        join_stations(highs, station_towns(dataset)), tasks_for_frame(highs)
    )
    return impute(readings, station_positions(dataset), hold_out_every)


def impute(readings: DataFrame, stations: DataFrame, hold_out_every: int) -> DataFrame:
    """Return an ``estimate`` for each missing or held-out day, with ``actual`` for the latter.

    ``readings`` has one ``value`` per station and day. Every n-th reading of a station is held
    out: its value is masked before anything is computed, so it cannot leak into any estimate.
    """
    if hold_out_every < 2:
        raise ValueError("at most every second day can be held out")
    features = _with_features(
        _build_station_calendar(readings, hold_out_every), stations
    )
    predicted_residual = fit_linear(
        features.filter(col("residual").isNotNull()), FEATURES, "residual"
    )
    # Fall back to a forward fill on days when no station has a reading.
    estimate = coalesce(col("expected") + predicted_residual, "last_value")
    rows_to_impute = features.filter(col("residual").isNull())
    return rows_to_impute.select(
        "station_id", "obs_date", "actual", estimate.alias("estimate")
    )


def _station_date_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("obs_date")


def _build_station_calendar(readings: DataFrame, hold_out_every: int) -> DataFrame:
    """Expand each station's date range to daily rows, moving held-out values to ``actual``."""
    intervals = readings.select(
        "station_id",
        "value",
        col("obs_date").alias("known_on"),
        coalesce(
            date_sub(lead("obs_date").over(_station_date_window()), 1), "obs_date"
        ).alias("until"),
        (row_number().over(_station_date_window()) % hold_out_every == 0).alias(
            "held_out"
        ),
    )
    calendar = intervals.withColumn("obs_date", explode(sequence("known_on", "until")))
    value = when(col("obs_date") == col("known_on"), col("value"))
    return calendar.select(
        "station_id",
        "obs_date",
        when(~col("held_out"), value).alias("value"),
        when(col("held_out"), value).alias("actual"),
    )


def _with_features(calendar: DataFrame, stations: DataFrame) -> DataFrame:
    """Build leave-one-out features, so training rows are comparable to the rows being imputed."""
    anomaly = col("value") - col("baseline")

    def leave_one_out_stats(window: WindowSpec) -> tuple[Column, Column]:
        total = coalesce(F.sum(anomaly).over(window), lit(0.0)) - coalesce(
            anomaly, lit(0.0)
        )
        return total, F.count(anomaly).over(window) - anomaly.isNotNull().cast("int")

    total, count = leave_one_out_stats(Window.partitionBy("station_id"))
    station_offset = total / (count + SHRINKAGE)
    rolling_features = []
    for span in WINDOW_DAYS:
        total, count = leave_one_out_stats(
            _station_date_window().rowsBetween(-span, span)
        )
        rolling_features.append(
            ((total - count * station_offset) / (count + SHRINKAGE)).alias(
                f"within_{span}"
            )
        )

    sites = stations.select("station_id", NEIGHBOUR_KERNEL.cell_at(POINT_COORDS))
    packed_series, row_count = materialize_with_metric(
        pack_days(calendar, ["station_id"], "value", "actual"), F.sum(size("obs_date"))
    )
    tasks = tasks_for_rows(calendar.sparkSession, row_count or 0)
    series = join_lookup(packed_series, sites, ["station_id"], "left", balanced=True)
    baseline = materialize(
        daily_baselines(unpack_days(packed_series.select("obs_date", "value")))
    )

    def unpack_with_residuals(df: DataFrame) -> DataFrame:
        daily_rows = unpack_days(df.repartition(tasks, "station_id"))
        return with_baseline(daily_rows, baseline).withColumn(
            "residual", anomaly - station_offset
        )

    # Shuffle only residuals between neighbours, and build the wide features after the last shuffle.
    residuals = pack_days(
        unpack_with_residuals(series), ["station_id", NEIGHBOUR_KERNEL.cell], "residual"
    )
    neighbourhoods = Neighbourhoods(NEIGHBOUR_KERNEL, sites, sites)
    neighbour_sums = unpack_with_residuals(
        neighbourhoods.with_daily_sums(series, residuals, "residual", tasks)
    )
    needs_imputation = col("residual").isNull()
    last_value = last("value", ignorenulls=True).over(_station_date_window())
    return materialize(
        neighbourhoods.without_own(neighbour_sums, "residual").select(
            "station_id",
            "obs_date",
            "actual",
            when(needs_imputation, last_value).alias("last_value"),
            when(needs_imputation, col("baseline") + station_offset).alias("expected"),
            "residual",
            *rolling_features,
            NEIGHBOUR_KERNEL.mean(0.0, SHRINKAGE).alias("around"),
        )
    )
