"""Detect and correct level shifts in station time series by comparison with neighbours.

Weather affects a station and its neighbours alike, whereas a sensor change or relocation affects
only that station. Spark computes each station's daily difference from its neighbours. Changepoint
detection then runs per station, on a series of at most one value per calendar day.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, unix_date, when

from heatrank.functions.geometry import POINT_COORDS
from heatrank.operators.series import join_as_of, pack_days, unpack_days
from heatrank.operators.sizing import tasks_for_frame, tasks_for_rows
from heatrank.operators.smoothing import Kernel, Neighbourhoods
from heatrank.plans.assignment import station_positions
from heatrank.plans.daily import daily_baselines, station_days, with_baseline
from heatrank.plans.readings import READING_COLUMNS, daily_highs, filter_usable
from heatrank.plans.station_history import position_history
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize, materialize_with_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOUR_KERNEL = Kernel("neighbours", radius_km=25.0, level=12)

# Minimum total neighbour weight for a day to be included in the difference series.
MIN_SUPPORT = 0.05

# Minimum shift size, in tenths of a degree, and minimum number of compared days on each side.
MIN_SHIFT = 10.0
MIN_SEGMENT_DAYS = 30

# Significance thresholds, in standard errors. A documented change has a lower threshold because
# its date is known in advance, which makes a false positive less likely.
SIGNIFICANCE_THRESHOLD = 5.0
DOCUMENTED_SIGNIFICANCE_THRESHOLD = 3.0

# Local weather persists, so errors are treated as autocorrelated for up to this many days.
AUTOCORRELATION_DAYS = 20

DAYS_PER_YEAR = 365.25

ADJUSTED_SCHEMA = (
    "station_id string, obs_date date, value double, segment int, adjustment double"
)


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily highs, adjusted to the level of its latest segment."""
    dataset = Dataset(spark, data_dir)
    highs = filter_usable(daily_highs(dataset["observations"])).filter(
        col("station_id").isNotNull()
    )
    positions = position_history(station_positions(dataset), dataset["station_changes"])
    return homogenize(station_days(highs, tasks_for_frame(highs)), positions)


def homogenize(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``segment``, ``adjustment`` and ``adjusted_value`` columns to daily readings.

    ``readings`` has one value per station and day. ``positions`` holds each station's position as
    of each ``effective_on`` date. Each changepoint starts a new segment. Stations without
    neighbours cannot be checked and are left unadjusted.
    """
    sites = materialize(
        positions.select(
            "station_id", "effective_on", NEIGHBOUR_KERNEL.cell_at(POINT_COORDS)
        )
    )
    site_versions = sites.withColumn("version", F.hash("effective_on"))
    readings, row_count = materialize_with_count(readings)
    tasks = tasks_for_rows(readings.sparkSession, row_count)
    located_readings = join_as_of(
        readings, site_versions, ["station_id"], "obs_date", "effective_on", tasks
    )
    # Subtract each station's mean, or the start or end of a neighbour's series looks like a shift.
    deviation = col("value") - col("baseline")
    anomaly = deviation - avg(deviation).over(Window.partitionBy("station_id"))
    daily_anomalies = with_baseline(
        located_readings, daily_baselines(readings)
    ).withColumn("anomaly", anomaly)
    version_keys = ["station_id", "version", NEIGHBOUR_KERNEL.cell]
    packed_series = materialize(
        pack_days(daily_anomalies, version_keys, "value", "anomaly")
    )

    neighbourhoods = Neighbourhoods(NEIGHBOUR_KERNEL, sites, sites)
    packed_sums = neighbourhoods.with_daily_sums(
        packed_series, packed_series, "anomaly", tasks
    )
    neighbour_sums = neighbourhoods.without_own(
        unpack_days(packed_sums.repartition(tasks, "station_id")), "anomaly"
    )
    neighbour_mean = when(
        col(NEIGHBOUR_KERNEL.support) >= MIN_SUPPORT, NEIGHBOUR_KERNEL.mean(0.0, 0.0)
    )
    series = neighbour_sums.select(
        "station_id",
        "obs_date",
        unix_date("obs_date").alias("day"),
        "value",
        coalesce("version", lit(0)).alias("version"),
        "anomaly",
        (col("anomaly") - neighbour_mean).alias("difference"),
    )
    adjusted = series.groupBy("station_id").applyInArrow(
        _adjust_station, ADJUSTED_SCHEMA
    )
    return adjusted.withColumn("adjusted_value", col("value") + col("adjustment"))


def _adjust_station(series: pa.Table) -> pa.Table:
    valid_rows = series.filter(series["difference"].is_valid()).sort_by("day")
    inputs = (
        valid_rows[name].to_numpy()
        for name in ("day", "difference", "anomaly", "version")
    )
    days = series["day"].to_numpy()
    segment = np.zeros(len(days), np.int32)
    adjustment = np.zeros(len(days))
    for first_day, shift in _detect_changepoints(*inputs):
        segment += days >= first_day
        adjustment += shift * (days < first_day)
    passthrough_columns = {name: series[name] for name in READING_COLUMNS}
    return pa.table(
        {**passthrough_columns, "segment": segment, "adjustment": adjustment}
    )


def _detect_changepoints(
    days: np.ndarray, difference: np.ndarray, anomaly: np.ndarray, version: np.ndarray
) -> list[tuple[int, float]]:
    """Return the first day and size of each level shift attributable to this station.

    Forward selection adds step terms to a regression with intercept and seasonal terms for as long
    as the best candidate is significant. A neighbour's shift also appears in the difference series,
    but is rejected because it does not appear in the station's own anomaly.
    """
    num_days = len(days)
    index = np.arange(num_days)
    is_candidate = (index >= MIN_SEGMENT_DAYS) & (index <= num_days - MIN_SEGMENT_DAYS)
    if not is_candidate.any():
        return []
    thresholds = np.where(
        version != np.roll(version, 1),
        DOCUMENTED_SIGNIFICANCE_THRESHOLD,
        SIGNIFICANCE_THRESHOLD,
    )
    phase = 2 * np.pi * days / DAYS_PER_YEAR
    design = np.column_stack([np.ones(num_days), np.sin(phase), np.cos(phase)])
    changepoints = []
    while is_candidate.any():
        scores = _changepoint_scores(design, difference) / thresholds
        start = int(np.argmax(np.where(is_candidate, scores, -1)))
        candidate_design = np.column_stack([design, index >= start])
        weights = np.linalg.lstsq(candidate_design, difference, rcond=None)[0]
        noise_stddev = _newey_west_stddev(
            difference - candidate_design @ weights, len(weights)
        )
        if scores[start] <= noise_stddev or abs(weights[-1]) < MIN_SHIFT:
            break
        design = candidate_design
        changepoints.append(start)
        is_candidate &= np.abs(index - start) >= MIN_SEGMENT_DAYS
    coefs = np.linalg.lstsq(design, np.column_stack([difference, anomaly]), rcond=None)[
        0
    ]
    return [
        (int(days[start]), float(shift))
        for start, (shift, anomaly_shift) in zip(
            changepoints, coefs[len(coefs) - len(changepoints) :], strict=True
        )
        if abs(shift) >= MIN_SHIFT and anomaly_shift / shift > 0.5
    ]


def _changepoint_scores(design: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the square root of the reduction in squared error from a step at each index."""

    def reverse_cumsum(array: np.ndarray) -> np.ndarray:
        return np.cumsum(array[::-1], axis=0)[::-1]

    basis = np.linalg.qr(design)[0]
    residuals = values - basis @ (basis.T @ values)
    step_residual_ss = reverse_cumsum(np.ones(len(values))) - (
        reverse_cumsum(basis) ** 2
    ).sum(axis=1)
    return np.abs(reverse_cumsum(residuals)) / np.sqrt(
        np.maximum(step_residual_ss, 1e-9)
    )


def _newey_west_stddev(residuals: np.ndarray, num_terms: int) -> float:
    """Estimate the Newey-West long-run standard deviation of autocorrelated residuals.

    Autocorrelation makes each fitted term cost several degrees of freedom rather than one, which
    matters for short series.
    """
    window_sums = np.convolve(residuals, np.ones(AUTOCORRELATION_DAYS))
    degrees_of_freedom = len(residuals) - num_terms * AUTOCORRELATION_DAYS / 2
    long_run_stddev = np.sqrt(
        window_sums @ window_sums / (AUTOCORRELATION_DAYS * degrees_of_freedom)
    )
    return float(max(long_run_stddev, residuals.std()))
