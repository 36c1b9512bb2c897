"""Interpolate a daily temperature surface over position and elevation, with uncertainty.

Station values are reduced to sea level with a fitted lapse rate. The estimate at a place is the
weighted mean of nearby stations, shrunk towards the regional mean where stations are sparse. The
regional mean is in turn shrunk towards the global mean. Leave-one-out cross-validation selects the
local shrinkage and estimates the error variance for each level of support.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    get,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from heatrank.functions.geometry import CENTRE, POINT_COORDS, CoordinateColumns, cube_id
from heatrank.operators.lookup import join_lookup
from heatrank.operators.percentiles import with_percentiles
from heatrank.operators.series import pack_days, unpack_days
from heatrank.operators.sizing import tasks_for_frame, tasks_for_rows
from heatrank.operators.smoothing import Kernel, Neighbourhoods
from heatrank.plans.assignment import station_towns
from heatrank.plans.daily import daily_baselines, is_hot, station_days, with_baseline
from heatrank.plans.ranking import HOTNESS_VALUES
from heatrank.plans.readings import join_stations, daily_highs, filter_usable
from heatrank.rules import DEFAULT_AS_OF, HOT_MARGIN
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize, materialize_compact, materialize_with_metric

LOCAL_KERNEL = Kernel("local", radius_km=30.0, level=12)
REGIONAL_KERNEL = Kernel("regional", radius_km=1500.0, level=6)
CELL_COLUMNS = (LOCAL_KERNEL.cell, REGIONAL_KERNEL.cell)

# Prior weight of the global mean in a regional mean, and candidate prior weights of the regional
# mean in a local mean.
REGIONAL_SHRINKAGE = 0.01
LOCAL_SHRINKAGE_GRID = (0.03, 0.1, 0.3, 1.0, 3.0)

# Standard-atmosphere lapse rate, in tenths of a degree per metre, and its weight as a prior. The
# weight equals one day of data from two stations 140 metres apart in elevation.
STANDARD_LAPSE_RATE = -0.065
STANDARD_LAPSE_WEIGHT = 1e4

# Fit the lapse rate within 64 km cubes so that regional climate does not confound it.
LAPSE_CUBE_LEVEL = 8

# Elevations outside this range, in metres, are placeholders. An imputed elevation gives the global
# mean this prior weight relative to nearby known elevations.
ELEVATION_RANGE = (-450, 9000)
TERRAIN_SHRINKAGE = 0.1

# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
PROBIT_SCALE = 1.702


class Samples:
    """Packed ``sea_level`` series for the stations in ``sites``, with parallelism ``tasks``."""

    def __init__(self, sites: DataFrame, series: DataFrame, tasks: int):
        self.sites = sites
        self.series = series
        self.tasks = tasks
        by_date = unpack_days(series).groupBy("obs_date")
        self._overall = materialize_compact(
            by_date.agg(avg("sea_level").alias("overall"))
        )
        min_date, max_date = self._overall.agg(
            F.min("obs_date"), F.max("obs_date")
        ).first()
        self._first, self._last = (
            lit(day).cast("date") for day in (min_date, max_date)
        )
        self._span = (max_date - min_date).days + 1 if min_date else 0

    def around_places(self, places: DataFrame) -> DataFrame:
        """Return both kernels' sums and the global mean for each place and sampled day."""
        tasks = max(self.tasks, tasks_for_frame(places, self._span))
        local = Neighbourhoods(LOCAL_KERNEL, self.sites, places)
        regional = Neighbourhoods(
            REGIONAL_KERNEL, self.sites, _distinct_regions(places)
        )
        local_sums = local.with_daily_sums(
            self._on_all_days(places), self.series, "sea_level", tasks
        )
        daily_sums = unpack_days(self._with_region(local_sums, regional, places))
        return with_baseline(daily_sums, self._overall)

    def around_stations(self) -> DataFrame:
        """Return the leave-one-out equivalent of :meth:`around_places` for the stations."""
        local = Neighbourhoods(LOCAL_KERNEL, self.sites, self.sites)
        regional = Neighbourhoods(
            REGIONAL_KERNEL, self.sites, _distinct_regions(self.sites)
        )
        local_sums = local.with_daily_sums(
            self.series, self.series, "sea_level", self.tasks
        )

        def align_to_obs_dates(name: str) -> Column:
            return transform(
                "obs_date", lambda day: get(name, datediff(day, self._first))
            )

        aligned = self._with_region(local_sums, regional, self.sites).withColumns(
            {
                name: align_to_obs_dates(name)
                for name in (REGIONAL_KERNEL.total, REGIONAL_KERNEL.support)
            }
        )
        daily_sums = with_baseline(unpack_days(aligned), self._overall)
        return local.without_own(
            regional.without_own(daily_sums, "sea_level"), "sea_level"
        )

    def _with_region(
        self, series: DataFrame, neighbourhoods: Neighbourhoods, sites: DataFrame
    ) -> DataFrame:
        """Add regional sums for the full date range, computed once per region in ``sites``."""
        regions = self._on_all_days(_distinct_regions(sites))
        regional_sums = neighbourhoods.with_daily_sums(
            regions, self.series, "sea_level", self.tasks
        )
        return join_lookup(
            series,
            regional_sums.drop("obs_date"),
            [REGIONAL_KERNEL.cell],
            balanced=True,
        )

    def _on_all_days(self, places: DataFrame) -> DataFrame:
        calendar = coalesce(
            sequence(self._first, self._last), array().cast("array<date>")
        )
        return places.withColumn("obs_date", calendar)


@dataclass(frozen=True)
class Surface:
    """A fitted surface. ``variances`` holds the local, regional and global error variances."""

    samples: Samples
    lapse_rate: float
    local_pull: float
    variances: tuple[float, ...]

    def estimate(
        self, places: DataFrame, coords: CoordinateColumns = CENTRE
    ) -> DataFrame:
        """Return an ``estimate`` and its ``uncertainty`` for each place and fitted day.

        The uncertainty is a standard deviation. Places without valid coordinates are dropped, and
        a missing ``elevation`` is imputed from nearby stations.
        """
        targets = materialize_compact(_build_sites(places, coords, self.samples.sites))
        components = zip(_blend_weights(self.local_pull), self.variances, strict=True)
        variance = sum(
            weight * component_variance for weight, component_variance in components
        )
        variance_from_elevation = self.lapse_rate**2 * col("elevation_variance")
        # Nest the input columns in a struct so that arrays are not unpacked as daily values.
        place_struct = struct(
            *(name for name in places.columns if name != "elevation")
        ).alias("_place")
        nested_targets = targets.select(
            place_struct, *CELL_COLUMNS, "elevation", "elevation_variance"
        )
        return self.samples.around_places(nested_targets).select(
            "_place.*",
            "elevation",
            "obs_date",
            (
                _blended_estimate(self.local_pull) + self.lapse_rate * col("elevation")
            ).alias("estimate"),
            sqrt(variance + variance_from_elevation).alias("uncertainty"),
        )


def fit_surface(readings: DataFrame, stations: DataFrame) -> Surface:
    """Fit a surface to readings with one ``value`` per station and day."""
    sites = materialize(
        _build_sites(
            stations.select("station_id", *POINT_COORDS, "elevation"), POINT_COORDS
        )
    )
    site_attributes = sites.select(
        "station_id",
        LOCAL_KERNEL.cell,
        REGIONAL_KERNEL.cell,
        "elevation",
        "height",
        cube_id(POINT_COORDS.in_space(), LAPSE_CUBE_LEVEL).alias("district"),
    )
    series = pack_days(readings, ["station_id"], "value")
    located_series, row_count = materialize_with_metric(
        join_lookup(series, site_attributes, ["station_id"], balanced=True),
        F.sum(size("obs_date")),
    )
    tasks = tasks_for_rows(readings.sparkSession, row_count or 0)
    lapse_rate = _fit_lapse_rate(
        unpack_days(located_series.repartition(tasks, "district"))
    )
    sea_level = transform("value", lambda value: value - lapse_rate * col("elevation"))
    sea_level_series = located_series.select(
        "station_id", *CELL_COLUMNS, "obs_date", sea_level.alias("sea_level")
    )
    samples = Samples(sites, sea_level_series, tasks)

    scores = (
        samples.around_stations()
        .agg(*(_shrinkage_mse(shrinkage) for shrinkage in LOCAL_SHRINKAGE_GRID))
        .first()
    )
    best = min(scores, key=lambda score: score.error or 0.0)
    max_variance = max(
        (variance for variance in best.variances if variance is not None), default=0.0
    )
    variances = tuple(
        max_variance if variance is None else variance for variance in best.variances
    )
    return Surface(samples, lapse_rate, best.pull, variances)


def temperature_surface(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all gazetteer entries, including non-towns, by hot days on the fitted surface.

    ``expected_hotness`` accounts for uncertainty by summing each day's probability of being hot.
    Surveyed elevations are used where available. Entries without coordinates get null metrics.
    """
    dataset = Dataset(spark, data_dir)
    highs = filter_usable(daily_highs(dataset["observations"], as_of))
    surface = fit_surface(
        station_days(highs, tasks_for_frame(highs)), dataset["station_list"]
    )
    places = dataset["gazetteer"].select("place_id", *CENTRE)
    daily_estimates = with_baseline(
        surface.estimate(places.join(dataset["place_elevations"], "place_id", "left")),
        daily_baselines(join_stations(highs, station_towns(dataset))),
    )
    exceedance = col("estimate") - col("baseline") - HOT_MARGIN
    hot_probability = 1 / (
        1 + exp(-PROBIT_SCALE * try_divide(exceedance, col("uncertainty")))
    )
    scores = daily_estimates.groupBy("place_id", "elevation").agg(
        count(lit(1)).alias("days"),
        avg("estimate").alias("mean_high"),
        avg("uncertainty").alias("daily_uncertainty"),
        F.sum(coalesce(hot_probability, is_hot("estimate"))).alias("expected_hotness"),
        F.sum(is_hot("estimate")).alias("hotness"),
    )
    ranks = with_percentiles(materialize(scores), "hotness", max_steps=HOTNESS_VALUES)
    return (
        dataset["gazetteer"]
        .select("place_id", "name", "typ")
        .join(ranks, "place_id", "left")
    )


def _build_sites(
    places: DataFrame, coords: CoordinateColumns, terrain: DataFrame | None = None
) -> DataFrame:
    """Add grid cells, elevation and elevation variance to places with valid coordinates.

    Missing elevations are imputed from the known heights in ``terrain``, which defaults to the
    places themselves. Known elevations have zero variance.
    """
    raw_elevation = (
        col("elevation") if "elevation" in places.columns else lit(None).cast("double")
    )
    sites = places.filter(coords.is_on_globe()).select(
        *(name for name in places.columns if name != "elevation"),
        LOCAL_KERNEL.cell_at(coords),
        REGIONAL_KERNEL.cell_at(coords),
        when(raw_elevation.between(*ELEVATION_RANGE), raw_elevation).alias("height"),
    )
    terrain = sites if terrain is None else terrain
    mean, variance = terrain.agg(avg("height"), var_pop("height")).first()
    local_sums = Neighbourhoods(LOCAL_KERNEL, terrain, sites).with_sums(
        sites, terrain, "height"
    )
    imputed_elevation = LOCAL_KERNEL.mean(mean or 0.0, TERRAIN_SHRINKAGE)
    imputation_variance = (variance or 0.0) / (1 + col(LOCAL_KERNEL.support))
    return local_sums.select(
        *sites.columns,
        coalesce("height", imputed_elevation).alias("elevation"),
        when(col("height").isNull(), imputation_variance)
        .otherwise(0.0)
        .alias("elevation_variance"),
    )


def _fit_lapse_rate(samples: DataFrame) -> float:
    """Fit the pooled slope of temperature on known elevation within each district and day."""
    group_stats = samples.groupBy("district", "obs_date").agg(
        regr_sxy("value", "height").alias("sxy"),
        regr_sxx("value", "height").alias("sxx"),
    )
    sxy, sxx = group_stats.agg(F.sum("sxy"), F.sum("sxx")).first()
    prior_weight = STANDARD_LAPSE_WEIGHT
    return ((sxy or 0.0) + prior_weight * STANDARD_LAPSE_RATE) / (
        (sxx or 0.0) + prior_weight
    )


def _distinct_regions(sites: DataFrame) -> DataFrame:
    return sites.select(REGIONAL_KERNEL.cell).distinct()


def _blended_estimate(local_shrinkage: float) -> Column:
    return LOCAL_KERNEL.mean(
        REGIONAL_KERNEL.mean(col("overall"), REGIONAL_SHRINKAGE), local_shrinkage
    )


def _blend_weights(local_shrinkage: float) -> list[Column]:
    """Return the weights of the local, regional and global means in the blended estimate."""
    local_prior_weight = local_shrinkage / (col(LOCAL_KERNEL.support) + local_shrinkage)
    regional_prior_weight = REGIONAL_SHRINKAGE / (
        col(REGIONAL_KERNEL.support) + REGIONAL_SHRINKAGE
    )
    return [
        1 - local_prior_weight,
        local_prior_weight * (1 - regional_prior_weight),
        local_prior_weight * regional_prior_weight,
    ]


def _shrinkage_mse(local_shrinkage: float) -> Column:
    """Return the mean squared error for a shrinkage value, overall and per level of support."""
    squared_error = (_blended_estimate(local_shrinkage) - col("sea_level")) ** 2
    variances = [
        try_divide(F.sum(weight * squared_error), F.sum(weight))
        for weight in _blend_weights(local_shrinkage)
    ]
    return struct(
        lit(local_shrinkage).alias("pull"),
        avg(squared_error).alias("error"),
        array(*variances).alias("variances"),
    )
