"""Nightly incremental job: apply new observations, fixes and station changes atomically.

A station that gains or loses its town affects every date it has ever reported on, so rewriting
those dates would amount to a full rewrite. ``readings`` is therefore a changelog: each row has a
``weight``, the number of identical readings that it inserts or, if negative, retracts. A run
appends only its deltas, applies them to the daily value counts from which baselines are derived,
and recomputes city medians only for the affected cities and dates.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct

from heatrank.functions.aggregates import WEIGHT_COLUMN
from heatrank.functions.dates import as_date, in_trailing_year
from heatrank.jobs.tables import (
    CITY_STATIONS,
    OBS_MONTH,
    READING_SCHEMA,
    trailing_months,
)
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.operators.medians import value_counts
from heatrank.operators.relational import union_all
from heatrank.operators.sizing import tasks_for_rows
from heatrank.plans.assignment import STATION_COLUMNS, assign_towns, filter_towns
from heatrank.plans.daily import (
    daily_baselines,
    is_hot,
    aggregate_series_days,
    with_baseline,
)
from heatrank.plans.fixes import valid_fixes, latest_fixes
from heatrank.plans.ranking import rank_cities
from heatrank.plans.readings import READING_COLUMNS, daily_highs, filter_days
from heatrank.plans.station_history import position_changes
from heatrank.rules import DEFAULT_NIGHTS
from heatrank.sinks.releases import Release
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize_compact, materialize_with_count

STATION_KEY = ["station_id"]
STATION_DAY_KEY = ["station_id", "obs_date"]
CITY_DAY_KEY = ["name", "obs_date"]
LEDGER_KEY = ["station_id", *CITY_DAY_KEY]

# A monthly changelog partition is compacted when it has more layers than this.
MOST_LAYERS = 16


def _month_partitioned_table(name: str, schema: str) -> Table:
    return Table(name, schema, partition="obs_month", derived_as=OBS_MONTH)


READINGS = _month_partitioned_table(
    "readings", f"{READING_SCHEMA}, name string, weight bigint"
)
FIXED_HIGHS = _month_partitioned_table(
    "fixed_highs", f"{READING_SCHEMA}, deleted boolean"
)
DAY_COUNTS = _month_partitioned_table(
    "day_value_counts", "obs_date date, value double, weight bigint"
)
BASELINE = _month_partitioned_table("daily_baseline", "obs_date date, baseline double")
CITY_DAYS = _month_partitioned_table(
    "city_days", "name string, obs_date date, readings bigint, city_median double"
)
SNAPSHOTS = Table(
    "city_rank",
    "as_of date, name string, readings bigint, hotness bigint, percentile double, "
    "percentile_id bigint",
    partition="as_of",
)


@dataclass(frozen=True)
class IncrementalPeriod:
    """The date range to process: after ``last_run``, if any, up to and including ``as_of``."""

    last_run: date | None
    as_of: date

    def holds(self, day: Column) -> Column:
        """Return a predicate, eligible for pushdown, that tests if ``day`` is in this period."""
        within_cutoff = day <= self.as_of
        return (
            within_cutoff
            if self.last_run is None
            else within_cutoff & (day > self.last_run)
        )


@dataclass(frozen=True)
class StationMappingUpdate:
    """The current station-to-city mapping, newly matched stations and stations that left a city."""

    cities: Lookup
    joined: Lookup
    left: Lookup


def refresh(
    spark: SparkSession, data_dir: str, target: str, as_of: date | str
) -> DataFrame:
    """Update the tables under ``target`` through ``as_of`` and return that date's snapshot.

    Processes the observations received, fixes issued and station changes effective since the last
    run, so run it only once ``as_of`` is complete. Towns and the station list are assumed to be
    static. All of a station's readings, including historical ones, count toward its current town,
    and a fix also overrides late-arriving observations. A failed run leaves all tables unchanged.
    Rerunning a processed date just returns its snapshot; any other date before the last run raises
    ``ValueError``.
    """
    data = Dataset(spark, data_dir)
    release = Release(Warehouse(spark, target))
    period = IncrementalPeriod(
        as_date(release.label) if release.label else None, as_date(as_of)
    )
    if not release.exists(SNAPSHOTS, period.as_of):
        if period.last_run and period.as_of < period.last_run:
            raise ValueError(
                f"the tables are at {period.last_run} already, later than {as_of}"
            )
        stations = _update_mapping(release, data, period)
        fixes = _record_fixes(release, data, period)
        _apply_changes(
            release, _compute_reading_changes(release, data, period, stations, fixes)
        )
        _write_snapshot(release, period.as_of)
        release.publish(period.as_of.isoformat())
    return release.read(SNAPSHOTS, [period.as_of])


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    nights: Collection[date | str] = DEFAULT_NIGHTS,
    target: str | None = None,
) -> DataFrame:
    """Refresh the target for each date in chronological order and return the stored snapshots."""
    warehouse = Warehouse.at(spark, target)
    dates = sorted(map(as_date, nights))
    for as_of in dates:
        refresh(spark, data_dir, warehouse.root, as_of)
    return Release(warehouse).read(SNAPSHOTS, dates)


def read_published_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Return the tables of one published release by name. Identical readings share one row."""
    release = Release(Warehouse(spark, target))
    tables = (CITY_STATIONS, BASELINE, CITY_DAYS, SNAPSHOTS)
    readings = _sum_net_weights(release.read(READINGS), LEDGER_KEY)
    return {table.name: release.read(table) for table in tables} | {
        READINGS.name: readings
    }


def _update_mapping(
    release: Release, data: Dataset, period: IncrementalPeriod
) -> StationMappingUpdate:
    """Update the town mapping for changed stations, or for all stations on the first run."""
    station_list = data["station_list"].select(*STATION_COLUMNS)
    changes = position_changes(
        data["station_changes"].filter(period.holds(col("effective_on")))
    )
    changed_stations = changes.join(
        station_list.select("station_id", "state"), STATION_KEY, "left"
    ).select(*STATION_COLUMNS)
    if period.last_run is None:
        changed_stations = changed_stations.unionByName(
            station_list.join(changes, STATION_KEY, "left_anti")
        )
    changed_stations = Lookup(changed_stations)

    stored_mapping = release.read(CITY_STATIONS)
    old_mapping = changed_stations.join(
        stored_mapping, STATION_KEY, "left_semi", balanced=True
    )
    new_mapping = materialize_compact(
        assign_towns(changed_stations.frame, filter_towns(data["gazetteer"]))
    )
    release.merge(
        CITY_STATIONS, changed_stations.frame.select(*STATION_KEY), new_mapping
    )

    columns = ["station_id", "name"]
    return StationMappingUpdate(
        cities=Lookup(release.read(CITY_STATIONS).select(*columns)),
        joined=Lookup(
            new_mapping.join(old_mapping, STATION_KEY, "left_anti").select(*STATION_KEY)
        ),
        left=Lookup(
            old_mapping.select(*columns)
            .subtract(new_mapping.select(*columns))
            .select(*STATION_KEY)
        ),
    )


def _record_fixes(release: Release, data: Dataset, period: IncrementalPeriod) -> Lookup:
    """Upsert and return the period's latest fixes, including those for unmatched stations."""
    issued_fixes = data["observation_fixes"].filter(
        period.holds(col("issued_at").cast("date"))
    )
    deduplicated_fixes = latest_fixes(daily_highs(valid_fixes(issued_fixes)))
    fixes = Lookup(deduplicated_fixes.select(*FIXED_HIGHS.columns()))
    release.merge(FIXED_HIGHS, fixes.frame.select(*STATION_DAY_KEY), fixes.frame)
    return fixes


def _compute_reading_changes(
    release: Release,
    data: Dataset,
    period: IncrementalPeriod,
    stations: StationMappingUpdate,
    fixes: Lookup,
) -> DataFrame:
    """Compute the changelog deltas, reinserting still-valid retracted rows under their new city."""
    retracted, retracted_count = materialize_with_count(
        _get_retracted_readings(release, stations, fixes)
    )
    reassigned = fixes.join(
        retracted.drop("name"), STATION_DAY_KEY, "left_anti", balanced=True
    )

    new_readings = _get_new_readings(data, period, stations)
    new_count, months = new_readings.agg(
        count(lit(1)), collect_set(expr(OBS_MONTH))
    ).first()
    fix_keys = release.read(FIXED_HIGHS, months).select(*STATION_DAY_KEY)
    uncorrected = join_lookup(
        new_readings, fix_keys, STATION_DAY_KEY, "left_anti", balanced=True
    )

    pending_fixes = stations.joined.join(
        fixes.frame, STATION_KEY, "left_anti", balanced=True
    )
    if not stations.joined.is_empty:
        all_fixes = release.read(FIXED_HIGHS)
        pending_fixes = pending_fixes.unionByName(
            stations.joined.join(all_fixes, STATION_KEY, "left_semi", balanced=True)
        )
    corrected = pending_fixes.filter(~col("deleted")).select(
        *READING_COLUMNS, lit(1).alias(WEIGHT_COLUMN)
    )

    inserts = stations.cities.join(
        union_all([reassigned, uncorrected, corrected]), STATION_KEY, balanced=True
    )
    retractions = retracted.withColumn(WEIGHT_COLUMN, -col(WEIGHT_COLUMN))
    # Range-partition by date so that one shuffle serves both the aggregation and the write.
    num_partitions = tasks_for_rows(
        release.spark, new_count + 2 * retracted_count + fixes.frame.count()
    )
    deltas = inserts.unionByName(retractions).repartitionByRange(
        num_partitions, "obs_date", "station_id"
    )
    return _sum_net_weights(deltas, LEDGER_KEY)


def _get_retracted_readings(
    release: Release, stations: StationMappingUpdate, fixes: Lookup
) -> DataFrame:
    """Return stored readings that a new fix overrides or whose station has left its city."""
    candidates = release.read(READINGS, READINGS.partitions_of(fixes.frame))
    retracted = fixes.join(candidates, STATION_DAY_KEY, "left_semi", balanced=True)
    if not stations.left.is_empty:
        history = stations.left.join(
            release.read(READINGS), STATION_KEY, "left_semi", balanced=True
        )
        retracted = stations.left.join(
            retracted, STATION_KEY, "left_anti", balanced=True
        ).unionByName(history)
    return _sum_net_weights(retracted, LEDGER_KEY)


def _get_new_readings(
    data: Dataset, period: IncrementalPeriod, stations: StationMappingUpdate
) -> DataFrame:
    """Return new readings plus a backfill for newly matched stations, each with weight 1."""
    highs = daily_highs(data["observations"])
    received_on = col("received_on")

    def select_readings(station_lookup: Lookup, condition: Column) -> DataFrame:
        return station_lookup.join(
            highs.filter(condition).select(*READING_COLUMNS), STATION_KEY, "left_semi"
        )

    readings = select_readings(stations.cities, period.holds(received_on))
    if period.last_run and not stations.joined.is_empty:
        readings = readings.unionByName(
            select_readings(stations.joined, received_on <= period.last_run)
        )
    return readings.withColumn(WEIGHT_COLUMN, lit(1))


def _apply_changes(release: Release, changes: DataFrame) -> None:
    """Append the changes to the changelog and update the affected baselines and city days."""
    changes, row_count = materialize_with_count(changes)
    months = READINGS.partitions_of(changes)
    if not months:
        return
    _update_city_days(release, changes, row_count, months)
    release.append(READINGS, changes, arranged=True)
    months_to_compact = [
        month for month in months if len(release.layers(READINGS, month)) > MOST_LAYERS
    ]
    compacted = _sum_net_weights(release.read(READINGS, months_to_compact), LEDGER_KEY)
    release.replace_partitions(READINGS, compacted, months_to_compact)
    _update_baselines(release, changes)


def _update_baselines(release: Release, changes: DataFrame) -> None:
    """Update daily value counts and baselines. Readings that only change city net to zero."""
    deltas = materialize_compact(_sum_net_weights(changes, ["obs_date"]))
    months = DAY_COUNTS.partitions_of(deltas)
    days = deltas.select("obs_date").distinct()
    counts = materialize_compact(
        _sum_net_weights(
            release.read(DAY_COUNTS, months).unionByName(deltas), ["obs_date"]
        )
    )
    release.replace_partitions(DAY_COUNTS, counts, months)
    release.merge(BASELINE, days, daily_baselines(filter_days(counts, days)))


def _update_city_days(
    release: Release, changes: DataFrame, rows: int, months: Sequence[int]
) -> None:
    """Recompute the affected city days from the changelog and changes not yet appended to it.

    A date without a baseline has no stored readings, so it is excluded from the lookup.
    """
    existing_days = release.read(BASELINE, months).select("obs_date")
    # A struct join key is null-safe, so a null city name still matches.
    join_key = struct(*CITY_DAY_KEY).alias("city_day")
    affected_keys = Lookup(
        filter_days(changes, existing_days)
        .select(*CITY_DAY_KEY)
        .distinct()
        .select(join_key)
    )
    columns = [*CITY_DAY_KEY, "value", WEIGHT_COLUMN]
    changelog = release.read(READINGS, months).select(*columns, join_key)
    existing, existing_count = materialize_with_count(
        affected_keys.join(changelog, ["city_day"], "left_semi").select(*columns)
    )
    num_partitions = tasks_for_rows(release.spark, rows + existing_count)
    entries = (
        changes.select(*columns)
        .unionByName(existing)
        .repartition(num_partitions, *CITY_DAY_KEY)
    )
    reading_count = F.sum(WEIGHT_COLUMN).alias("readings")
    updates = aggregate_series_days(
        _sum_net_weights(entries, CITY_DAY_KEY),
        "name",
        "city_median",
        reading_count,
        tasks=num_partitions,
        by_day=True,
    )
    release.merge(CITY_DAYS, affected_keys.frame.select("city_day.*"), updates, months)


def _write_snapshot(release: Release, as_of: date) -> None:
    def read_trailing_year(table: Table) -> DataFrame:
        df = release.read(table, trailing_months(as_of))
        return df.filter(in_trailing_year(col("obs_date"), as_of))

    city_days = with_baseline(
        read_trailing_year(CITY_DAYS), read_trailing_year(BASELINE)
    )
    ranks = rank_cities(
        city_days.withColumn("is_hot", is_hot()), F.sum("readings").alias("readings")
    )
    release.replace_partitions(
        SNAPSHOTS, ranks.withColumn("as_of", lit(as_of)), [as_of]
    )


def _sum_net_weights(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the weights per key and value, dropping rows that net to zero."""
    return value_counts(entries, keys).filter(col(WEIGHT_COLUMN) != 0)
