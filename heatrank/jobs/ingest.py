"""Ingest raw files into warehouse tables, with one function per step.

Steps share state only through the warehouse. Each overwrites its previous output, quarantines
rejected lines with a reject reason, and returns its rows as stored.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from heatrank.functions.dates import as_date, in_trailing_year
from heatrank.jobs.tables import (
    CITY_RANK,
    CITY_STATIONS,
    DAILY_BASELINE,
    OBSERVATION_SCHEMA,
    READING_SCHEMA,
)
from heatrank.operators.lookup import Lookup
from heatrank.operators.relational import select_rows, union_all
from heatrank.plans.assignment import assign_towns
from heatrank.plans.daily import daily_baselines, flag_hot_days
from heatrank.plans.ranking import rank_cities
from heatrank.plans.readings import READING_COLUMNS, join_stations
from heatrank.rules import DAILY_HIGH, TOWN_TYPE
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.fields import REJECT_REASON, accepted, rejected
from heatrank.sources.lines import read_lines, read_numbered_lines
from heatrank.sources.remote import FETCHED_SCHEMA, UTF8, fetch_lines
from heatrank.sources.weather_files import (
    GAZETTEER_DELIMITER,
    OBSERVATION_DELIMITER,
    parse_gazetteer,
    parse_stations,
    read_observation_year,
)
from heatrank.storage import cached

REJECTED_SCHEMA = "file_name string, line string, reject_reason string"

CITIES = Table("cities", "name string, lat double, lon double")
STATIONS = Table(
    "stations", "station_id string, latitude double, longitude double, state string"
)
READINGS = Table("readings", f"{READING_SCHEMA}, file_year int", "file_year")
ALL_OBSERVATIONS = Table(
    "all_observations", f"file_year int, {OBSERVATION_SCHEMA}", "file_year"
)
FETCHED_LINES = Table("fetched_lines", FETCHED_SCHEMA)
REJECTED_PLACES = Table("rejected_places", f"{REJECTED_SCHEMA}, line_no bigint")
REJECTED_READINGS = Table(
    "rejected_readings", f"{REJECTED_SCHEMA}, file_year int", "file_year"
)


def extract_cities(parsed_gazetteer: DataFrame) -> DataFrame:
    """Return the name and coordinates of each town in the parsed gazetteer."""
    return select_rows(
        accepted(parsed_gazetteer), {"typ": TOWN_TYPE}, ["name", "lat", "lon"]
    )


def load_cities(
    warehouse: Warehouse,
    source: str,
    encoding: str = UTF8,
    delimiter: str = GAZETTEER_DELIMITER,
) -> DataFrame:
    """Load towns from delimited gazetteer files."""
    parsed = parse_gazetteer(
        read_numbered_lines(warehouse.spark, source, encoding), delimiter
    )
    warehouse.replace(REJECTED_PLACES, rejected(parsed))
    return warehouse.replace(CITIES, extract_cities(parsed))


def load_stations(warehouse: Warehouse, source: str, encoding: str = UTF8) -> DataFrame:
    """Load stations for all countries from fixed-width files."""
    lines = read_lines(warehouse.spark, source, encoding)
    return warehouse.replace(STATIONS, parse_stations(lines))


def match_stations(warehouse: Warehouse) -> DataFrame:
    """Map each loaded station to at most one town. Towns from files have a null ``place_id``."""
    stations = warehouse.read(STATIONS).filter(col("station_id").isNotNull())
    mapping = assign_towns(stations, warehouse.read(CITIES))
    return warehouse.replace(CITY_STATIONS, mapping.withColumn("place_id", lit(None)))


def load_readings(
    warehouse: Warehouse,
    source: str,
    year: int,
    encoding: str = UTF8,
    delimiter: str = OBSERVATION_DELIMITER,
) -> DataFrame:
    """Load the daily highs of matched stations from one year's files.

    ``source`` contains a ``{year}`` placeholder. Late-arriving records are partitioned by their
    file's year, so a reload overwrites exactly the rows that came from those files.
    """
    parsed = read_observation_year(warehouse.spark, source, year, encoding, delimiter)
    stations = build_station_lookup(warehouse.read(CITY_STATIONS))
    stored = write_readings_and_rejects(
        warehouse, parsed, stations, (READINGS, REJECTED_READINGS), year
    )
    return stored.select(*READING_COLUMNS)


def write_readings_and_rejects(
    warehouse: Warehouse,
    parsed: DataFrame,
    stations: Lookup,
    tables: tuple[Table, Table],
    partition: int,
) -> DataFrame:
    """Route parsed lines to the readings and rejects tables, overwriting one partition in each.

    Input is decompressed and parsed once for both writes, and only the data they need is cached.
    """
    readings_table, rejects_table = tables
    with cached(select_highs_and_rejects(parsed, stations)) as lines:
        warehouse.replace_partition(rejects_table, rejected(lines), partition)
        return warehouse.replace_partition(readings_table, accepted(lines), partition)


def select_highs_and_rejects(parsed: DataFrame, stations: Lookup) -> DataFrame:
    """Select daily highs for :func:`build_station_lookup` stations, plus rejects with raw text."""
    is_rejected = col(REJECT_REASON).isNotNull()
    reject_cols = [
        when(is_rejected, col(name)).alias(name) for name in ("file_name", "line")
    ]
    candidates = parsed.filter((col("element") == DAILY_HIGH) | is_rejected)
    projected = candidates.select(*READING_COLUMNS, *reject_cols, REJECT_REASON)
    # Detecting hot keys would decompress the files again, so leave skew handling to AQE.
    joined = stations.join(projected, ["station_id"], "left", balanced=True)
    return joined.filter(col("is_wanted") | is_rejected).drop("is_wanted")


def build_station_lookup(stations: DataFrame) -> Lookup:
    """Build a lookup of the station ids whose readings should be loaded."""
    return Lookup(
        stations.select("station_id").distinct().withColumn("is_wanted", lit(True))
    )


def store_baseline(warehouse: Warehouse, years: Collection[int]) -> DataFrame:
    """Store the daily median of the readings for the given file years."""
    return warehouse.replace(
        DAILY_BASELINE, daily_baselines(warehouse.read(READINGS, years))
    )


def store_ranking(
    warehouse: Warehouse, years: Collection[int], as_of: date | str
) -> DataFrame:
    """Rank readings from ``years`` against the stored baseline and write the ``as_of`` snapshot."""
    in_year = in_trailing_year(col("obs_date"), as_of)
    city_names = warehouse.read(CITY_STATIONS).select("station_id", "name")
    readings = join_stations(
        warehouse.read(READINGS, years).filter(in_year), city_names
    )
    city_days = flag_hot_days(
        readings, baseline=warehouse.read(DAILY_BASELINE).filter(in_year)
    )
    return warehouse.replace_partition(
        CITY_RANK, rank_cities(city_days), as_date(as_of)
    )


def convert_years(
    warehouse: Warehouse, source: str, years: Collection[int]
) -> DataFrame:
    """Store all valid rows for the given file years, enabling splittable scans and pruning."""
    parsed = (
        read_observation_year(warehouse.spark, source, year).withColumn(
            "file_year", lit(year)
        )
        for year in sorted(set(years))
    )
    return warehouse.replace_partitions(
        ALL_OBSERVATIONS, accepted(union_all(parsed)), years
    )


def load_urls(
    warehouse: Warehouse,
    manifest: DataFrame,
    strict: bool = False,
    address: Column | None = None,
) -> DataFrame:
    """Download the files in ``manifest`` across the cluster, and store their lines and failures."""
    return warehouse.replace(FETCHED_LINES, fetch_lines(manifest, strict, address))
