"""Parse and profile downloaded files that are stored as tables of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from heatrank.functions.parsing import compact_date, from_tenths, minute_of_day
from heatrank.jobs.ingest import extract_cities
from heatrank.jobs.tables import OBSERVATION_SCHEMA
from heatrank.operators.lookup import join_lookup
from heatrank.plans.assignment import stations_near_towns
from heatrank.rules import DAILY_HIGH
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import LINES_SCHEMA, Dataset
from heatrank.sources.delimited import parse_delimited
from heatrank.sources.fields import REJECT_REASON, Field, accepted, rejected
from heatrank.sources.inference import (
    column_types,
    detect_field_spans,
    scan_with_header,
)
from heatrank.sources.weather_files import (
    GAZETTEER_DELIMITER,
    OBSERVATION_FIELDS,
    parse_gazetteer,
    parse_observations,
    parse_stations,
)

ACCEPTED_OBSERVATIONS = Table(
    "accepted_observations", f"file_name string, line_no bigint, {OBSERVATION_SCHEMA}"
)
QUARANTINE = Table("quarantine", f"{LINES_SCHEMA}, reject_reason string")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the gazetteer files from a full scan."""
    return column_types(
        Dataset(spark, data_dir)["gazetteer_lines"], GAZETTEER_DELIMITER
    )


def infer_fixed_width_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field boundaries of each station file from a full scan."""
    return detect_field_spans(Dataset(spark, data_dir)["station_lines"])


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed gazetteer records using the inferred schema."""
    return scan_with_header(
        Dataset(spark, data_dir)["gazetteer_lines"], GAZETTEER_DELIMITER
    )


def scan_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all station records into nine typed columns."""
    return parse_stations(Dataset(spark, data_dir)["station_lines"])


def column_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert observation fields to dates, whole units and minute of day, or null if malformed."""
    parsed = parse_delimited(
        Dataset(spark, data_dir)["observation_lines"],
        [Field(field.name) for field in OBSERVATION_FIELDS],
        converters={
            "obs_date": compact_date,
            "value": from_tenths,
            "obs_time": minute_of_day,
        },
    )
    return accepted(parsed).select(
        "station_id",
        "obs_date",
        "element",
        col("value").alias("amount"),
        col("obs_time").alias("minute_of_day"),
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid observations as typed rows; quarantine and return the rest with a reason."""
    parsed = parse_observations(Dataset(spark, data_dir)["observation_lines"])
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(ACCEPTED_OBSERVATIONS, accepted(parsed))
    return warehouse.replace(QUARANTINE, rejected(parsed))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each observation file's lines by outcome: loaded, or the first reason for exclusion."""
    data = Dataset(spark, data_dir)
    lines = data["observation_lines"]
    line_outcome = when(col(REJECT_REASON).isNotNull(), "rejected").when(
        ~col("element").eqNullSafe(DAILY_HIGH), "other_element"
    )
    classified_lines = parse_observations(lines).select(
        "file_name", "station_id", line_outcome.alias("line_outcome")
    )
    outcome = coalesce("line_outcome", "station_outcome", lit("unlisted_station"))
    non_empty_lines = join_lookup(
        classified_lines, _classify_stations(data), ["station_id"], "left"
    ).select("file_name", outcome.alias("outcome"))
    empty_lines = lines.filter(col("line") == "").select(
        "file_name", lit("empty_lines")
    )
    outcomes = (
        "empty_lines rejected other_element unlisted_station far_station loaded".split()
    )
    counts = [count_if(col("outcome") == name).alias(name) for name in outcomes]
    total = count(lit(1)).alias("total_lines")
    return non_empty_lines.union(empty_lines).groupBy("file_name").agg(total, *counts)


def _classify_stations(data: Dataset) -> DataFrame:
    """Label each listed station ``loaded`` if it is near a town, otherwise ``far_station``."""
    stations = parse_stations(data["station_lines"])
    nearby_stations = stations_near_towns(
        stations, extract_cities(parse_gazetteer(data["gazetteer_lines"]))
    )
    loaded = nearby_stations.withColumn("station_outcome", lit("loaded"))
    station_ids = stations.select("station_id").distinct()
    return station_ids.join(loaded, "station_id", "left").fillna(
        {"station_outcome": "far_station"}
    )
