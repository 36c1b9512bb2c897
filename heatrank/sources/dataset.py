"""Schemas and reader for the input tables, stored as ``<folder>/<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "gazetteer": (
        "place_id bigint, name string, lat double, lon double, typ string, province string, "
        "population int, postcodes string"
    ),
    "place_elevations": "place_id bigint, elevation double",
    "station_list": (
        "station_id string, latitude double, longitude double, elevation double, state string, "
        "station_name string, gsn_flag string, hcn_crn_flag string, wmo_id string"
    ),
    "observations": (
        "station_id string, obs_date date, element string, value int, m_flag string, "
        "q_flag string, s_flag string, obs_time string, received_on date"
    ),
    "observation_fixes": (
        "fix_id bigint, op string, station_id string, obs_date date, element string, value int, "
        "issued_at timestamp_ntz"
    ),
    "station_changes": (
        "change_id bigint, station_id string, op string, effective_on date, latitude double, "
        "longitude double"
    ),
    "rank_requests": "request_id bigint, city string, as_of string, requested_at timestamp_ntz",
    "gazetteer_lines": LINES_SCHEMA,
    "station_lines": LINES_SCHEMA,
    "observation_lines": LINES_SCHEMA,
    "remote_files": "file_id bigint, url string, payload binary",
}


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables; ``dataset["observations"]`` reads one with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the Parquet file or directory for ``table``."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
