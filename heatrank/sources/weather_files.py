"""Formats and parsers for the raw gazetteer, station list and yearly observation files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from heatrank.functions.parsing import Converter, compact_date
from heatrank.sources.delimited import parse_delimited, parse_with_header
from heatrank.sources.fields import Field
from heatrank.sources.fixed_width import parse_fixed_width
from heatrank.sources.lines import read_lines
from heatrank.sources.remote import UTF8

YEAR_PLACEHOLDER = "{year}"

# The gazetteer is tab-separated, with a header that may include additional columns.
GAZETTEER_DELIMITER = "\t"
GAZETTEER_FIELDS = (
    Field("name"),
    Field("lat", "double"),
    Field("lon", "double"),
    Field("typ"),
)

# The station list has fixed-width fields and no header.
STATION_FIELDS = (
    Field("station_id", "string", (1, 11)),
    Field("latitude", "double", (13, 20)),
    Field("longitude", "double", (22, 30)),
    Field("elevation", "double", (32, 37)),
    Field("state", "string", (39, 40)),
    Field("station_name", "string", (42, 71)),
    Field("gsn_flag", "string", (73, 75)),
    Field("hcn_crn_flag", "string", (77, 79)),
    Field("wmo_id", "string", (81, 85)),
)

# Observations are comma-separated, with no header and no quoting.
OBSERVATION_DELIMITER = ","
OBSERVATION_FIELDS = (
    Field("station_id"),
    Field("obs_date", "date", reject_as="bad_date", required=True),
    Field("element"),
    Field("value", "double", reject_as="bad_value"),
    Field("m_flag"),
    Field("q_flag"),
    Field("s_flag"),
    Field("obs_time"),
)


def parse_gazetteer(
    lines: DataFrame, delimiter: str = GAZETTEER_DELIMITER
) -> DataFrame:
    """Parse numbered gazetteer lines."""
    return parse_with_header(lines, GAZETTEER_FIELDS, delimiter)


def parse_stations(lines: DataFrame) -> DataFrame:
    """Parse station lines into typed columns. No records are rejected."""
    return parse_fixed_width(lines, STATION_FIELDS).select(
        [field.name for field in STATION_FIELDS]
    )


def parse_observations(
    lines: DataFrame,
    converters: Mapping[str, Converter] | None = None,
    delimiter: str = OBSERVATION_DELIMITER,
) -> DataFrame:
    """Parse observation lines. Dates use ``yyyyMMdd`` unless overridden in ``converters``."""
    converters = {"obs_date": compact_date, **(converters or {})}
    return parse_delimited(lines, OBSERVATION_FIELDS, delimiter, converters=converters)


def resolve_year_path(template: str, year: int) -> str:
    """Fill in a path or URL such as ``/landing/*/{year}.csv.gz``."""
    if YEAR_PLACEHOLDER not in template:
        raise ValueError(
            f"the observation source must contain {YEAR_PLACEHOLDER}: {template}"
        )
    return template.replace(YEAR_PLACEHOLDER, f"{year:04d}")


def read_observation_year(
    spark: SparkSession,
    template: str,
    year: int,
    encoding: str = UTF8,
    delimiter: str = OBSERVATION_DELIMITER,
) -> DataFrame:
    """Read and parse only the observation files for ``year``."""
    lines = read_lines(spark, resolve_year_path(template, year), encoding)
    return parse_observations(lines, delimiter=delimiter)
