"""Synthetic country dataset, as tables and raw files, small enough to verify rankings by hand."""

import gzip
from datetime import date
from pathlib import Path

from heatrank.jobs.workflow import RankingJob
from tests.support import write_dataset

AS_OF = date(2021, 3, 31)

# Dorf is not a town, and Epsilon has no station.
PLACES = [
    (1, "Alpha", 52.50, 13.40, "Stadt"),
    (2, "Beta", 52.50, 13.55, "Stadt"),
    (3, "Gamma", 48.10, 11.60, "Stadt"),
    (4, "Delta", 50.00, 8.00, "Stadt"),
    (5, "Dorf", 51.00, 10.00, "Gemeinde"),
    (6, "Epsilon", 53.20, 7.40, "Stadt"),
]

# S2 is in the bounding boxes of Alpha and Beta. S4 is in Gamma's, but 8 km from its centre.
STATIONS = [
    ("S1", 52.51, 13.39),
    ("S2", 52.50, 13.47),
    ("S3", 52.49, 13.56),
    ("S4", 48.14, 11.69),
    ("S5", 50.00, 8.01),
    ("S6", 51.00, 10.00),
]

# The first and last dates fall just outside the trailing one-year window. On the window's first day
# Alpha is exactly 30 above the baseline, and on 1 July Beta is one below that threshold.
DAILY_HIGHS = {
    date(2020, 3, 30): (300, 300, 100, 100, 100, 400),
    date(2020, 3, 31): (120, 140, 100, 100, 90, 400),
    date(2020, 7, 1): (200, 200, 229, 260, 190, 400),
    date(2021, 3, 31): (150, None, 50, 61, 40, 400),
    date(2021, 4, 1): (100, 100, 100, 100, 300, 400),
}

EXPECTED_BASELINES = list(
    zip(DAILY_HIGHS, (100.0, 100.0, 200.0, 55.5, 100.0), strict=True)
)

EXPECTED_RANKING = [
    (AS_OF, "Alpha", 2, 1.0, 9),
    (AS_OF, "Beta", 0, 0.0, 0),
    (AS_OF, "Delta", 0, 0.0, 0),
    (AS_OF, "Gamma", 1, 2 / 3, 6),
]

READINGS = [
    (station[0], day, value)
    for day, values in DAILY_HIGHS.items()
    for station, value in zip(STATIONS, values, strict=True)
]


def write_parquet_dataset(
    data_dir: Path, readings: list[tuple] = READINGS, places: list[tuple] = PLACES
) -> str:
    """Write the dataset as Parquet tables and return the directory path."""
    observations = [
        (station_id, day, "TMAX", value, None, None, None, None, day)
        for station_id, day, value in readings
    ]
    return write_dataset(
        data_dir, gazetteer=places, station_list=STATIONS, observations=observations
    )


def create_job_with_raw_files(data_dir: Path) -> RankingJob:
    """Write the dataset as raw files, including lines to be skipped, and return a job that reads them."""
    place_lines = [
        "id\tname\tlat\tlon\ttyp",
        *("\t".join(map(str, place)) for place in PLACES),
    ]
    (data_dir / "places.tab").write_text(
        "\n".join([*place_lines, "7\tLong\t50\t8.01\tStadt\t"])
    )
    station_lines = (
        f"{station_id:11} {lat:8.4f} {lon:9.4f}" for station_id, lat, lon in STATIONS
    )
    (data_dir / "stations.txt").write_text("\n".join(station_lines))
    for year in (2020, 2021):
        lines = [
            f"{station_id},{day:%Y%m%d},TMAX,{value or ''},,,E,"
            for station_id, day, value in READINGS
            if day.year == year
        ]
        ignored_lines = [
            f"S3,{year}0331,TMIN,900,,,E,",
            f"S3,{year}0331,TMAX,hot,,,E,",
            "",
        ]
        (data_dir / f"{year}.csv.gz").write_bytes(
            gzip.compress("\n".join(ignored_lines + lines).encode())
        )
    return RankingJob(
        gazetteer=str(data_dir / "places.tab"),
        stations=str(data_dir / "stations.txt"),
        observations=str(data_dir / "{year}.csv.gz"),
        target=str(data_dir / "tables"),
    )
