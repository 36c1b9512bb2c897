"""End-to-end pipeline from raw files to the stored ranking, run in one call or task by task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatrank.functions.dates import as_date
from heatrank.jobs import ingest
from heatrank.jobs.tables import CITY_RANK
from heatrank.jobs.task_log import Task, TaskRun
from heatrank.rules import DEFAULT_AS_OF, DEFAULT_YEARS
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.lines import ENCODINGS
from heatrank.sources.remote import UTF8
from heatrank.sources.weather_files import (
    GAZETTEER_DELIMITER,
    OBSERVATION_DELIMITER,
    resolve_year_path,
)


@dataclass(frozen=True)
class RankingJob:
    """Job configuration for the sources, target and ranking period, validated on construction.

    Sources are paths, globs or URLs; ``observations`` contains a ``{year}`` placeholder.
    """

    gazetteer: str
    stations: str
    observations: str
    target: str
    years: tuple[int, ...] = DEFAULT_YEARS
    as_of: date | str = DEFAULT_AS_OF
    encoding: str = UTF8
    gazetteer_delimiter: str = GAZETTEER_DELIMITER
    observation_delimiter: str = OBSERVATION_DELIMITER

    def __post_init__(self) -> None:
        if missing := [name for name, value in vars(self).items() if not value]:
            raise ValueError(f"not given: {', '.join(missing)}")
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"the encoding must be one of {ENCODINGS}, not {self.encoding!r}"
            )
        if len(self.gazetteer_delimiter + self.observation_delimiter) > 2:
            raise ValueError("a delimiter must be one character")
        as_date(self.as_of)
        for year in self.years:
            resolve_year_path(self.observations, year)


def build_ranking_tasks(warehouse: Warehouse, job: RankingJob) -> list[Task]:
    """Build the job's tasks in topological order. The yearly loads are mutually independent."""

    def make_task(
        name: str, step: Callable, *settings: object, needs: Sequence[str] = ()
    ) -> Task:
        action = partial(step, warehouse, *settings)
        return Task(name, action, tuple(needs), " ".join(map(str, settings)))

    def make_load_task(year: int) -> Task:
        settings = job.observations, year, job.encoding, job.observation_delimiter
        return make_task(
            f"readings_{year}", ingest.load_readings, *settings, needs=["city_stations"]
        )

    years = sorted(set(job.years))
    load_tasks = [make_load_task(year) for year in years]
    return [
        make_task(
            "cities",
            ingest.load_cities,
            job.gazetteer,
            job.encoding,
            job.gazetteer_delimiter,
        ),
        make_task("stations", ingest.load_stations, job.stations, job.encoding),
        make_task("city_stations", ingest.match_stations, needs=["cities", "stations"]),
        *load_tasks,
        make_task(
            "daily_baseline",
            ingest.store_baseline,
            years,
            needs=[task.name for task in load_tasks],
        ),
        make_task(
            "city_rank",
            ingest.store_ranking,
            years,
            job.as_of,
            needs=["daily_baseline"],
        ),
    ]


def run_ranking_job(spark: SparkSession, job: RankingJob) -> DataFrame:
    """Run every task from scratch and return the stored ranking. A rerun changes only the task log.

    Years that an earlier job loaded into the same target are retained but not ranked.
    """
    run = start_run(spark, job)
    run.run_all()
    return run.warehouse.read(CITY_RANK, [as_date(job.as_of)])


def start_run(spark: SparkSession, job: RankingJob) -> TaskRun:
    """Start a logged run whose tasks can be run individually or resumed after an interruption."""
    warehouse = Warehouse(spark, job.target)
    return TaskRun(warehouse, build_ranking_tasks(warehouse, job))
