"""Tests for the pipeline from raw files to ranking: end to end, per task and through the CLI."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from heatrank import cli
from heatrank.jobs import ingest, workflow
from heatrank.jobs.tables import (
    CITY_RANK,
    CITY_STATIONS,
    DAILY_BASELINE,
    READING_SCHEMA,
)
from heatrank.jobs.task_log import Task, TaskRun
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.weather_files import read_observation_year
from tests import small_country
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)

TABLES = (
    ingest.CITIES,
    ingest.STATIONS,
    ingest.READINGS,
    ingest.REJECTED_PLACES,
    ingest.REJECTED_READINGS,
    CITY_STATIONS,
    DAILY_BASELINE,
    CITY_RANK,
)


@pytest.fixture
def job(tmp_path):
    # Write a corrupt file for an unrequested year so the job fails if it reads that year.
    (tmp_path / "2019.csv.gz").write_bytes(b"not gzip")
    return small_country.create_job_with_raw_files(tmp_path)


def test_job_builds_ranking_from_raw_files_and_is_idempotent(spark, job):
    warehouse = Warehouse(spark, job.target)
    assert_same_rows(
        workflow.run_ranking_job(spark, job), small_country.EXPECTED_RANKING
    )
    rows_by_table = {
        table: collect_sorted_rows(warehouse.read(table)) for table in TABLES
    }
    assert rows_by_table[DAILY_BASELINE] == small_country.EXPECTED_BASELINES
    assert [row[2:] for row in rows_by_table[ingest.REJECTED_PLACES]] == [
        ("too_many_fields", 8)
    ]
    assert [row[2:] for row in rows_by_table[ingest.REJECTED_READINGS]] == [
        ("bad_value", 2020),
        ("bad_value", 2021),
    ]

    workflow.run_ranking_job(spark, job)
    assert {
        table: collect_sorted_rows(warehouse.read(table)) for table in TABLES
    } == rows_by_table


@pytest.mark.parametrize(
    "mistake",
    [
        {"gazetteer": None},
        {"target": ""},
        {"years": ()},
        {"observations": "x"},
        {"as_of": "soon"},
    ],
)
def test_invalid_job_config_is_rejected_before_writing(job, mistake):
    with pytest.raises(ValueError):
        replace(job, **mistake)
    assert not Path(job.target).exists()


def test_failed_task_blocks_downstream_tasks(spark, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        workflow.run_ranking_job(
            spark, replace(job, gazetteer=f"{job.gazetteer}.missing")
        )
    assert {path.name for path in Path(job.target).iterdir()} == {
        "stations",
        "task_log",
    }


def test_reused_target_ranks_only_requested_years_and_keeps_task_log_consistent(
    spark, job, tmp_path
):
    workflow.start_run(spark, job).resume()
    gazetteer_text = (
        Path(job.gazetteer).read_text().replace("Alpha", "Älpha").replace("\t", ";")
    )
    (tmp_path / "latin.csv").write_bytes(gazetteer_text.encode("latin-1"))
    path_args = [
        f"--{name}={getattr(job, name)}"
        for name in ("stations", "observations", "target")
    ]
    format_args = ["--encoding=ISO-8859-1", "--gazetteer-delimiter=;"]
    cli.main(
        [
            "run",
            f"--gazetteer={tmp_path / 'latin.csv'}",
            *path_args,
            *format_args,
            "--years=2021",
        ]
    )
    warehouse = Warehouse(spark, job.target)
    expected_2021 = [("Beta", 0), ("Delta", 0), ("Gamma", 0), ("Älpha", 1)]
    assert (
        collect_sorted_rows(warehouse.read(CITY_RANK).select("name", "hotness"))
        == expected_2021
    )
    assert (
        collect_sorted_rows(warehouse.read(DAILY_BASELINE))
        == small_country.EXPECTED_BASELINES[3:]
    )

    workflow.start_run(spark, job).resume()
    assert_same_rows(warehouse.read(CITY_RANK), small_country.EXPECTED_RANKING)
    assert (
        collect_sorted_rows(warehouse.read(DAILY_BASELINE))
        == small_country.EXPECTED_BASELINES
    )


def test_ingest_filters_lines_and_matches_stations_without_shuffle(spark, job):
    station_lookup = ingest.build_station_lookup(
        frame(spark, "station_id string", [("S1",)])
    )
    filtered_df = ingest.select_highs_and_rejects(
        read_observation_year(spark, job.observations, 2021), station_lookup
    )
    assert ") Exchange" not in get_physical_plan(filtered_df)
    actual_df = filtered_df.select("station_id", "value", "reject_reason")
    assert collect_sorted_rows(actual_df) == [
        ("S1", 100, None),
        ("S1", 150, None),
        ("S3", None, "bad_value"),
    ]


def test_requested_years_are_converted_with_all_elements(warehouse, job):
    stored_df = ingest.convert_years(warehouse, job.observations, [2020, 2021])
    assert_same_rows(
        stored_df.groupBy("file_year", "element").count(),
        [(2020, "TMAX", 18), (2020, "TMIN", 1), (2021, "TMAX", 12), (2021, "TMIN", 1)],
    )


def test_tasks_run_in_dependency_order_and_invalidate_downstream_tasks(
    spark, warehouse
):
    calls = []

    def make_task(name, *dependencies):
        return Task(name, lambda: calls.append(name) or spark.range(1), dependencies)

    branch_tasks = [make_task("left", "root"), make_task("right", "root")]
    tasks = [make_task("root"), *branch_tasks, make_task("top", "left", "right")]
    with pytest.raises(ValueError, match="wait for root"):
        TaskRun(warehouse, tasks).run("left")
    TaskRun(warehouse, tasks).resume()
    TaskRun(warehouse, tasks).run("right")
    TaskRun(warehouse, tasks).resume()
    calls[1:3] = sorted(calls[1:3])
    assert calls == ["root", "left", "right", "top", "right", "top"]

    calls.clear()
    tasks[1] = replace(tasks[1], settings="another source")
    TaskRun(warehouse, tasks).resume()
    assert calls == ["left", "top"]


def test_independent_tasks_can_run_concurrently(spark, warehouse):
    def load_year(year):
        readings_df = frame(spark, READING_SCHEMA, [("A", None, year)])
        return warehouse.replace_partition(ingest.READINGS, readings_df, year)

    years = range(2018, 2022)
    tasks = [Task(str(year), partial(load_year, year)) for year in years]
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda task: TaskRun(warehouse, tasks).run(task.name), tasks))
    assert TaskRun(warehouse, tasks).finished == {task.name for task in tasks}
    assert_same_rows(
        warehouse.read(ingest.READINGS), [("A", None, year, year) for year in years]
    )


def test_report_is_written_to_output_path(spark, tmp_path):
    data_dir = small_country.write_parquet_dataset(tmp_path)
    output_dir = str(tmp_path / "output")
    options = [f"--data={data_dir}", "--as-of=2020-03-30", f"--output={output_dir}"]
    cli.main(["report", "readings_with_city", *options])
    assert spark.read.parquet(output_dir).count() == 5


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            ["report", "box_join", "--data=x", "--as-of=2021-01-01"],
            "does not take as_of",
        ),
        (["lookup", "Alpha", "--target=/nowhere"], "no snapshot"),
        (["export", "--target=/nowhere", "--url=jdbc:none"], "lacks city_stations"),
        (["lookup", "Alpha", "--target=x", "--as-of=2021-02-30"], "invalid"),
    ],
)
def test_invalid_cli_arguments_exit_with_error_message(capsys, command, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command)
    assert message in capsys.readouterr().err
