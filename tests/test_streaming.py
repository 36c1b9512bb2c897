"""Tests that streaming output matches batch results across restarts and micro-batch replays."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, median, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from heatrank.jobs.corrections import CURRENT_FIXES, IGNORED_FIXES, record_fixes
from heatrank.jobs.corrections_sql import WINNING_FIXES
from heatrank.jobs.publish_sql import CITY_RANK as CITY_RANK_SQL
from heatrank.jobs.tables import CITY_RANK
from heatrank.plans.assignment import station_towns
from heatrank.plans.readings import town_readings
from heatrank.sources.dataset import SCHEMAS
from heatrank.sources.lines import stream_lines
from heatrank.streaming import baseline, loading, monitoring, ranking
from heatrank.streaming.batches import stream_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    frame,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a streaming query, restarting it for each.

    The second micro-batch fails after all its writes but before Spark commits it, forcing a replay.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, number):
            process_batch(batch_df, number)
            if number == 1 and not failed_batch_ids:
                failed_batch_ids.append(number)
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_and_fail_once)

    def run_batches(table, batches, start_query):
        input_dir = str(tmp_path / "inbox")
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.parquet(f"{input_dir}/{batch_id}")
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(
                        stream_table(spark, table, input_dir)
                    ).awaitTermination()
            start_query(stream_table(spark, table, input_dir)).awaitTermination()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    return run_batches


def split_by_hash(rows, num_buckets=2):
    return [
        rows.filter(pmod(F.hash("*"), lit(num_buckets)) == bucket)
        for bucket in range(num_buckets)
    ]


def make_tmax_observations_df(spark, *rows):
    """Build TMAX observations for January 2021 from (station, day, value, day received) tuples."""
    january_date = partial(date, 2021, 1)
    records = [
        (s, january_date(day), "TMAX", v, *[None] * 4, january_date(received_day))
        for s, day, v, received_day in rows
    ]
    return frame(spark, SCHEMAS["observations"], records)


def test_new_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stations_df = frame(spark, "station_id string", [("A",), ("A",)])

    def ingest_and_collect_values():
        lines_df = stream_lines(spark, str(input_dir), files_per_batch=1)
        loading.start_loading_readings(
            lines_df, stations_df, warehouse
        ).awaitTermination()
        stored_df = warehouse.read(loading.ARRIVED_READINGS)
        return [value for (value,) in collect_sorted_rows(stored_df.select("value"))]

    (input_dir / "1.csv").write_text(
        "A,20200101,TMAX,1\nB,20200101,TMAX,2\nA,never,TMAX,3"
    )
    assert ingest_and_collect_values() == [1]
    (input_dir / "2.csv").write_text("A,20200101,TMAX,1\nA,20200101,TMIN,4")
    (input_dir / "3.csv").write_text("A,19000101,TMAX,")
    assert ingest_and_collect_values() == ingest_and_collect_values() == [None, 1, 1]
    rejected_df = warehouse.read(loading.ARRIVED_REJECTS).select(
        "line", "reject_reason"
    )
    assert_same_rows(rejected_df, [("A,never,TMAX,3", "bad_date")])


def test_deduplicates_reports_across_batches(awkward, warehouse, deliver):
    observations_df = awkward["observations"]
    start_query = partial(loading.start_distinct_reports, warehouse=warehouse)
    deliver("observations", split_by_hash(observations_df), start_query)
    stored_df = warehouse.read(loading.DISTINCT_REPORTS).select(loading.REPORT_COLUMNS)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        observations_df.select(loading.REPORT_COLUMNS).distinct()
    )


def test_keeps_latest_fix_regardless_of_arrival_order(awkward, warehouse, deliver):
    fixes_df = awkward["observation_fixes"]
    start_query = partial(loading.start_latest_fixes, warehouse=warehouse)
    deliver("observation_fixes", split_by_hash(fixes_df), start_query)
    latest_fixes_sql = f"""WITH {WINNING_FIXES}
        SELECT station_id, obs_date, element, fix_id, issued_at, op = 'delete' AS deleted,
               CASE WHEN op <> 'delete' THEN value END AS value FROM winners"""
    assert_matches_sql(warehouse.read(CURRENT_FIXES), latest_fixes_sql, awkward.folder)
    rejected_fixes_sql = """FROM observation_fixes WHERE station_id IS NULL OR obs_date IS NULL
        OR element IS NULL OR coalesce(op, '') NOT IN ('insert', 'update', 'delete')"""
    rejected_df = warehouse.read(IGNORED_FIXES).drop("batch", "reject_reason")
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        run_sql(rejected_fixes_sql, awkward.folder)
    )


def add_counts(warehouse, rows, number):
    counts_df = rows.selectExpr(
        "station_id AS name", "obs_date", "value", "1L AS weight"
    )
    ranking.merge_value_counts(warehouse, counts_df, number)


def add_reports(warehouse, rows, _number):
    loading.append_new_reports(warehouse, rows.drop("received_on"))


def add_fixes(warehouse, rows, number):
    fix_metadata = {"fix_id": number, "op": "update", "issued_at": datetime(2021, 2, 1)}
    fixes_df = rows.withColumns(
        {name: lit(value) for name, value in fix_metadata.items()}
    )
    record_fixes(warehouse, fixes_df, number)


@pytest.mark.parametrize(
    ("add", "table", "values"),
    [
        (add_counts, ranking.CITY_VALUE_COUNTS, [10, 20]),
        (add_reports, loading.DISTINCT_REPORTS, [10, 20]),
        (add_fixes, CURRENT_FIXES, [20]),
    ],
)
def test_single_day_batch_does_not_read_or_rewrite_other_partitions(
    spark, warehouse, add, table, values
):
    warehouse.create_if_absent(table)
    add(
        warehouse, make_tmax_observations_df(spark, ("A", 1, 10, 9), ("A", 3, 10, 9)), 0
    )
    other_partition_files = list_parquet_files(warehouse.path(table))
    for path in other_partition_files:
        # Corrupt these files so that any batch that reads them fails.
        path.write_bytes(b"not parquet")
    for batch_id, value in enumerate([10, 10, 10, 20], 1):
        add(warehouse, make_tmax_observations_df(spark, ("A", 2, value, 9)), batch_id)
    assert other_partition_files < list_parquet_files(warehouse.path(table))
    stored_df = warehouse.read(
        table, table.partitions_of(make_tmax_observations_df(spark, ("A", 2, 0, 9)))
    )
    assert_same_rows(stored_df.select("value"), zip(values))


def test_live_baseline_finalizes_days_and_quarantines_late_readings(
    awkward, warehouse, deliver
):
    received_on = col("received_on")
    batch_index = (received_on > date(2020, 3, 31)).cast("int") + (
        received_on > date(2021, 1, 5)
    ).cast("int")
    batches = [awkward["observations"].filter(batch_index == i) for i in range(3)]
    stations_df = station_towns(awkward)
    start_query = partial(
        baseline.start_live_baseline, stations=stations_df, warehouse=warehouse
    )
    deliver("observations", batches, start_query)

    readings_df = town_readings(awkward, keep=["received_on"])
    is_late = datediff(received_on, "obs_date") > 7
    expected_df = readings_df.groupBy("obs_date").agg(
        median(when(~is_late, col("value"))), count_if(~is_late), count_if(is_late)
    )
    assert collect_sorted_rows(
        warehouse.read(baseline.LIVE_BASELINE)
    ) == collect_sorted_rows(expected_df)
    late_df = warehouse.read(baseline.LATE_READINGS).drop("batch", "reason")
    assert collect_sorted_rows(late_df) == collect_sorted_rows(
        readings_df.filter(is_late)
    )
    assert (
        warehouse.read(baseline.DAY_STATE_TABLES[0])
        .filter("counts IS NOT NULL")
        .isEmpty()
    )


def test_day_stays_open_during_grace_period_and_late_readings_are_quarantined(
    spark, warehouse, deliver
):
    batches = [
        make_tmax_observations_df(spark, ("A", 1, 10, 8)),
        make_tmax_observations_df(spark, ("A", 1, 20, 8), ("A", 1, 99, 9)),
        make_tmax_observations_df(spark, ("A", 1, 30, 2), ("A", 2, 40, 2)),
    ]
    stations_df = frame(spark, "station_id string", [("A",)])
    start_query = partial(
        baseline.start_live_baseline, stations=stations_df, warehouse=warehouse
    )
    deliver("observations", batches, start_query)
    expected = [(date(2021, 1, 1), 15.0, 2, 2), (date(2021, 1, 2), 40.0, 1, 0)]
    assert collect_sorted_rows(warehouse.read(baseline.LIVE_BASELINE)) == expected
    late_df = warehouse.read(baseline.LATE_READINGS).select("value", "reason")
    assert collect_sorted_rows(late_df) == [(30, "day_closed"), (99, "after_grace")]


def test_late_readings_update_live_ranking(awkward, warehouse, deliver):
    mapping_df = station_towns(awkward, "name")
    start_query = partial(
        ranking.start_live_ranking, mapping=mapping_df, warehouse=warehouse
    )
    deliver("observations", split_by_hash(awkward["observations"]), start_query)
    assert_matches_sql(warehouse.read(CITY_RANK), CITY_RANK_SQL, awkward.folder)


def test_station_staleness_is_relative_to_latest_known_station_report(
    spark, warehouse, deliver
):
    stations_df = frame(spark, "station_id string", [("A",), ("B",), ("C",), ("D",)])
    batches = [
        make_tmax_observations_df(
            spark, ("A", 10, 1, 10), ("B", 3, 1, 10), ("unlisted", 30, 1, 10)
        ),
        make_tmax_observations_df(
            spark, ("A", 1, 1, 11), ("C", 2, 1, 11), ("D", 11, None, 11)
        ),
    ]
    start_query = partial(
        monitoring.start_station_monitor, stations=stations_df, warehouse=warehouse
    )
    deliver("observations", batches, start_query)
    assert_same_rows(
        warehouse.read(monitoring.STATION_STATUS).drop("last_day"),
        [
            ("A", 0, "active"),
            ("B", 7, "active"),
            ("C", 8, "silent"),
            ("D", None, "never"),
        ],
    )


def test_rank_requests_use_only_latest_snapshot_as_of_request_date(
    spark, warehouse, deliver
):
    january = date(2021, 1, 31)
    february = date(2021, 2, 28)
    ranks = [
        (january, "A", 1, 0.0, 0),
        (january, "B", 2, 1.0, 9),
        (february, "A", 3, 0.5, 5),
    ]
    null_name_row = (february, None, 4, 1.0, 9)
    warehouse.replace(
        CITY_RANK, frame(spark, CITY_RANK.schema, [*ranks, null_name_row])
    )
    expected_responses = {
        (1, "A", "2021-02-27"): (january, 1, 0),
        (2, "A", "2021-02-28"): (february, 3, 5),
        (3, "B", "2030-01-01"): (february, None, None),
        (4, None, "2021-02-28"): (february, None, None),
        (5, "A", "2021-01-30"): (None, None, None),
        (6, "A", "2021-2-28"): (None, None, None),
    }
    start_query = partial(
        ranking.start_answering_requests,
        snapshot_dates=[january, february],
        warehouse=warehouse,
    )
    deliver(
        "rank_requests",
        split_by_hash(frame(spark, SCHEMAS["rank_requests"], expected_responses)),
        start_query,
    )
    assert_same_rows(
        warehouse.read(ranking.RANK_ANSWERS).drop("batch"),
        [(request[0], *response) for request, response in expected_responses.items()],
    )
