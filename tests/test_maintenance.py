"""Test that table maintenance jobs update only the affected data and are idempotent."""

from datetime import date

from pyspark.sql.functions import col, day

from heatrank.jobs import corrections, increments, raw_lines, relocations
from heatrank.jobs.corrections_sql import MERGE_FIXES
from heatrank.jobs.relocations_sql import MAPPING_AFTER_CHANGES
from heatrank.jobs.tables import CITY_STATIONS, READING_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    frame,
    collect_sorted_rows,
)

FIRST = date(2020, 12, 30)
SECOND = date(2020, 12, 31)
THIRD = date(2021, 1, 1)


def test_reload_overwrites_only_target_partition_even_with_empty_input(
    spark, warehouse
):
    original = frame(spark, READING_SCHEMA, [("A", SECOND, 1), ("A", THIRD, 2)])
    increments.write_readings_by_year(warehouse, original)
    other_year_files = list_parquet_files(
        warehouse.path(increments.READINGS_BY_YEAR, 2021)
    )
    updated = frame(
        spark, READING_SCHEMA, [("A", SECOND, 3), ("A", SECOND, 3), ("A", THIRD, 4)]
    )
    for _ in range(2):
        increments.reload_year(warehouse, updated, 2020)
    values = warehouse.read(increments.READINGS_BY_YEAR).select("value")
    assert_same_rows(values, [(2.0,), (3.0,), (3.0,)])

    increments.reload_year(warehouse, updated.limit(0), 2020)
    assert_same_rows(
        warehouse.read(increments.READINGS_BY_YEAR), [(2021, "A", THIRD, 2.0)]
    )
    assert (
        list_parquet_files(warehouse.path(increments.READINGS_BY_YEAR, 2021))
        == other_year_files
    )


def test_update_baseline_changes_only_affected_dates_and_is_idempotent(
    spark, warehouse
):
    readings_by_run = {
        1: [("A", FIRST, 10), ("A", SECOND, 10), ("B", SECOND, 20)],
        2: [("C", SECOND, 90), ("A", THIRD, None)],
        3: [],
    }
    for run_id in (1, 2, 3, 1):
        increments.update_baseline(
            warehouse, frame(spark, READING_SCHEMA, readings_by_run[run_id]), run_id
        )
    assert_same_rows(
        warehouse.read(increments.CURRENT_BASELINE),
        [(FIRST, 10.0, 1, 1), (SECOND, 20.0, 3, 2), (THIRD, None, 1, 2)],
    )


def test_replaying_older_corrections_is_noop(spark, awkward, warehouse):
    corrections.merge_fixes(spark, awkward.folder, warehouse.root)
    reasons = (
        warehouse.read(corrections.IGNORED_FIXES).select("reject_reason").distinct()
    )
    assert collect_sorted_rows(reasons) == [("incomplete_key",), ("unknown_operation",)]

    oldest_fixes = awkward["observation_fixes"].filter(day("issued_at") == 1)
    corrections.apply_fixes(warehouse, oldest_fixes, batch=1)
    stored = warehouse.read(corrections.CURRENT_OBSERVATIONS)
    assert_matches_sql(stored, MERGE_FIXES, awkward.folder)


def test_refreshed_mapping_matches_full_recompute(spark, awkward_dir, warehouse):
    assert not relocations.refresh_assignment(
        spark, awkward_dir, warehouse.root
    ).isEmpty()
    assert relocations.refresh_assignment(spark, awkward_dir, warehouse.root).isEmpty()
    assert_matches_sql(
        warehouse.read(CITY_STATIONS), MAPPING_AFTER_CHANGES, awkward_dir
    )


def test_every_non_empty_line_is_accepted_or_quarantined(spark, awkward, warehouse):
    rejected = raw_lines.quarantine_rows(spark, awkward.folder, warehouse.root)
    accepted = warehouse.read(raw_lines.ACCEPTED_OBSERVATIONS)
    key_cols = ["file_name", "line_no"]
    non_empty_lines = (
        awkward["observation_lines"].filter(col("line") != "").select(key_cols)
    )
    assert collect_sorted_rows(
        accepted.select(key_cols).union(rejected.select(key_cols))
    ) == collect_sorted_rows(non_empty_lines)
