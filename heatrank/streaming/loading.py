"""Streaming ingestion of matched readings, deduplicated reports and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, every, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from heatrank.jobs.corrections import CURRENT_FIXES, record_fixes
from heatrank.jobs.ingest import (
    REJECTED_SCHEMA,
    write_readings_and_rejects,
    build_station_lookup,
)
from heatrank.jobs.tables import OBS_DAY, READING_SCHEMA
from heatrank.operators.lookup import broadcast_limit
from heatrank.operators.relational import keep_matching
from heatrank.operators.sizing import tasks_for_rows
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.weather_files import OBSERVATION_FIELDS, parse_observations
from heatrank.streaming.batches import start_foreach_batch

ARRIVED_READINGS = Table("arrived_readings", f"{READING_SCHEMA}, batch bigint", "batch")
ARRIVED_REJECTS = Table("arrived_rejects", f"{REJECTED_SCHEMA}, batch bigint", "batch")
DISTINCT_REPORTS = Table(
    "distinct_reports",
    "station_id string, obs_date date, element string, value int, "
    "m_flag string, q_flag string, s_flag string, obs_time string",
    partition="obs_day",
    derived_as=OBS_DAY,
    fine_grained=True,
)

# Deduplication key: rows matching on these columns are the same report, regardless of arrival time.
REPORT_COLUMNS = [field.name for field in OBSERVATION_FIELDS]

# Broadcast size of one report's hash.
DIGEST_BYTES = 16


def start_loading_readings(
    lines: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest daily highs for ``stations`` from incoming lines and quarantine invalid lines."""
    station_lookup = build_station_lookup(stations)
    tables = (ARRIVED_READINGS, ARRIVED_REJECTS)
    for table in tables:
        warehouse.create_if_absent(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_readings_and_rejects(
            warehouse, parse_observations(batch_df), station_lookup, tables, batch_id
        )

    return start_foreach_batch(
        lines, process_batch, warehouse, ARRIVED_READINGS, interval
    )


def start_distinct_reports(
    observations: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store reports, no matter how late a duplicate arrives.

    No watermark can bound that delay, and streaming state would grow into a second copy of all
    data. Each batch is instead deduplicated against the target table's partitions for its days.
    """
    warehouse.create_if_absent(DISTINCT_REPORTS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_reports(warehouse, batch_df)

    reports = observations.select(*REPORT_COLUMNS)
    return start_foreach_batch(
        reports, process_batch, warehouse, DISTINCT_REPORTS, interval
    )


def append_new_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Append reports that are not already stored. ``reports`` is read several times.

    A single shuffle, range-partitioned by day, co-locates incoming and existing duplicates and
    also partitions the rows for writing.
    """
    reports = reports.select(*REPORT_COLUMNS)
    incoming_count, days = reports.agg(
        count(lit(1)), collect_set(expr(OBS_DAY))
    ).first()
    existing_df = warehouse.read(DISTINCT_REPORTS, days)
    if incoming_count * DIGEST_BYTES <= broadcast_limit(warehouse.spark):
        # Prefilter existing rows by hash before any shuffle; full-row comparison handles collisions.
        digest = xxhash64(*REPORT_COLUMNS).alias("digest")
        candidates_df = keep_matching(
            existing_df.select("*", digest), reports.select(digest), ["digest"]
        )
        existing_df = candidates_df.drop("digest")
        estimated_rows = 2 * incoming_count
    else:
        estimated_rows = incoming_count + existing_df.count()
    combined_df = reports.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    partition_columns = [
        "obs_date",
        *(name for name in REPORT_COLUMNS if name != "obs_date"),
    ]
    new_reports = (
        combined_df.repartitionByRange(
            tasks_for_rows(warehouse.spark, estimated_rows), *partition_columns
        )
        .groupBy(*REPORT_COLUMNS)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
    )
    warehouse.append(DISTINCT_REPORTS, new_reports, arranged=True)


def start_latest_fixes(
    fixes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest fix per station, day and element, regardless of arrival order."""
    warehouse.create_if_absent(CURRENT_FIXES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_fixes(warehouse, batch_df, batch_id)

    return start_foreach_batch(fixes, process_batch, warehouse, CURRENT_FIXES, interval)
