"""Streaming jobs that update the ranking and serve rank lookup requests."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit
from pyspark.sql.streaming import StreamingQuery

from heatrank.functions.parsing import iso_date
from heatrank.jobs.revisions import refresh_rank_snapshot, recompute_verdicts
from heatrank.jobs.tables import CITY_RANK
from heatrank.operators.lookup import Lookup
from heatrank.operators.medians import value_counts
from heatrank.plans.readings import READING_COLUMNS, daily_highs
from heatrank.rules import DEFAULT_AS_OF
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.storage import materialize
from heatrank.streaming.batches import start_foreach_batch

CITY_VALUE_COUNTS = Table(
    "city_value_counts",
    "name string, obs_date date, value double, weight bigint, batch bigint",
    partition="obs_date",
    fine_grained=True,
)
RANK_ANSWERS = Table(
    "rank_answers",
    "request_id bigint, snapshot_date date, hotness bigint, percentile_id bigint, batch bigint",
    partition="batch",
)


def start_live_ranking(
    observations: DataFrame,
    mapping: DataFrame,
    warehouse: Warehouse,
    as_of: date | str = DEFAULT_AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the ``as_of`` snapshot after each batch, no matter how late its readings arrive.

    Readings are stored as daily value counts, and only the days affected by a batch are read and
    recomputed. ``mapping`` maps each ``station_id`` to its city ``name``.
    """
    city_lookup = Lookup(mapping.select("station_id", "name"))
    for table in (CITY_RANK, CITY_VALUE_COUNTS):
        warehouse.create_if_absent(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = value_counts(
            city_lookup.join(batch_df, ["station_id"]), ["name", "obs_date"]
        )
        new_counts = materialize(counts)
        merged_counts = merge_value_counts(warehouse, new_counts, batch_id)
        recompute_verdicts(
            warehouse, new_counts.select("obs_date").distinct(), merged_counts
        )
        refresh_rank_snapshot(warehouse, as_of)

    highs = daily_highs(observations, as_of).select(*READING_COLUMNS)
    return start_foreach_batch(highs, process_batch, warehouse, CITY_RANK, interval)


def merge_value_counts(
    warehouse: Warehouse, new_counts: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's counts into the stored counts and return all counts for the affected days.

    Earlier batches are compacted into one. Only the latest is kept separate, so that replaying it
    overwrites its counts instead of double-counting.
    """
    days = CITY_VALUE_COUNTS.partitions_of(new_counts)
    existing_counts = warehouse.read(CITY_VALUE_COUNTS, days).filter(
        col("batch") < batch_id
    )
    compacted_counts = value_counts(existing_counts, ["name", "obs_date"]).withColumn(
        "batch", lit(batch_id - 1)
    )
    merged_counts = materialize(
        compacted_counts.unionByName(new_counts.withColumn("batch", lit(batch_id)))
    )
    warehouse.replace_partitions(CITY_VALUE_COUNTS, merged_counts, days)
    return merged_counts


def start_answering_requests(
    requests: DataFrame,
    snapshot_dates: Collection[date],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Answer each request from the latest stored snapshot on or before the requested date.

    A city missing from that snapshot gets nulls; there is no fallback to older snapshots.
    """
    snapshot_lookup = Lookup(
        warehouse.read(CITY_RANK, snapshot_dates).select(
            col("as_of").alias("snapshot_date"),
            col("name").alias("city"),
            "hotness",
            "percentile_id",
        )
    )
    warehouse.create_if_absent(RANK_ANSWERS)
    available_dates = lit(list(snapshot_dates)).cast("array<date>")
    snapshot_date = array_max(
        F.filter(available_dates, lambda day: day <= col("asked_for"))
    )
    parsed_requests = requests.withColumn("asked_for", iso_date(col("as_of")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_requests = batch_df.select(
            "request_id", "city", snapshot_date.alias("snapshot_date")
        )
        responses = snapshot_lookup.join(
            keyed_requests, ["snapshot_date", "city"], "left"
        )
        warehouse.replace_partition(RANK_ANSWERS, responses, batch_id)

    return start_foreach_batch(
        parsed_requests, process_batch, warehouse, RANK_ANSWERS, interval
    )
