"""Streaming daily baseline that finalizes each day after a grace period.

Lateness is determined per reading from its ``received_on``, so the result does not depend on
micro-batch boundaries. A watermark would drop late readings without counting them, and one
misdated reading could advance it far enough to drop valid ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from heatrank.functions.aggregates import WEIGHT_COLUMN, weighted_median
from heatrank.jobs.tables import READING_SCHEMA
from heatrank.operators.lookup import Lookup
from heatrank.operators.medians import value_counts
from heatrank.plans.readings import READING_COLUMNS, daily_highs
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.storage import cached, materialize_with_metric
from heatrank.streaming.batches import start_foreach_batch

GRACE_DAYS = 7

LIVE_BASELINE = Table(
    "live_baseline", "obs_date date, baseline double, on_time bigint, late bigint"
)
LATE_READINGS = Table(
    "late_readings",
    f"{READING_SCHEMA}, received_on date, reason string, batch bigint",
    "batch",
)

# One row per day, with value counts only while the day is open. Each batch reads the previous
# batch's state table and writes the other one, so a replayed batch starts from the same state.
DAY_STATE_TABLES = [
    Table(
        f"live_baseline_state_{parity}",
        f"{LIVE_BASELINE.schema}, received_on date, closed boolean, "
        "counts array<struct<value: double, weight: bigint>>",
    )
    for parity in ("even", "odd")
]


def start_live_baseline(
    observations: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    grace_days: int = GRACE_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily median of on-time readings and quarantine late readings.

    Observations should arrive in ``received_on`` order. A reading received on time but processed
    after its day was closed also counts as late, and is quarantined with a separate reason.
    """
    station_lookup = Lookup(stations.select("station_id").distinct())
    for table in (LIVE_BASELINE, LATE_READINGS, *DAY_STATE_TABLES):
        warehouse.create_if_absent(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = warehouse.read(DAY_STATE_TABLES[(batch_id - 1) % 2])
        matched_df = station_lookup.join(batch_df, ["station_id"], "left_semi")
        with cached(with_lateness(matched_df, previous_state, grace_days)) as readings:
            warehouse.replace_partition(
                LATE_READINGS, readings.dropna(subset="reason"), batch_id
            )
            new_state = update_day_states(previous_state, readings, grace_days)
        warehouse.replace(
            LIVE_BASELINE, warehouse.replace(DAY_STATE_TABLES[batch_id % 2], new_state)
        )

    highs = daily_highs(observations).select(*READING_COLUMNS, "received_on")
    return start_foreach_batch(highs, process_batch, warehouse, LIVE_BASELINE, interval)


def with_lateness(readings: DataFrame, state: DataFrame, grace_days: int) -> DataFrame:
    """Add a lateness ``reason`` column: ``after_grace``, ``day_closed``, or null if on time."""
    reason = when(datediff("received_on", "obs_date") > grace_days, "after_grace")
    joined_df = readings.join(
        broadcast(state.select("obs_date", "closed")), "obs_date", "left"
    )
    return joined_df.withColumn(
        "reason", reason.when(col("closed"), "day_closed")
    ).drop("closed")


def update_day_states(
    state: DataFrame, readings: DataFrame, grace_days: int
) -> DataFrame:
    """Return the per-day state after merging in readings flagged by :func:`with_lateness`."""
    is_late = col("reason").isNotNull()
    count_increments = readings.select(
        "obs_date",
        (~is_late).cast("bigint").alias("on_time"),
        is_late.cast("bigint").alias("late"),
        "received_on",
    )
    totals = (
        state.unionByName(count_increments, allowMissingColumns=True)
        .groupBy("obs_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("on_time", "late")),
            *(
                F.max(name).alias(name)
                for name in ("baseline", "received_on", "closed")
            ),
        )
    )
    day_states, max_received_day = materialize_with_metric(
        totals.join(
            _aggregate_open_days(state, readings.filter(~is_late)), "obs_date", "left"
        ),
        F.max(unix_date("received_on")),
    )
    is_closed = lit(max_received_day) - unix_date("obs_date") > grace_days
    baseline = coalesce("median", "baseline")
    return day_states.withColumns(
        {
            "baseline": baseline,
            "closed": is_closed,
            "counts": when(~is_closed, col("counts")),
        }
    )


def _aggregate_open_days(state: DataFrame, on_time_readings: DataFrame) -> DataFrame:
    """Return the median and value counts for each open day that has values."""
    existing_counts = state.select("obs_date", inline("counts"))
    new_counts = on_time_readings.select(
        "obs_date", "value", lit(1).alias(WEIGHT_COLUMN)
    ).dropna(subset="value")
    return (
        value_counts(existing_counts.unionByName(new_counts), ["obs_date"])
        .groupBy("obs_date")
        .agg(
            weighted_median().alias("median"),
            collect_list(struct("value", WEIGHT_COLUMN)).alias("counts"),
        )
    )
