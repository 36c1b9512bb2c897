"""Streaming job that detects stations that have stopped reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from heatrank.plans.readings import daily_highs
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.storage import materialize_with_metric
from heatrank.streaming.batches import start_foreach_batch

SILENT_AFTER_DAYS = 7

STATION_STATUS = Table(
    "station_status", "station_id string, last_day date, silent_days int, status string"
)


def start_station_monitor(
    observations: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    silent_after_days: int = SILENT_AFTER_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh every station's status after each batch. The state is one date per station."""
    reports = daily_highs(observations).dropna(subset=["station_id", "value"])
    last_report_dates = reports.groupBy("station_id").agg(
        F.max("obs_date").alias("last_day")
    )

    def process_batch(state: DataFrame, _batch_id: int) -> None:
        warehouse.replace(
            STATION_STATUS, station_status(stations, state, silent_after_days)
        )

    if not warehouse.exists(STATION_STATUS):
        initial_status = {
            "last_day": lit(None),
            "silent_days": lit(None),
            "status": lit("never"),
        }
        warehouse.replace(STATION_STATUS, stations.withColumns(initial_status))
    return start_foreach_batch(
        last_report_dates,
        process_batch,
        warehouse,
        STATION_STATUS,
        interval,
        "complete",
    )


def station_status(
    stations: DataFrame, last_report_dates: DataFrame, silent_after_days: int
) -> DataFrame:
    """Classify each station by how far its last report lags the latest across ``stations``."""
    joined_df, max_report_day = materialize_with_metric(
        stations.select("station_id").join(last_report_dates, "station_id", "left"),
        F.max(unix_date("last_day")),
    )
    silent_days = lit(max_report_day) - unix_date("last_day")
    status = (
        when(col("last_day").isNull(), "never")
        .when(silent_days > silent_after_days, "silent")
        .otherwise("active")
    )
    return joined_df.withColumns({"silent_days": silent_days, "status": status})
