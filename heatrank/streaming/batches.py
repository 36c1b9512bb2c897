"""Shared helpers for the streaming jobs.

Each job stores its checkpoint alongside its tables and resumes from it on restart. Spark replays
interrupted micro-batches, so every batch handler is idempotent.
Without an ``interval`` such as ``"1 minute"``, a job processes the available data and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import SCHEMAS


def stream_table(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from Parquet files discovered recursively under ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table: Table,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the single query that maintains ``table``, calling ``process_batch`` per batch."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/progress/{table.name}")
        .trigger(**trigger)
        .start()
    )
