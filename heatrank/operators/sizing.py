"""Shuffle partition sizing based on row counts.

Observations compress to a few bytes each, so a partition that Spark sizes by stored bytes gets tens
of millions of rows. Grouping or sorting that many exhausts task memory and spills to disk.
"""

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.heatrank.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to fit each partition in memory, at least one per core."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def tasks_for_frame(df: DataFrame, multiplier: int = 1) -> int:
    """Return the task count for ``multiplier`` times the rows in ``df``.

    This triggers a count, so ``df`` should be cheap to count.
    """
    return tasks_for_rows(df.sparkSession, df.count() * multiplier)


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, or let Spark choose if ``None``."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
