"""Fault-tolerant storage for intermediate results that survives executor loss.

All data is stored under ``spark.checkpoint.dir``, a directory shared by all nodes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from heatrank.functions.columns import row_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_BYTES = 8 * 2**20


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heatrank-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return _reset_oversized_estimate(frame.checkpoint())


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, also evaluating one aggregate in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(frame.observe(observation, metric.alias("metric")))
    return checkpointed_df, observation.get["metric"]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count."""
    return materialize_with_metric(frame, count(lit(1)))


def materialize_with_size(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the estimated size in bytes (0 if empty).

    A checkpoint keeps the partition count of the stage that wrote it, regardless of data size.
    Small partitions are coalesced, as long as every core still gets a task.
    """
    checkpointed_df, size_bytes = materialize_with_metric(
        frame, coalesce(F.sum(row_bytes(frame)), lit(0))
    )
    num_partitions = max(
        frame.sparkSession.sparkContext.defaultParallelism, size_bytes // TASK_BYTES
    )
    return checkpointed_df.coalesce(num_partitions), size_bytes


def materialize_compact(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize_with_size`, returning only the DataFrame."""
    return materialize_with_size(frame)[0]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached while several actions use it. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _reset_oversized_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset Spark's size estimate for a checkpoint if it no longer fits in 64 bits.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    In a loop, the digit count grows exponentially until planning takes longer than execution.
    """
    jdf = checkpointed_df._jdf
    spark = checkpointed_df.sparkSession
    if jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


class FileSystemClient:
    """Directory and small-file operations on the Hadoop-compatible file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        return self._file_system.exists(self._path(path))

    def create(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._path(path)) if self.exists(path) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path)) as stream:
            stream.write(text.encode())
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        if not self._file_system.rename(temp_path, self._path(path)):
            raise OSError(f"{path} could not be created")

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of ``path``, including the scheme."""
        return self._file_system.makeQualified(self._path(path)).toUri().toASCIIString()
