"""Skew-aware joins of a large fact table to a smaller lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from heatrank.storage import materialize_with_metric, materialize_with_size

BROADCAST_SETTING = "spark.heatrank.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Fraction of rows sampled to detect hot keys, and the count a hot key must exceed in the sample.
# Sampling affects only the join strategy, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_SAMPLES = 20

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class Lookup:
    """A lookup table that is materialized and sized once for reuse across joins.

    If it fits the broadcast limit, the large side of a join is not shuffled. Otherwise only the
    rows matching the large side's hot keys are broadcast, and other keys use a sort-merge join.
    Unlike salting, this also distributes exact duplicate rows and is deterministic across retries.
    A table marked as ``bulky`` is never broadcast in full.
    """

    def __init__(self, df: DataFrame, bulky: bool = False):
        self.frame, size_bytes = materialize_with_size(df)
        self.is_empty = not size_bytes
        self.is_small = not bulky and size_bytes <= broadcast_limit(df.sparkSession)

    def join(
        self,
        facts: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        balanced: bool = False,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table, optionally limited to ``columns``.

        Null keys never match. Hot key detection evaluates the join keys of ``facts`` an extra
        time. Set ``balanced`` to skip it when ``facts`` is known to have few rows per key.
        """
        if how not in JOIN_TYPES:
            raise ValueError(f"the join type must be one of {JOIN_TYPES}, not {how!r}")

        def join_with_hint(
            lookup: Lookup, left_df: DataFrame, broadcast: bool
        ) -> DataFrame:
            right_df = (
                lookup.frame
                if columns is None
                else lookup.frame.select(*join_keys, *columns)
            )
            # Always hint the join strategy, since Spark only estimates the size of a checkpoint.
            return left_df.join(
                right_df.hint("broadcast" if broadcast else "merge"),
                list(join_keys),
                how,
            )

        if self.is_small and broadcasts_allowed(facts.sparkSession):
            return join_with_hint(self, facts, broadcast=True)
        hot_hashes = [] if balanced else hot_key_hashes(facts, join_keys)
        if not hot_hashes:
            return join_with_hint(self, facts, broadcast=False)

        cast_keys = [col(key).try_cast(facts.schema[key].dataType) for key in join_keys]
        is_hot_key = xxhash64(*cast_keys).isin(hot_hashes)
        hot_lookup = Lookup(self.frame.filter(is_hot_key))
        non_hot_joined = join_with_hint(
            self, facts.filter(~is_hot_key), broadcast=False
        )
        # If even the hot key rows are too large to broadcast, AQE splits the skewed partitions.
        return non_hot_joined.unionByName(
            join_with_hint(
                hot_lookup, facts.filter(is_hot_key), broadcast=hot_lookup.is_small
            )
        )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    balanced: bool = False,
) -> DataFrame:
    """Join ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(lookup).join(facts, join_keys, how, balanced)


def hot_key_hashes(facts: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill over half of an average shuffle partition.

    The number of hashes is always less than twice the number of partitions.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = facts.select(*join_keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts, sample_size = materialize_with_metric(
        sample.groupBy(xxhash64(*join_keys).alias("hash")).count(), F.sum("count")
    )
    threshold = max((sample_size or 0) / (2 * num_partitions), HOT_KEY_MIN_SAMPLES)
    return [row.hash for row in key_counts.filter(col("count") > threshold).collect()]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcasts_allowed(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
