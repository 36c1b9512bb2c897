"""Percent ranks and equal-width buckets without sorting the rows into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
)

from heatrank.operators.lookup import broadcast_limit, join_lookup
from heatrank.operators.relational import join_null_safe
from heatrank.storage import materialize

DECILES = 10
DISTRIBUTION_ROW_BYTES = 64


def score_distribution(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    buckets: int = DECILES,
) -> DataFrame:
    """Return the ``percentile`` and ``percentile_id`` of each distinct score in each group.

    The percentile is the fraction of the group's other rows with a lower score, or 0 for a
    single-row group. Nulls rank highest. Only a group's distinct scores are sorted, so their
    cardinality should be low.
    """
    lower_count, total_count = _preceding_and_total_counts(group_cols, score_col)
    counts = df.groupBy(*group_cols, score_col).count()
    return counts.select(
        *group_cols,
        score_col,
        *_percentile_and_bucket(lower_count, total_count, buckets),
    )


def banded_score_distribution(
    df: DataFrame, score_col: str, band_width: float, buckets: int = DECILES
) -> DataFrame:
    """Compute an ungrouped :func:`score_distribution` for high-cardinality, non-null scores.

    Each score band is sorted independently, then offset by the row count of all lower bands.
    """
    counts = (
        df.groupBy(score_col)
        .count()
        .withColumn("band", floor(col(score_col) / band_width))
    )
    counts = materialize(counts)
    band_offset, total_count = _preceding_and_total_counts([], "band")
    band_counts = counts.groupBy("band").agg(F.sum("count").alias("count"))
    offsets = band_counts.select(
        "band", band_offset.alias("below"), total_count.alias("rows")
    )
    lower_count = col("below") + _preceding_and_total_counts(["band"], score_col)[0]
    counts_with_offsets = join_lookup(counts, offsets, ["band"], balanced=True)
    return counts_with_offsets.select(
        score_col, *_percentile_and_bucket(lower_count, col("rows"), buckets)
    )


def with_percentiles(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    buckets: int = DECILES,
    max_steps: int | None = None,
) -> DataFrame:
    """Add the ``percentile`` and ``percentile_id`` from :func:`score_distribution` to every row.

    ``df`` is read twice, so shuffle or checkpoint it first if it is expensive to compute.
    ``max_steps`` is a caller-guaranteed upper bound on the distinct (group, score) pairs. A
    distribution known to be small is broadcast; otherwise Spark picks the join strategy at runtime.
    """
    distribution = score_distribution(df, score_col, group_cols, buckets)
    if max_steps and max_steps * DISTRIBUTION_ROW_BYTES <= broadcast_limit(
        df.sparkSession
    ):
        distribution = broadcast(distribution)
    return join_null_safe(df, distribution, [*group_cols, score_col])


def _preceding_and_total_counts(
    group_cols: Sequence[str], order_col: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*group_cols).orderBy(col(order_col).asc_nulls_last())
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum("count").over(running_window) - col("count"), F.sum("count").over(
        full_window
    )


def _percentile_and_bucket(
    lower_count: Column, total_count: Column, buckets: int
) -> list[Column]:
    """Return the percentile and bucket columns.

    The bucket uses integer arithmetic to avoid floating-point error at boundaries such as 0.29.
    """
    if buckets < 1:
        raise ValueError(f"there must be at least one bucket, not {buckets}")
    denominator = greatest(total_count - 1, lit(1))
    bucket = least(
        call_function("div", lower_count * buckets, denominator), lit(buckets - 1)
    )
    return [
        (lower_count / denominator).alias("percentile"),
        bucket.alias("percentile_id"),
    ]
