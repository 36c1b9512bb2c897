"""Scalable exact medians computed from value counts.

Partial medians cannot be merged, but value counts can. Map-side aggregation reduces a hot key to
one row per distinct value, and temperatures have only a few thousand distinct values. The same
counts can be rolled up to give the medians of any coarser grouping without another scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from heatrank.functions.aggregates import WEIGHT_COLUMN, weighted_median
from heatrank.operators.sizing import repartition_by_keys


def value_counts(
    df: DataFrame, keys: Sequence[Column | str], value: Column | str = "value"
) -> DataFrame:
    """Count the rows per key and value, including nulls, as ``weight``.

    If ``df`` already has a ``weight`` column, it is treated as partial counts and summed.
    """
    weight = F.sum(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else count(lit(1))
    return df.groupBy(*keys, value).agg(weight.alias(WEIGHT_COLUMN))


def sparse_value_counts(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Compute :func:`value_counts` for keys that mostly have few rows, such as station and day.

    Map-side aggregation would hold a whole scan task in memory for little reduction, so rows are
    first shuffled into ``tasks`` partitions. A hot key still needs only one entry per value.
    """
    return value_counts(repartition_by_keys(df, tasks, *keys, "value"), keys)


def middle_value(keys: Sequence[str], value: Column | str = "value") -> Column:
    """Return the value for the one or two middle rows of each key's value counts, otherwise null.

    Averaging these values gives the key's median. For many small groups, this single sort is nearly
    twice as fast as ``percentile``, which builds and serialises a map per group.
    """
    value = col(value) if isinstance(value, str) else value
    weight = when(value.isNotNull(), col(WEIGHT_COLUMN))
    window = Window.partitionBy(*keys).orderBy(value)
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return when(
        (2 * cumulative_weight - F.sum(weight).over(full_window)).between(
            0, 2 * weight
        ),
        value,
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], output_column: str, value: str = "value"
) -> DataFrame:
    """Return each key's exact median as ``output_column``, or null if all its values are null."""
    counts = value_counts(df, keys, value)
    return counts.groupBy(*keys).agg(weighted_median(value).alias(output_column))
