"""Aggregate expressions. Weighted aggregates treat ``weight`` as each row's frequency count."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, pmod, unix_date, when

WEIGHT_COLUMN = "weight"


def weighted_median(value: Column | str = "value") -> Column:
    """Return the exact weighted median, ignoring nulls and averaging the two middle values."""
    return percentile(value, 0.5, col(WEIGHT_COLUMN))


def weighted_mean(value: str = "value") -> Column:
    """Return the weighted mean of the non-null values."""
    valid_weight = when(col(value).isNotNull(), col(WEIGHT_COLUMN))
    return F.sum(col(value).cast("double") * valid_weight) / F.sum(valid_weight)


def median_at_least(
    threshold: Column, weight: Column | int = 1, value: str = "value"
) -> Column:
    """Check whether a group's exact median is at least ``threshold``; null if it has no median.

    Avoids computing the median, so aggregation state is constant per group. The median lies on the
    side of the threshold with more values. On a tie, it is the mean of each side's nearest value.
    """
    at_or_above = col(value) >= threshold
    below = col(value) < threshold
    weight_diff = F.sum(when(at_or_above, weight).when(below, -weight))
    as_double = col(value).cast("double")
    midpoint = (F.max(when(below, as_double)) + F.min(when(at_or_above, as_double))) / 2
    return when(weight_diff == 0, midpoint >= F.max(threshold)).otherwise(
        weight_diff > 0
    )


def latest_integer(value: str, day: str) -> Column:
    """Return the 32-bit ``value`` for the latest ``day``; ties take the largest, nulls last.

    Day and value are packed into one 64-bit integer because Spark uses hash aggregation for the
    maximum of a number but falls back to sort aggregation for the maximum of a struct.
    """
    value_bits, offset = 33, 2**31 + 1
    encoded = coalesce(col(value).cast("bigint") + offset, lit(0))
    max_packed = F.max(unix_date(day).cast("bigint") * 2**value_bits + encoded)
    latest_encoded = pmod(max_packed, lit(2**value_bits))
    return when(latest_encoded > 0, latest_encoded - offset).cast("int")
